"""Licence of every file: its own notice, or that of the nearest directory above.

Whole header comments and whole licence files are compared with full licence texts and
standard headers, then their paragraphs, and last single lines with short notices: each
by the cosine of sparse TF-IDF vectors. Where no line is like a notice, its clauses are
tried. An SPDX-License-Identifier line needs no comparison and goes first. A licence file, such as LICENSE or COPYING, speaks for its
directory and everything below it, unless a file or a deeper directory says otherwise.
All steps are DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SPDX identifiers with short notices, each of which fits on a line.
TEMPLATES = [
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("proprietary", "All rights reserved"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
# Full texts, in the folder licence_texts.
FULL_TEXTS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense"]
# Licences whose grant is often given alone, without conditions and disclaimer.
GRANTS = ["BSD-3-Clause", "ISC", "MIT"]
# The AGPL is the GPL under its own name and with this section.
AFFERO_SECTION = """Remote Network Interaction. Notwithstanding any other provision of this License, if you
modify the Program, your modified version must prominently offer all users interacting with it remotely through a
computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of
your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should
have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
HEADERS = [
    ("AGPL-3.0", GNU_HEADER.format(name="GNU Affero General Public License", version="3")),
    ("GPL-2.0", GNU_HEADER.format(name="GNU General Public License", version="2")),
    ("GPL-3.0", GNU_HEADER.format(name="GNU General Public License", version="3")),
    ("LGPL-2.1", GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(name="GNU Lesser General Public License", version="3")),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]
# Least cosine between a line and a short notice, and between a longer passage and a full text or header.
MIN_SIMILARITY = 0.6
MIN_PASSAGE_SIMILARITY = 0.75
# A line is a notice only if it has one of these words, as every template does.
NOTICE = "(?i)licen[sc]e|permission|permitted|rights reserved|public domain"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[sc]e|copying|notice)([.-][^/]*)?$"
_TERM = "[a-z0-9]+(?:[.-][a-z0-9]+)*"
# A comment that opens a file, by its marks around it; or else a line of one, by the mark before it.
_COMMENT = r"""(?s)\A(?:#![^\n]*\n)?\s*(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?''')"""
_COMMENT_LINE = r"^\s*(#|//|--|;|%|\*|$)"
# An SPDX expression, such as "MIT OR Apache-2.0", up to the end of its comment.
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9.+-]+\)?)*)"
# Clauses of a line are apart by sentence marks before a space, by brackets, bars and spaced dashes.
_CLAUSE = r"[.;:,!][ \t]+|[()\[\]|]|[ \t]+[-\x{2013}\x{2014}*][ \t]+|\R"
# Paragraphs are apart by lines without letters and digits.
_BETWEEN = r"\R[^\p{L}\p{N}\n]*\R"


def passages() -> list[tuple[str, str]]:
    """SPDX identifiers with full licence texts, grants and standard headers."""
    folder = package_files(__package__) / "licence_texts"
    full = {name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in FULL_TEXTS}
    affero = re.sub("(?i)GNU General Public", "GNU Affero General Public", full["GPL-3.0"]) + AFFERO_SECTION
    grants = [(name, re.search(r"(?s)(Permission|Redistribution).*?\n\n", full[name])[0]) for name in GRANTS]
    return [*full.items(), ("AGPL-3.0", affero), *grants, *HEADERS]


def template_terms(templates: list[tuple[str, str]]) -> tuple[list[tuple[str, float, list[float]]], float]:
    """Each template term with its inverse document frequency and its weight in every
    template, scaled to unit length; and the frequency weight of all other terms."""
    counts = [Counter(re.findall(_TERM, text.lower())) for _, text in templates]
    other = 1 + math.log(1 + len(counts))
    idf = {t: 1 + math.log((1 + len(counts)) / (1 + sum(t in c for c in counts))) for c in counts for t in c}
    weights = [{t: (1 + math.log(n)) * idf[t] for t, n in c.items()} for c in counts]
    norms = [math.sqrt(sum(w * w for w in c.values())) for c in weights]
    return [(t, w, [c.get(t, 0.0) / norm for c, norm in zip(weights, norms)]) for t, w in sorted(idf.items())], other


def similar(texts: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """``path``, ``rank``, ``license`` and ``similarity`` for each template that a text (``path``, ``rank``, ``part``, ``words``) is like."""
    terms, other = template_terms(templates)
    # A bounded table, the templates' words, which Spark sends to every task.
    known = F.broadcast(texts.sparkSession.createDataFrame(terms, "term string, idf double, weights array<double>"))
    key = ["path", "rank", "part"]
    words = texts.select(*key, F.explode(F.regexp_extract_all(F.lower("words"), F.lit(_TERM), 0)).alias("term"))
    counted = words.groupBy(*key, "term").agg(F.count("*").alias("n")).join(known, "term", "left")
    weight = (1 + F.log("n")) * F.coalesce("idf", F.lit(other))
    dots = [F.sum(weight * F.coalesce(F.col("weights")[i], F.lit(0.0))) for i in range(len(templates))]
    scored = counted.groupBy(*key).agg(F.sqrt(F.sum(weight * weight)).alias("norm"), F.array(*dots).alias("dots"))
    names = F.array(*[F.lit(name) for name, _ in templates])
    matches = F.arrays_zip(F.transform("dots", lambda d: F.round(d / F.col("norm"), 6)).alias("similarity"), names.alias("license"))
    return scored.select("path", "rank", F.inline(matches)).filter(F.col("similarity") >= least).select("path", "rank", "license", "similarity")


def header() -> Column:
    """The comment that opens a ``text``; all of a text that opens with none."""
    lines = F.split("text", r"\R")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(_COMMENT_LINE)), F.lit(False)).cast("int")
    marked = F.when(code == 0, F.col("text")).otherwise(F.array_join(F.slice(lines, F.lit(1), code - 1), "\n"))
    found = F.regexp_extract("text", _COMMENT, 1)
    return F.when(found != "", found).when(F.trim(marked) != "", marked).otherwise(F.col("text"))


def notices(files: DataFrame) -> DataFrame:
    """The best-matching licence of each file that holds a notice: ``path``, ``license``, ``similarity``.

    An SPDX line goes first, with similarity 1, then a header or licence file that matches
    as a whole, its paragraphs, single lines, and the clauses of lines. Of equal matches the
    licence that sorts first wins.
    """
    files = files.filter(F.col("text").rlike(NOTICE))

    def parts(rank: int, texts: Column) -> DataFrame:
        found = files.select("path", F.posexplode(F.filter(texts, lambda t: t.rlike(NOTICE))).alias("part", "words"))
        return found.withColumn("rank", F.lit(rank))

    whole = F.array(F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(header()))
    long = parts(0, whole).unionByName(parts(1, F.split("text", _BETWEEN)))
    each = similar(long, passages(), MIN_PASSAGE_SIMILARITY).unionByName(
        similar(parts(2, F.split("text", r"\R")).unionByName(parts(3, F.split("text", _CLAUSE))), TEMPLATES, MIN_SIMILARITY)
    )
    stated = F.regexp_extract("text", _SPDX, 1)
    each = each.unionByName(
        files.filter(stated != "").select("path", F.lit(-1).alias("rank"), stated.alias("license"), F.lit(1.0).alias("similarity"))
    )
    best = F.min(F.struct("rank", (-F.col("similarity")).alias("less"), "license"))
    return each.groupBy("path").agg(best.alias("best")).select("path", "best.license", (-F.col("best.less")).alias("similarity"))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence that holds for each file.

    Returns a row for each input row: ``path``, ``license``, ``similarity`` of the
    notice, ``declared_in``, the file or directory whose notice it is, and ``choices``,
    all licences that it declares, sorted. A file's
    own notice goes first, then that of the nearest directory above with a licence
    file. Files under neither, and rows without a path, have NULLs. Rows that share a
    path are one file. Of several licence files in a directory the best match is the
    ``license``, and ``choices`` has them all.
    """
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = notices(files.filter(F.col("path").isNotNull()))
    folder = lambda path: F.regexp_replace(path, "(^|/)[^/]*$", "")
    spoken = own.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(folder("path").alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("less"), "license")).alias("said"),
        F.array_sort(F.collect_set("license")).alias("choices"),
    )
    # Directories, not files, look for their ancestors: there are far fewer of them.
    folders = files.filter(F.col("path").isNotNull()).select(folder("path").alias("folder")).distinct()
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(spoken, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "said", "choices"), F.length("above")).alias("near"))
    )
    return (
        files.select("path", folder("path").alias("folder"))
        .join(own, "path", "left")
        .join(inherited, "folder", "left")
        .select(
            "path",
            F.coalesce("license", "near.said.license").alias("license"),
            F.coalesce("similarity", -F.col("near.said.less")).alias("similarity"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("declared_in"),
            F.when(F.col("license").isNotNull(), F.array("license")).otherwise(F.col("near.choices")).alias("choices"),
        )
    )
