"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoplens.llm.merkle import verify_manifest

SCHEMA = "n_chars long, doc_id long, source string, lang string, text string, leaf string, run int"


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], at: int) -> tuple[str, list[tuple[int, list[str]]]]:
    """The top over the nodes, and for one of them its place and run on every level."""
    path = []
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        path.append((at % 3, runs[at // 3]))
        nodes, at = [digest(r) for r in runs], at // 3
    return nodes[0], path


def expected(rows) -> list[tuple]:
    def leaf(row, text):
        values = [None if v is None else str(v) for v in (row[1], row[2], row[3], row[0], text)]
        return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {}
    for source in order:
        groups[source].sort(key=lambda r: (r[1] is not None, r[1] or 0, leaf(r, r[4])))
        leaves[source] = [leaf(r, r[4]) for r in groups[source]]
    tops = [tree(leaves[source], 0)[0] for source in order]
    out = []
    for number, source in enumerate(order):
        for at, row in enumerate(groups[source]):
            (subroot, low), (root, high) = tree(leaves[source], at), tree(tops, number)
            text = row[4]
            if text is not None and row[1] is not None and zlib.crc32(str(row[1]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded, siblings = leaf(row, text), []
            for place, run in low + high:
                siblings += run[:place] + run[place + 1 :]
                folded = digest(run[:place] + [folded] + run[place + 1 :])
            out.append((row[1], leaves[source][at], subroot, root, digest(siblings), folded, folded == root))
    return out


def by_text(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def manifest(df):
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    return verify_manifest(df, F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))


def test_equals_a_plain_tree(spark):
    rng = random.Random(2)
    sources = ["a", "a", "a", "B", "é", "", None, "one"]
    rows = [(i % 9 or None, i, rng.choice(sources[:-1]), "en", rng.choice(["x\ny", "", None, "\n", "long " * 3000])) for i in range(130)]
    rows += [(1, None, "a", None, "x\ny"), (1, 5, "a", "en", "same"), (1, 5, "a", "en", "same"), (1, 900, "one", "de", "a\nb")]
    got = manifest(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5))
    want = expected(rows)
    assert by_text(got.collect()) == by_text(want)
    assert {r[6] for r in want} == {True, False}


@pytest.mark.parametrize("n", [0, 1, 4])
def test_few_rows(spark, n):
    rows = [(3, i, "s", "en", f"a\n{i}") for i in range(n)]
    assert by_text(manifest(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()) == by_text(expected(rows))
