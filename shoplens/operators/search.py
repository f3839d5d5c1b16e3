"""Word search over text columns, tag arrays and JSON attributes.

Words are maximal runs of Unicode letters and digits, extracted on the JVM
and compared after full Unicode case folding (a vectorised pandas helper, as
Spark has no case-folding function).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import casefold, words


@F.pandas_udf(T.ArrayType(T.StringType()))
def casefold_all(values: pd.Series) -> pd.Series:
    """Case-fold every string of each array."""
    return values.map(lambda arr: None if arr is None else [w.casefold() for w in arr])


def folded_words(*cols: str) -> Column:
    """Case-folded words of the given text columns, concatenated (NULL text has none)."""
    return casefold_all(F.concat(*[words(F.col(c)) for c in cols]))


def keyword_search(df: DataFrame, text_cols: Sequence[str], terms: Sequence[str], mode: str = "any") -> DataFrame:
    """Rows whose text columns hold any (or all) of ``terms`` as whole words,
    ignoring case."""
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    wanted = sorted({t.casefold() for t in terms})
    found = df.withColumn("_words", folded_words(*text_cols))
    targets = F.array(*[F.lit(t) for t in wanted])
    if mode == "any":
        cond = F.arrays_overlap(F.col("_words"), targets)
    else:
        cond = F.size(F.array_except(targets, F.col("_words"))) == 0
    return found.filter(F.coalesce(cond, F.lit(False))).drop("_words")


def inverted_index(df: DataFrame, key: str, text_cols: Sequence[str]) -> DataFrame:
    """(term, key, occurrences) for every word of the text columns."""
    exploded = df.select(F.col(key), F.explode(folded_words(*text_cols)).alias("term"))
    return exploded.groupBy("term", key).agg(F.count(F.lit(1)).alias("occurrences"))


def lookup_term(index: DataFrame, term: str, key: str) -> DataFrame:
    """Keys holding ``term`` according to an inverted index."""
    return index.filter(F.col("term") == F.lit(term.casefold())).select(key)


def filter_tags(df: DataFrame, col: str, tags: Sequence[str], mode: str = "any") -> DataFrame:
    """Rows whose array column holds some (any) or every (all) of ``tags``,
    compared exactly; NULL or empty arrays never match."""
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    arr = F.col(col)
    if mode == "any":
        cond = F.exists(arr, lambda x: x.isin(list(tags)))
    else:
        cond = F.size(arr) > 0
        for tag in tags:
            cond = cond & F.array_contains(arr, F.lit(tag))
    return df.filter(F.coalesce(cond, F.lit(False)))


def json_string_attribute(col: str, path: str) -> Column:
    """The string at ``path`` inside JSON text; NULL for malformed JSON, a missing
    path or a non-string value."""
    parsed = F.try_parse_json(F.col(col))
    node = F.call_function("try_variant_get", parsed, F.lit(path))
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(parsed, path, "string"))


def filter_json(df: DataFrame, col: str, path: str, value: str, output: str = "attribute_value") -> DataFrame:
    """Rows whose JSON text has the string ``value`` at ``path``."""
    return df.withColumn(output, json_string_attribute(col, path)).filter(F.col(output) == F.lit(value))


def name_equals_folded(df: DataFrame, col: str, name: str) -> DataFrame:
    """Rows whose text equals ``name`` under full case folding (spaces kept)."""
    return df.filter(casefold(F.col(col)) == F.lit(name.casefold()))


def prefix_filter(df: DataFrame, col: str, prefix: str, negate: bool = False) -> DataFrame:
    """Rows whose text starts with ``prefix`` literally (or does not, when negated)."""
    cond = F.col(col).startswith(F.lit(prefix))
    return df.filter(~cond if negate else cond)
