"""Data-quality checks that return DataFrames of violations, and reconciliation
of two versions of a keyed result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count rows failing each (column, rule, violation condition) in one pass
    and return (table_name, column_name, rule, violations) rows with violations."""
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, violations bigint"
        )
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)]
    counts = df.agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_r{i}").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)
    ])
    return (
        counts.select(F.inline(stacked))
        .filter(F.col("violations") > 0)
        .select(F.lit(table).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint"))
    )


def duplicate_key_values(df: DataFrame, table: str, key_name: str, key: Column) -> DataFrame:
    """Key values held by two or more distinct rows."""
    distinct_rows = df.distinct()
    return (
        distinct_rows.select(key.alias("key_value"))
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("distinct_rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "key_value",
                F.col("distinct_rows").cast("bigint"))
    )


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_key: str,
            broadcast_parent: bool = False) -> DataFrame:
    """Child key values (non-NULL) that match no parent key, with their row counts.

    Rows are counted per key before they meet the parents, so a key that most child
    rows share is one row by then. ``broadcast_parent`` is for a provably small parent
    such as the product catalogue.
    """
    keys = child.select(F.col(column).alias("key_value")).filter(F.col("key_value").isNotNull()).groupBy("key_value").agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(parent_key).alias("key_value")).distinct()
    if broadcast_parent:
        parents = F.broadcast(parents)
    return (
        keys.join(parents, "key_value", "left_anti")
        .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                F.col("key_value").cast("bigint"), F.col("child_rows").cast("bigint"))
    )


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], values: Sequence[str], tolerance) -> DataFrame:
    """Keys missing on either side, and keys for which any of ``values`` differs by more
    than ``tolerance`` or in nullness, with both sides' values as ``left_<value>`` and
    ``right_<value>``. Keys compare NULL-safely."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys],
                         *[F.col(v).alias(f"{name}_{v}") for v in values], F.lit(True).alias(f"_in_{name}"))

    same_key = reduce(and_, [F.col(f"_left_{k}").eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    pairs = [(F.col(f"left_{v}"), F.col(f"right_{v}")) for v in values]
    differs = reduce(or_, [
        (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > F.lit(tolerance), F.lit(False)) for a, b in pairs
    ])
    status = (
        F.when(F.col("_in_right").isNull(), "only_left").when(F.col("_in_left").isNull(), "only_right")
        .when(differs, "value_diff")
    )
    joined = side(left, "left").join(side(right, "right"), same_key, "full_outer").withColumn("status", status)
    return joined.filter(F.col("status").isNotNull()).select(
        *[F.coalesce(f"_left_{k}", f"_right_{k}").alias(k) for k in keys], "status", *[c for pair in pairs for c in pair],
    )
