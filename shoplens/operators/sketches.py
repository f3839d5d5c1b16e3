"""Approximate aggregates: distinct counts, quantiles and frequent items.

Each is a mergeable sketch that Spark builds per task and combines, so the
cost is one pass with a fixed-size state per group, regardless of data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values; ``rsd`` is the relative
    standard deviation (0.005 keeps a 2% error bound at four deviations)."""
    return df.agg(F.approx_count_distinct(column, rsd=rsd).cast("bigint").alias("approx_unique"))


def approx_percentiles(df: DataFrame, column: str, percentiles=range(101), accuracy: int = 10_000) -> DataFrame:
    """One row per whole percentile: a value of the column whose rank is within
    ``1/accuracy`` of the requested rank."""
    points = [p / 100 for p in percentiles]
    estimate = F.percentile_approx(column, points, accuracy)
    return df.agg(estimate.alias("_values")).select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(int(p)) for p in percentiles]).alias("p"),
                                  F.col("_values").alias("v")))
    ).select(F.col("col.p").alias("percentile"), F.col("col.v").alias("value"))


def approx_top_items(df: DataFrame, column: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values with estimated counts, from a frequent-items
    sketch tracking ``tracked`` candidates (count error at most n/tracked). Equal
    counts are ranked by value."""
    top = df.agg(F.expr(f"approx_top_k({column}, {int(k)}, {int(tracked)})").alias("_top"))
    ranked = F.array_sort(F.transform("_top", lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("item"))))
    return top.select(F.posexplode(ranked)).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("col.item").alias("item"),
        (-F.col("col.less")).cast("bigint").alias("approx_count"),
    )
