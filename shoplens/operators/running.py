"""Running totals per key that stay balanced when one key holds most rows.

A window partitioned by the key alone would put a hot key (for example one
account placing a large share of all orders) into a single task. The running
sum is split into two bounded windows instead: one within each (key, day)
chunk, and one over the per-day chunk totals of each key, whose row count is
bounded by the number of calendar days rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, time: str, tie: Sequence[str], value: str, output: str) -> DataFrame:
    """Add ``output``: the sum of ``value`` over the key's rows up to and
    including this one, in ``(time, *tie)`` order."""
    chunked = df.withColumn("_chunk", F.to_date(F.col(time)))
    within = Window.partitionBy(key, "_chunk").orderBy(time, *tie).rowsBetween(Window.unboundedPreceding, 0)
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(key, "_chunk", F.sum("_chunk_total").over(earlier).alias("_before"))
    return (
        chunked.withColumn("_within", F.sum(value).over(within))
        .join(offsets, [key, "_chunk"])
        .withColumn(output, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_within"))
        .drop("_chunk", "_within", "_before")
    )
