"""Exact row numbers and tiles over a whole table without a single-partition window.

A window with no ``PARTITION BY`` moves every row to one task. Here Spark's
range partitioner deals the rows out by the sort key, every task sorts its own
range, and each row's place follows from its place in the range and the sizes
of the ranges before it. The ranges split on the full sort key, including a
unique tie-breaker, so a value shared by most rows is still spread over many
ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.context import stored

# (column name, ascending). Ascending sorts NULLs first, descending NULLs last.
SortKey = tuple[str, bool]

# Most rows counted as one range. monotonically_increasing_id() starts each partition at a
# multiple of this number, so by default every partition is one range.
ROWS_PER_RANGE = 1 << 33


def ntile(row_number: Column, n: Column | int, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` from a 1-based row number among ``n`` rows: sizes
    differ by at most one, larger tiles first."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    q = F.floor(n_col / tiles).cast("bigint")
    r = (n_col % tiles).cast("bigint")
    i = row_number.cast("bigint") - 1
    big = r * (q + 1)
    return (
        F.when(i < big, F.floor(i / (q + 1)) + 1)
        .otherwise(r + F.floor((i - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def _order_cols(keys: Sequence[SortKey]) -> list[Column]:
    return [F.col(k).asc_nulls_first() if asc else F.col(k).desc_nulls_last() for k, asc in keys]


def global_row_number(df: DataFrame, keys: Sequence[SortKey], output: str = "row_number", total: str = "_n") -> DataFrame:
    """Add ``output``, the exact 1-based position of each row in the order of
    ``keys`` over the whole frame, and ``total``, the number of rows.

    ``keys`` must determine a total order (end with a unique column) for the
    numbering to be deterministic. The sorted rows are written once, which also
    fixes their ranges; only one count for each range is gathered and broadcast,
    so this holds no more in one place than Spark has partitions.
    """
    order = _order_cols(keys)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ordered.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_range", F.expr(f"_place div {ROWS_PER_RANGE}"))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_size"), F.min("_place").alias("_first"))
    # One row for each range, next to the size of every range.
    others = sizes.select(F.col("_range").alias("_other"), F.col("_size").alias("_rows"))
    before = F.sum(F.when(F.col("_other") < F.col("_range"), F.col("_rows")).otherwise(0))
    shifts = sizes.crossJoin(F.broadcast(others)).groupBy("_range", "_first").agg(
        before.alias("_before"), F.sum("_rows").alias(total)
    ).select("_range", (F.col("_before") + 1 - F.col("_first")).alias("_shift"), total)
    numbered = placed.join(F.broadcast(shifts), "_range")
    return numbered.withColumn(output, F.col("_place") + F.col("_shift")).drop("_range", "_place", "_shift")


def global_tiles(df: DataFrame, keys: Sequence[SortKey], tiles: int, output: str) -> DataFrame:
    """Add ``output`` = ``NTILE(tiles) OVER (ORDER BY keys)`` computed without a
    global window."""
    numbered = global_row_number(df, keys, "_rn")
    return numbered.withColumn(output, ntile(F.col("_rn"), F.col("_n"), tiles)).drop("_rn", "_n")


def nth_in_group(df: DataFrame, groups: Sequence[str], value: str, n: Column) -> DataFrame:
    """The ``n``-th smallest ``value`` of each group, exactly.

    ``n`` is an expression of the group's number of rows, ``_size``. The rows of all
    groups are sorted and numbered as one sequence, so no group has to fit in one task.
    """
    sequence = global_row_number(df.select(*groups, value), [*[(g, True) for g in groups], (value, True)], "_at")
    wanted = sequence.groupBy(*groups).agg(F.min("_at").alias("_first"), F.count("*").alias("_size")).select(
        *groups, (F.col("_first") + n - 1).alias("_at")
    )
    return wanted.join(sequence.select("_at", value), "_at").drop("_at")


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 1,
                  output: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in the given order (planned as a
    per-group limit before and after the shuffle)."""
    w = Window.partitionBy(*group).orderBy(*order)
    col = output or "_pos"
    ranked = df.withColumn(col, F.row_number().over(w)).filter(F.col(col) <= k)
    return ranked if output else ranked.drop(col)
