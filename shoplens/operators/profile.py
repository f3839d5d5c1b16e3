"""Per-column profiles: nulls, distinct values, range and selectivity.

Nulls, minimum and maximum of every column come from one aggregation pass.
Each exact distinct count is its own aggregation over that single column:
Parquet reads only the column, and the table is not expanded once per
column (as one query with many distinct aggregates would do).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(col, dtype: T.DataType):
    """A value as plain text: decimals in plain notation, booleans true/false,
    timestamps as ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = col.cast("string")  # unlike date_format, moves no zoneless time through the session's zone
        return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def _comparable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: row_count, null_count, distinct_count (exact, non-NULL),
    min and max as text (NULL for list and map columns) and selectivity."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        aggs.append((F.min(c) if _comparable(field.dataType) else F.lit(None)).alias(f"_lo{i}"))
        aggs.append((F.max(c) if _comparable(field.dataType) else F.lit(None)).alias(f"_hi{i}"))
    stats = df.agg(*aggs)
    entries = []
    for i, field in enumerate(fields):
        comparable = _comparable(field.dataType)
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            (_text(F.col(f"_lo{i}"), field.dataType) if comparable else F.lit(None).cast("string")).alias("min_value"),
            (_text(F.col(f"_hi{i}"), field.dataType) if comparable else F.lit(None).cast("string")).alias("max_value"),
        ))
    summary = stats.select(F.inline(F.array(*entries)))
    distinct = reduce(
        DataFrame.unionByName,
        [
            df.select(F.col(f"`{field.name}`").alias("_v")).filter(F.col("_v").isNotNull()).distinct()
            .agg(F.count(F.lit(1)).alias("distinct_count")).withColumn("column_name", F.lit(field.name))
            for field in fields
        ],
    )
    # One row per column of the schema.
    return summary.join(F.broadcast(distinct), "column_name").select(
        "column_name", "row_count", "null_count", F.col("distinct_count").cast("bigint"), "min_value", "max_value",
        F.when(F.col("row_count") > 0, F.col("distinct_count") / F.col("row_count")).cast("double").alias("selectivity"),
    )
