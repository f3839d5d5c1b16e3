"""Usage-log analytics over the query-job log."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import add_days, ts_lit
from shoplens.model import DEFAULT_AS_OF
from shoplens.sources.tables import Tables


def heaviest_jobs(t: Tables, as_of=DEFAULT_AS_OF, days: int = 1, k: int = 10) -> DataFrame:
    """The ``k`` jobs of the last ``days`` with the most slot time (NULLs last,
    ties by job id)."""
    order = [F.col("total_slot_ms").desc_nulls_last(), F.col("job_id").asc()]
    recent = t["query_jobs"].filter(F.col("creation_time") >= ts_lit(add_days(as_of, -days)))
    top = recent.orderBy(*order).limit(k)
    # The window ranks at most k rows that are already on one task.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "job_id", "user_email", "total_slot_ms", "total_bytes_processed",
    )


def usage_cost_rollup(t: Tables, as_of=DEFAULT_AS_OF, days: int = 30, price_per_tb: float = 5.0) -> DataFrame:
    """Daily query count, terabytes processed and estimated cost per user."""
    jobs = t["query_jobs"].filter(
        (F.col("job_type") == "QUERY") & (F.col("creation_time") >= ts_lit(add_days(as_of, -days)))
    )
    rolled = jobs.groupBy(F.to_date("creation_time").alias("query_date"), "user_email").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).alias("_bytes"),
    )
    tb = F.col("_bytes").cast("double") / F.lit(1e12)
    return rolled.select(
        "query_date", "user_email", F.col("query_count").cast("bigint"),
        tb.alias("tb_processed"), (tb * F.lit(float(price_per_tb))).alias("estimated_cost_usd"),
    )


def query_shape(text: Column) -> Column:
    """Query text without comments, with ``?`` for quoted text and numbers, single spaces and lower-case letters."""
    for pattern, instead in ((r"(?s)/\*.*?\*/", " "), ("'[^']*'", "?"), ("[0-9]+", "?"), (r"[ \t\r\n]+", " ")):
        text = F.regexp_replace(text, pattern, instead)
    return _lower_ascii(F.trim(text))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def materialization_candidates(t: Tables, as_of=DEFAULT_AS_OF, days: int = 30, min_runs: int = 2,
                               price_per_tb: float = 5.0) -> DataFrame:
    """Queries run at least ``min_runs`` times but for their literals, with users and cost:
    those whose results may be worth storing."""
    jobs = t["query_jobs"].filter(
        (F.col("job_type") == "QUERY") & (F.col("creation_time") >= ts_lit(add_days(as_of, -days)))
    )
    shapes = jobs.groupBy(query_shape(F.col("query_text")).alias("query_shape")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct(_lower_ascii(F.col("user_email"))).alias("users"),
        (F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).cast("double") / F.lit(1e12)).alias("tb_processed"),
    )
    return shapes.filter(F.col("runs") >= min_runs).withColumn(
        "estimated_cost_usd", F.col("tb_processed") * F.lit(float(price_per_tb))
    )
