"""Validate and load the raw shop tables.

Step 1 collapses exact repeats and keeps each order's latest version. Step 2
conforms labels and fills defaults. Step 3 quarantines every row that a
constraint, duplicate-key or foreign-key check reports, with its reasons,
and loads the rest as clean tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.context import BROADCAST_ROW_LIMIT, side_by_side, stored
from shoplens.functions.numbers import computed_line_total, dec
from shoplens.functions.text import folded
from shoplens.model import ALLOWED_VALUES, FOREIGN_KEYS, SHOP_TABLES, primary_key, schema_of
from shoplens.operators.quality import orphans
from shoplens.operators.versions import current_orders
from shoplens.plans.checks import table_rules
from shoplens.sources.store import write_version
from shoplens.sources.tables import Tables

# NULL replacements applied while conforming: (table, column) -> value.
NULL_DEFAULTS = {
    ("order_headers", "shipping_cost"): "0.00",
    ("order_headers", "tax_amount"): "0.00",
    ("order_items", "discount"): "0.00",
    ("customers", "is_active"): True,
    ("suppliers", "is_active"): True,
    ("products", "is_active"): True,
    ("product_reviews", "is_verified_purchase"): False,
}


def merge_step(df: DataFrame, table: str) -> DataFrame:
    """Exact repeats collapse to one row; orders keep their latest version."""
    if table == "order_headers":
        return current_orders(df)
    return df.distinct()


def conform_step(df: DataFrame, table: str) -> DataFrame:
    """Canonical labels, NULL defaults and derived line totals."""
    out = df
    for col, labels in ALLOWED_VALUES.items():
        if col in out.columns:
            expr: Column = F.col(col)
            for label in reversed(labels):
                expr = F.when(folded(F.col(col)) == label.lower(), F.lit(label)).otherwise(expr)
            out = out.withColumn(col, expr)
    for (tbl, col), value in NULL_DEFAULTS.items():
        if tbl == table:
            fill = dec(value) if isinstance(value, str) else F.lit(value)
            out = out.withColumn(col, F.coalesce(F.col(col), fill.cast(dict(df.dtypes)[col])))
    if table == "order_items":
        out = out.withColumn("line_total", F.coalesce(F.col("line_total"), computed_line_total().cast("decimal(12,2)")))
    return out


def _with_reasons(df: DataFrame, table: str, conformed: dict[str, DataFrame], t_small=lambda name: False) -> DataFrame:
    """Add ``_reasons``: every check that reports the row.

    The keys that a check reports are stored before they are joined back. Spark then
    knows how few they are, broadcasts them and leaves the table's rows where they are.
    """
    reasons = [F.when(F.coalesce(cond, F.lit(False)), F.lit(f"{rule}:{col}")) for col, rule, cond in table_rules(df, table)]
    out = df
    # Duplicate primary keys held by differing rows.
    key_cols = ["order_id", "loaded_at"] if table == "order_headers" else [primary_key(table)]
    dup = (
        df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_holders")).filter(F.col("_holders") > 1)
        .select(*key_cols, F.lit(True).alias("_dup_key"))
    )
    out = out.join(stored(dup, f"duplicates-{table}"), key_cols, "left")
    reasons.append(F.when(F.col("_dup_key"), F.lit("duplicate_key")))
    if table == "customers":
        email = F.lower(F.trim(F.col("email")))
        shared = df.groupBy(email.alias("_email")).agg(
            F.min("customer_id").alias("_keeper"), F.max("customer_id").alias("_last")
        ).filter(F.col("_keeper") != F.col("_last")).drop("_last")
        out = out.join(stored(shared, "shared-emails"), email == F.col("_email"), "left")
        reasons.append(F.when(F.col("customer_id") != F.col("_keeper"), F.lit("duplicate_email")))
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        # Rows without a key have no orphaned key to meet.
        orphaned = orphans(df, child, column, conformed[parent], primary_key(parent), broadcast_parent=t_small(parent))
        flag = f"_orphan_{column}"
        keys = stored(orphaned.select(F.col("key_value").alias(flag)), f"orphans-{table}")
        out = out.join(keys, F.col(column) == F.col(flag), "left")
        reasons.append(F.when(F.col(flag).isNotNull(), F.lit(f"orphan:{column}")))
    result = out.withColumn("_reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return result.select(*df.columns, "_reasons")


CLEAN_DATABASE = "shoplens_clean"


def validate_and_load(t: Tables, tables=SHOP_TABLES, database: str = CLEAN_DATABASE) -> DataFrame:
    """Run the three steps on each table, store the clean tables under their
    canonical names in ``database`` with the ``quarantine`` table (table, key and
    reasons of each rejected row), and return per-table counts:
    rows_read = rows_merged + rows_quarantined + rows_loaded."""
    spark = t.spark
    read_counts = {name: t[name].count() for name in tables}
    conformed = side_by_side(lambda name: stored(conform_step(merge_step(t[name], name), name), f"conformed-{name}"), tables)
    flagged = side_by_side(
        lambda name: _with_reasons(conformed[name], name, conformed, lambda p: t.is_small(p, BROADCAST_ROW_LIMIT)), tables
    )
    quarantined = []
    for name in tables:
        key = (
            F.concat_ws("|", F.col("order_id").cast("string"), F.col("loaded_at").cast("string"))
            if name == "order_headers" else F.col(primary_key(name)).cast("string")
        )
        bad = flagged[name].filter(F.size("_reasons") > 0)
        quarantined.append(bad.select(F.lit(name).alias("table_name"), key.alias("key"), F.col("_reasons").alias("reasons")))
    quarantine = spark.table(write_version(reduce(DataFrame.unionByName, quarantined), "quarantine", database=database))
    rejected = {r["table_name"]: r["count"] for r in quarantine.groupBy("table_name").count().collect()}

    def load(name: str) -> None:
        good = flagged[name].filter(F.size("_reasons") == 0)
        write_version(good.select(*schema_of(name).fieldNames()), name, database=database)

    side_by_side(load, tables)
    summary = []
    for name in tables:
        n, bad_n = conformed[name].count(), rejected.get(name, 0)
        summary.append((name, read_counts[name], read_counts[name] - n, bad_n, n - bad_n))
    return spark.createDataFrame(
        summary, "table_name string, rows_read bigint, rows_merged bigint, rows_quarantined bigint, rows_loaded bigint"
    )
