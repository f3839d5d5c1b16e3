"""Shop-schema checks: constraint violations, duplicate keys, orphan rows,
derived line totals, surrogate keys and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.context import BROADCAST_ROW_LIMIT
from shoplens.functions.numbers import computed_line_total, dec
from shoplens.model import ALLOWED_VALUES, FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL_COLUMNS, SHOP_TABLES, primary_key
from shoplens.operators.quality import duplicate_key_values, orphans, rule_counts
from shoplens.operators.ranking import global_row_number
from shoplens.sources.tables import Tables

# Allowed numeric ranges: (table, column, low, high), inclusive.
VALUE_RANGES = (("suppliers", "rating", "0", "5"), ("product_reviews", "rating", "1", "5"))


def table_rules(df: DataFrame, table: str):
    """(column, rule, violation condition) for one shop table."""
    rules = []
    for col in (primary_key(table), *NOT_NULL_COLUMNS.get(table, ())):
        rules.append((col, "not_null", F.col(col).isNull()))
    for col in df.columns:
        if col in MAX_LENGTHS:
            rules.append((col, "length", F.length(F.col(col)) > MAX_LENGTHS[col]))
        if col in ALLOWED_VALUES:
            rules.append((col, "enum", ~F.col(col).isin(list(ALLOWED_VALUES[col]))))
    for tbl, col, lo, hi in VALUE_RANGES:
        if tbl == table:
            rules.append((col, "range", (F.col(col) < dec(lo)) | (F.col(col) > dec(hi))))
    return rules


def constraint_violations(t: Tables) -> DataFrame:
    """NOT NULL, length, allowed-value and range violations per table, column
    and rule (rows counted with repeats)."""
    parts = [rule_counts(t[name], name, table_rules(t[name], name)) for name in SHOP_TABLES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(t: Tables) -> DataFrame:
    """Primary-key values held by differing rows, and emails (trimmed,
    case-ignored) shared by several customers."""
    parts = []
    for name in SHOP_TABLES:
        df = t[name]
        if name == "order_headers":
            key = F.concat_ws("|", F.col("order_id").cast("string"), F.col("loaded_at").cast("string"))
        else:
            key = F.col(primary_key(name)).cast("string")
        parts.append(duplicate_key_values(df, name, "primary", key))
    customers = t["customers"]
    parts.append(duplicate_key_values(customers, "customers", "email", F.lower(F.trim(F.col("email")))))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(t: Tables) -> DataFrame:
    """Child rows whose foreign key matches no parent, per relationship and key."""
    parts = [
        orphans(t[child], child, column, t[parent], primary_key(parent),
                broadcast_parent=t.is_small(parent, BROADCAST_ROW_LIMIT))
        for child, column, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def derive_line_totals(t: Tables) -> DataFrame:
    """Each order line's computed total and whether the stored one disagrees."""
    items = t["order_items"]
    computed = F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), computed_line_total())
    return items.select(
        "order_item_id",
        F.col("line_total").alias("stored_total"),
        computed.cast("decimal(18,2)").alias("computed_total"),
    ).withColumn(
        "mismatch", F.when(F.col("stored_total").isNotNull(), F.col("stored_total") != F.col("computed_total"))
    )


def assign_surrogate_keys(t: Tables, start: int = 1) -> DataFrame:
    """Consecutive surrogate ids for distinct order lines in (order_id,
    order_item_id, product_id) order, computed without a global window."""
    distinct = t["order_items"].distinct()
    numbered = global_row_number(
        distinct, [("order_id", True), ("order_item_id", True), ("product_id", True)], "_rn"
    )
    return numbered.select(
        "order_item_id", "order_id", (F.col("_rn") + F.lit(start - 1)).cast("bigint").alias("surrogate_id")
    )
