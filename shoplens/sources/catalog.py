"""Declare the shop tables in the catalog with their types, nullability and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.model import NOT_NULL_COLUMNS, SHOP_TABLES, primary_key, schema_of
from shoplens.sources.store import DATABASE, ensure_database

# Column defaults applied when an insert omits the column.
COLUMN_DEFAULTS = {
    ("customers", "registration_date"): "LOCALTIMESTAMP()",
    ("customers", "is_active"): "true",
    ("suppliers", "is_active"): "true",
    ("products", "is_active"): "true",
    ("products", "created_date"): "LOCALTIMESTAMP()",
    ("order_headers", "shipping_cost"): "0",
    ("order_headers", "tax_amount"): "0",
    ("order_items", "discount"): "0",
    ("product_reviews", "is_verified_purchase"): "false",
}


def table_ddl(table: str, prefix: str = "") -> str:
    required = {primary_key(table), *NOT_NULL_COLUMNS.get(table, ())}
    cols = []
    for field in schema_of(table).fields:
        text = f"`{field.name}` {field.dataType.simpleString()}"
        if field.name in required:
            text += " NOT NULL"
        default = COLUMN_DEFAULTS.get((table, field.name))
        if default is not None:
            text += f" DEFAULT {default}"
        cols.append(text)
    return f"CREATE TABLE IF NOT EXISTS {DATABASE}.`{prefix}{table}` ({', '.join(cols)}) USING parquet"


def create_shop_tables(spark: SparkSession, prefix: str = "", source=None) -> DataFrame:
    """Create the nine empty shop tables (if absent) and describe their columns:
    declared type, whether the declaration requires a value, and the default.

    With ``source`` (a table bundle), each column also gets ``source_null_count``,
    the NULLs the given data holds there: what a load must fill from a default
    or reject (one aggregation pass per table).
    """
    from functools import reduce

    from pyspark.sql import functions as F

    ensure_database(spark)
    rows = []
    for table in SHOP_TABLES:
        spark.sql(table_ddl(table, prefix))
        required = {primary_key(table), *NOT_NULL_COLUMNS.get(table, ())}
        for col in spark.catalog.listColumns(f"{DATABASE}.{prefix}{table}"):
            rows.append((table, col.name, col.dataType, col.name in required,
                         COLUMN_DEFAULTS.get((table, col.name))))
    declared = spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, required boolean, default_value string"
    )
    if source is None:
        return declared
    counts = []
    for table in SHOP_TABLES:
        df = source[table]
        stacked = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("source_null_count"))
            for c in df.columns
        ])
        counts.append(df.agg(stacked.alias("_c")).select(F.inline("_c")).withColumn("table_name", F.lit(table)))
    nulls = reduce(DataFrame.unionByName, counts)
    return declared.join(nulls, ["table_name", "column_name"], "left")


def snake_case(name: str) -> str:
    """``OrderID`` -> ``order_id``, ``CustomerName`` -> ``customer_name``, ``Unit Price`` -> ``unit_price``."""
    out = []
    for i, ch in enumerate(name.strip()):
        if ch in " -.":
            out.append("_")
        elif ch.isupper() and i > 0 and (
            not name[i - 1].isupper() or (i + 1 < len(name) and name[i + 1].islower())
        ) and name[i - 1] not in " -._":
            out.append("_" + ch.lower())
        else:
            out.append(ch.lower())
    return "".join(out).replace("__", "_")


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Rename columns to snake_case and cast them to the table's canonical types.

    Flags given as 1/0 (numbers or text) or true/false become booleans; a
    value that does not convert becomes NULL (so the validation job reports
    it instead of the load failing); a canonical column the input lacks is NULL
    (defaults are applied on insert or by the validation job); input columns
    outside the schema are dropped.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    by_name = {snake_case(c): c for c in df.columns}
    cols = []
    for field in schema_of(table).fields:
        source = by_name.get(field.name)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{source}`")
        if isinstance(field.dataType, T.BooleanType):
            text = F.lower(F.trim(col.cast("string")))
            col = F.when(text.isin("1", "true", "t", "yes"), True).when(text.isin("0", "false", "f", "no"), False)
        cols.append(col.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_rows(df: DataFrame, table: str, prefix: str = "") -> None:
    """Conform ``df`` and append it to the declared table (created if absent)."""
    spark = df.sparkSession
    ensure_database(spark)
    spark.sql(table_ddl(table, prefix))
    conform_table(df, table).write.insertInto(f"{DATABASE}.`{prefix}{table}`")
