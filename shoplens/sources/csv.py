"""Bulk CSV loading under declared schemas, with a quarantine of malformed lines.

Files have a header row, comma separators and double-quote quoting (quotes
doubled inside). Flags are ``True``/``False``, an empty field is NULL and a
quoted empty field is the empty string. ``products.tags`` arrives as JSON
array text. Quoted fields may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.model import schema_of

CORRUPT = "_corrupt_record"
# Marks a quoted empty field while parsing, so it is not confused with NULL.
EMPTY_MARK = "\u0001empty\u0001"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def csv_schema(table: str) -> T.StructType:
    """The table's declared schema as read from text: arrays arrive as JSON text."""
    fields = [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
        for f in schema_of(table).fields
    ]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])


def read_csv_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All lines of the table's CSV folder parsed under its declared schema, with
    ``_corrupt_record`` holding the raw text of lines that do not fit and
    ``_file`` the file each line came from. Nothing is inferred."""
    raw = (
        spark.read.schema(csv_schema(table))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("emptyValue", EMPTY_MARK)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .csv(folder)
    )
    cols = []
    for field in schema_of(table).fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            col = F.from_json(F.when(col != EMPTY_MARK, col), field.dataType)
        elif isinstance(field.dataType, T.StringType):
            col = F.when(col == EMPTY_MARK, F.lit("")).otherwise(col)
        cols.append(col.alias(field.name))
    return raw.select(*cols, F.col(CORRUPT), F.col("_metadata.file_name").alias("_file"))


def load_csv_table(spark: SparkSession, folder: str, table: str, target: str, quarantine: str) -> tuple[int, int]:
    """Write the well-formed rows of a CSV folder as Parquet at ``target`` and the
    malformed lines, with file name and reason, at ``quarantine``. Returns
    (rows loaded, rows rejected)."""
    from shoplens.context import materialize

    parsed = materialize(read_csv_table(spark, folder, table))
    good = parsed.filter(F.col(CORRUPT).isNull()).drop(CORRUPT, "_file")
    bad = parsed.filter(F.col(CORRUPT).isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col("_file").alias("file_name"),
        F.col(CORRUPT).alias("line"),
        F.lit("field count or value does not match the declared schema").alias("reason"),
    )
    good.write.mode("errorifexists").parquet(target)
    bad.write.mode("errorifexists").parquet(quarantine)
    counts = parsed.agg(
        F.count_if(F.col(CORRUPT).isNull()).alias("loaded"), F.count_if(F.col(CORRUPT).isNotNull()).alias("bad")
    ).first()
    return int(counts["loaded"]), int(counts["bad"])


def load_csv_tables(spark: SparkSession, csv_root: str, out_root: str, tables) -> DataFrame:
    """Load each table's CSV folder ``csv_root/<table>``; one summary row per table."""
    rows = []
    for table in tables:
        loaded, rejected = load_csv_table(
            spark, f"{csv_root}/{table}", table, f"{out_root}/{table}", f"{out_root}/_quarantine/{table}"
        )
        rows.append((table, loaded, rejected))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint")
