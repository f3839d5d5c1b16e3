"""Running text functions over Arrow batches of a documents table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.context import scratch_path

# Rows of one Arrow batch. Texts may be long, so batches hold few rows.
BATCH_ROWS = 1000


def narrow(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that text operators read, under fixed names, whatever else ``docs`` has."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def map_texts(
    docs: DataFrame,
    function: Callable[[list[int | None], list[bytes]], Iterable[dict[str, object]]],
    schema: str,
) -> DataFrame:
    """Apply ``function(ids, texts)`` to each batch of (doc_id, text) rows.

    Texts come as UTF-8 bytes, NULL as empty bytes. The function yields columns
    by name, in blocks of any length, which become rows of ``schema``.
    """
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    arrow_schema = arrow_schema_of(docs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for columns in function(batch.column(0).to_pylist(), texts):
                yield to_batch(columns, arrow_schema)

    return docs.mapInArrow(run, schema)


def arrow_schema_of(df: DataFrame, schema: str) -> pa.Schema:
    """The Arrow schema for a Spark schema given as text."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, type=f.type) for f in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared scratch folder, and read back.

    For large intermediate tables that are read more than once: smaller than a
    checkpoint, as safe against lost executors, and only needed columns are read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
