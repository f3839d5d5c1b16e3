"""Whitening of embedding vectors: their main directions, each scaled to variance one.

Vectors are turned into fixed-point numbers, so that their sums are exact. Centred rows
become the blocks of a distributed matrix. Its product with its own transpose gives the
covariance, whose eigenvectors are found locally, as it only grows with the vectors'
length. A second distributed product projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.context import stored
from shoplens.llm.batches import arrow_schema_of, to_batch

COMPONENTS = 8
# Fixed-point numbers: steps of an entry's unit, and what is added so that they are usually positive.
STEPS, SHIFT = 1024, 100_000
# Entries of no greater size than this are exact; larger ones count as this.
LARGEST = 2.0**50
# Rows in a block of the matrix.
BLOCK_ROWS = 512
# A direction with a smaller share of the variance than this holds only rounding errors.
LEAST_SHARE = 1e-12


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int, int]:
    """Rows with whole vectors of the most common length (the longer, if tied), their number and that length."""
    c = F.col(vector_col).cast("array<double>")
    found = vectors.select(F.col(id_col).alias("vec_id"), c.alias("vector")).filter(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    size = F.size("vector").alias("size")
    common = found.groupBy(size).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    size, n = common or (0, 0)
    return found.filter(F.size("vector") == size), n, size


def _fixed_point(column: pa.Array, size: int) -> np.ndarray:
    entries = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False))
    return np.clip(entries, -LARGEST, LARGEST).astype(np.int64).reshape(-1, size) + SHIFT


def column_sums(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of each dimension's fixed-point numbers."""
    schema = arrow_schema_of(vectors, "dimension int, total long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += _fixed_point(batch.column(1), size).sum(axis=0)
        yield to_batch({"dimension": np.arange(size), "total": total}, schema)

    sums = vectors.mapInArrow(run, "dimension int, total long").groupBy("dimension").agg(F.sum("total"))
    return np.array([total for _, total in sorted(sums.collect())], np.int64)


def _squares(differences: np.ndarray) -> list[int | None]:
    """Exact sums of squares, None where they exceed 63 bits."""
    rough = np.square(differences.astype(float)).sum(axis=1)
    exact = np.square(differences).sum(axis=1)
    return [int(e) if r < 2.0**62 else None for e, r in zip(exact, rough)]


def centred_blocks(vectors: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Blocks of centred rows: ``block`` (its number), ``cells`` (row by row), and the rows' ids and deviations."""
    size = len(sums)
    kind = "part int, place int, vec_ids array<long>, deviations array<long>, cells binary"
    schema = arrow_schema_of(vectors, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(first, BLOCK_ROWS)
                x = _fixed_point(rows.column(1), size)
                cells = np.zeros((BLOCK_ROWS, size))
                cells[: len(x)] = x - sums / n
                yield to_batch({
                    "part": [part], "place": [place], "vec_ids": [rows.column(0).to_pylist()],
                    "deviations": [_squares(n * x - sums)], "cells": [cells.tobytes()],
                }, schema)
                place += 1

    found = stored(vectors.mapInArrow(run, kind), "centred-vectors")
    longest = found.agg(F.max("place")).first()[0] + 1
    return found.withColumn("block", (F.col("part") * longest + F.col("place")).cast("int"))


def as_matrix(blocks: DataFrame, size: int) -> BlockMatrix:
    def block(row) -> tuple[tuple[int, int], DenseMatrix]:
        return (row.block, 0), DenseMatrix(BLOCK_ROWS, size, np.frombuffer(row.cells), isTransposed=True)

    return BlockMatrix(blocks.select("block", "cells").rdd.map(block), BLOCK_ROWS, size)


def scatter(rows: BlockMatrix, tasks: int) -> np.ndarray:
    """The product of the transposed matrix with the matrix itself.

    It is one small block, so its terms are first summed in the given number of tasks.
    """
    turned = rows.transpose()._java_matrix_wrapper
    product = turned.call("multiply", rows._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def main_directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The whitening matrix and each direction's share of the variance, by falling share."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(covariance)
    shares = values / total if total > 0 else np.zeros(len(values))
    kept = shares > LEAST_SHARE
    return vectors * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0), np.where(kept, shares, 0)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the main directions of all vectors, each scaled to variance one.

    Returns ``vec_id``, ``n`` (vectors), ``deviation`` (the exact squared distance of n
    times the vector from the sum of all, NULL beyond 63 bits), ``whitened`` and
    ``explained`` (arrays by component: the projection, and the component's share of the
    variance) and ``identity_error``, how far the covariance of the results is from the
    identity matrix.

    Rows whose vector is NULL, empty or holds NULL or non-finite entries are left out, as
    are vectors of another length than most. Repeated rows count as often as they occur.
    Directions without variance give 0. An empty table gives no rows. Blocks have a fixed
    number of rows, so a task's memory depends on the vectors' length only.
    """
    spark = vectors.sparkSession
    kind = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    rows, n, size = usable(vectors, id_col, vector_col)
    if not n:
        return spark.createDataFrame([], kind)
    blocks = centred_blocks(rows, n, column_sums(rows, size))
    matrix = as_matrix(blocks, size)
    tasks = blocks.rdd.getNumPartitions()
    directions, shares = main_directions(scatter(matrix, tasks) / n, components)
    count = len(shares)

    whitening = spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, count, directions.ravel(), isTransposed=True))], 1)
    projected = matrix.multiply(BlockMatrix(whitening, size, count))
    results = stored(
        spark.createDataFrame(
            projected.blocks.map(lambda b: (b[0][0], bytearray(np.ascontiguousarray(b[1].toArray()).tobytes()))), "block int, cells binary"
        ),
        "whitened-vectors",
    )
    gram = scatter(as_matrix(results, count), tasks) / n
    error = float(np.abs(gram - np.diag((shares > 0).astype(float))).max())
    schema = arrow_schema_of(vectors, kind)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, cells in zip(*[c.to_pylist() for c in batch.columns]):
                many = len(ids)
                yield to_batch({
                    "vec_id": ids, "n": [n] * many, "deviation": deviations,
                    "whitened": np.frombuffer(cells).reshape(-1, count)[:many].tolist(),
                    "explained": [shares.tolist()] * many, "identity_error": [error] * many,
                }, schema)

    return blocks.drop("cells").join(results, "block").select("vec_ids", "deviations", "cells").mapInArrow(rows_of, kind)


def by_component(whitened: DataFrame) -> DataFrame:
    """One row for each vector and component, numbered from 1."""
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return whitened.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation",
        F.col("pair.whitened").alias("whitened"), F.col("pair.explained").alias("explained"), "identity_error",
    )
