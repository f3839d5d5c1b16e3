"""Exact top-k search by inner product with segment statistics.

A vector is cut into equal segments, each kept as its mean and deviation. Between
two vectors they give a lower bound of the distance, and with the exact norms an
upper bound of the inner product. Candidates are tried against few long segments
first, then more short ones, and only survivors get their exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.context import scratch_path, stored
from shoplens.llm.batches import arrow_schema_of, to_batch

# Segments of each resolution, coarse to fine.
RESOLUTIONS = (4, 16)
SCALE = 1024
QUERIES_OF_BLOCK = 8192
# Candidates that are compared with a block of queries at once.
CANDIDATES_OF_STEP = 1024
# Integer products of doubles are exact up to here.
_EXACT = 2.0**53


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * component) as doubles. Vectors that are NULL or hold
    NULL or non-finite components are left out."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(v.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(v, lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("v"),
    )


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, weighted so that a plain product of two rows
    bounds the inner product of the two vectors from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    mean = np.stack([p.mean(axis=1) for p in parts], axis=1)
    deviation = np.stack([p.std(axis=1) for p in parts], axis=1)
    return np.hstack([mean * root, deviation * root])


def _matrix(column: pa.Array, width: int, rows: int = -1) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, width)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, however large the session's batches are."""
    for batch in batches:
        for start in range(0, len(batch), CANDIDATES_OF_STEP):
            yield batch.slice(start, CANDIDATES_OF_STEP)


def products(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products, kept within the range of a long."""
    if (np.abs(candidates) @ np.abs(query)).max(initial=0) < _EXACT:
        return (candidates @ query).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(query, c)) for c in candidates]
    return np.array([max(-(1 << 63), min((1 << 63) - 1, p)) for p in whole], np.int64)


class Best:
    """The k best candidates of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = [segment_statistics(queries, n) for n in RESOLUTIONS]
        self.score = [np.empty(0, np.int64)] * len(ids)
        self.found = [np.empty(0, np.int64)] * len(ids)

    def offer(self, ids: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray]) -> None:
        """Try some candidates, given with their statistics on each level."""
        # Room for the rounding of the bounds themselves.
        slack = 1e-9 * (np.linalg.norm(vectors, axis=1).max(initial=0) * np.linalg.norm(self.queries, axis=1) + 1)
        coarse = self.levels[0] @ levels[0].T
        for q in range(len(self.ids)):
            least = self.score[q][-1] if len(self.score[q]) == self.k else -np.inf
            left = np.flatnonzero((coarse[q] >= least - slack[q]) & (ids != self.ids[q]))
            for own, other in zip(self.levels[1:], levels[1:]):
                left = left[other[left] @ own[q] >= least - slack[q]]
            if len(left):
                score = np.r_[self.score[q], products(self.queries[q], vectors[left])]
                found = np.r_[self.found[q], ids[left]]
                order = np.lexsort((found, ~score))[: self.k]  # ~ reverses integers without overflow
                self.score[q], self.found[q] = score[order], found[order]


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Components become floor(1024 * x) first, so scores are exact integers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id;
    fewer rows where there are fewer candidates. A candidate with the query's own id
    is left out; vectors without an id, of another length than the query, NULL or
    with NULL or non-finite components take no part. Scores beyond a long stay at its limits.

    The candidates' statistics are computed and stored once. Queries go to the tasks in
    blocks of bounded size; each block is one pass over the stored candidates, which are
    never shuffled. Only each task's best rows are. They are stored before the next block
    is read, so a task holds one block of queries and few candidates at a time.
    """
    asked = scaled(queries, id_col, vector_col).dropna(subset="vec_id")
    measured = "vec_id long, v array<double>, " + ", ".join(f"level{n} array<double>" for n in RESOLUTIONS)
    measured_schema = arrow_schema_of(candidates, measured)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            widths_here = batch.column(1).value_lengths().to_numpy()
            for width in np.unique(widths_here):
                own = batch.filter(pa.array(widths_here == width))
                levels = [segment_statistics(_matrix(own.column(1), width), n) for n in RESOLUTIONS]
                columns = [own.column(0), own.column(1), *(list(level) for level in levels)]
                yield to_batch(dict(zip(measured_schema.names, columns)), measured_schema)

    pool = scaled(candidates, id_col, vector_col).dropna(subset="vec_id").filter(F.size("v") > 0)
    pool = stored(pool.mapInArrow(measure, measured), "measured-vectors")
    widths = asked.groupBy(F.size("v").alias("width")).count().filter("width > 0").collect()
    kind = "query_id long, vec_id long, score long"
    schema = arrow_schema_of(candidates, kind)
    spark = candidates.sparkSession
    path = scratch_path(spark, "best-vectors")
    spark.createDataFrame([], kind).write.parquet(path)
    for width, count in widths:
        blocks = -(-count // QUERIES_OF_BLOCK)
        sized = asked.filter(F.size("v") == width)
        for block in range(blocks):
            rows = sized.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).distinct().collect()
            carried = spark.sparkContext.broadcast(
                (np.array([r.vec_id for r in rows], np.int64), np.array([r.v for r in rows], float).reshape(-1, width))
            )

            def search(batches: Iterator[pa.RecordBatch], carried=carried, width=width) -> Iterator[pa.RecordBatch]:
                best = Best(*carried.value, k)
                for batch in _steps(batches):
                    ids, vectors, *levels = batch.columns
                    levels = [_matrix(level, -1, len(ids)) for level in levels]
                    best.offer(ids.to_numpy(zero_copy_only=False), _matrix(vectors, width), levels)
                for q, score, ids in zip(best.ids, best.score, best.found):
                    yield to_batch({"query_id": np.full(len(ids), q), "vec_id": ids, "score": score}, schema)

            pool.filter(F.size("v") == width).mapInArrow(search, kind).write.mode("append").parquet(path)
            carried.destroy()
    found = spark.read.schema(kind).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def every_hundredth(vectors: DataFrame) -> DataFrame:
    """The standing query set: vectors whose ``vec_id`` is divisible by 100."""
    return vectors.filter(F.col("vec_id") % 100 == 0)
