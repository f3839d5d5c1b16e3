"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a vector of transformed text statistics. Each quality class
is a normal distribution whose covariance is shrunk towards the covariance of all
labelled documents and towards its own diagonal. The score is the probability of
class 1, from the difference of the two log densities; it needs only the Cholesky
factor of each covariance, which is computed once.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.context import materialize
from shoplens.llm.batches import map_texts, narrow

# Share of the covariance over both classes, and of the diagonal, in each class covariance.
POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.05
# Rejects only documents that are clearly of low quality.
KEEP_SCORE = 0.3

# Words or lines of ordinary prose that each rate is blended with, and characters.
PRIOR_WORDS = 20
PRIOR_CHARS = 100

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SENTENCE_MARKS = b".,;:?'\"-()"
_SPACE = b" \t\n\r\x0b\x0c"
_TAG = re.compile(rb"<[^<>]*>|https?:")


def text_statistics(text: bytes) -> list[float]:
    """Transformed statistics of one whole text; all are finite for empty texts too.

    Length alone says little about quality, so every entry is a rate. Rates of short
    texts are drawn towards those of ordinary prose, by ``PRIOR_WORDS`` words
    of it, because a few words show no rate reliably.
    """
    n = len(text)
    words = text.split()
    w = len(words)
    lines = [line for line in text.split(b"\n") if line]
    letters = n - len(text.translate(None, _LETTERS))
    upper = n - len(text.translate(None, _UPPER))
    digits = n - len(text.translate(None, _DIGITS))
    marks = n - len(text.translate(None, _SENTENCE_MARKS))
    space = n - len(text.translate(None, _SPACE))
    symbols = n - letters - digits - marks - space

    def rate(part: float, whole: float, usual: float, weight: int = PRIOR_WORDS) -> float:
        return (part + weight * usual) / (whole + weight)

    def share(part: float, whole: float, usual: float = 0.0, weight: int = PRIOR_WORDS) -> float:
        """Square roots spread out the many shares near zero."""
        return math.sqrt(rate(part, whole, usual, weight))

    return [
        math.log1p(rate(n - space, w, 5.5)),
        share(letters, n, 0.8, PRIOR_CHARS),
        share(upper, n, 0.03, PRIOR_CHARS),
        share(digits, n, 0.0, PRIOR_CHARS),
        share(marks, n, 0.03, PRIOR_CHARS),
        share(symbols, n, 0.0, PRIOR_CHARS),
        share(space, n, 0.15, PRIOR_CHARS),
        share(w - len(set(words)), w, 0.3),
        share(sum(map(operator.eq, words, words[1:])), w),
        share(len(lines) - len(set(lines)), len(lines)),
        math.log1p(rate(w, text.count(b".") + 1, 10)),
        share(len(_TAG.findall(text)), w),
        share(text.count(b"!"), w),
        share(text.count(b"|"), w),
    ]


DIMENSIONS = len(text_statistics(b""))


def statistics_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (array of double) of every document."""

    def run(ids, texts):
        yield {"doc_id": ids, "stats": [text_statistics(t) for t in texts]}

    return map_texts(docs, run, "doc_id long, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class: log prior, mean, inverse Cholesky factor and log determinant."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [
            self.log_prior[c] - self.log_det[c] / 2 - (((stats - self.mean[c]) @ self.whiten[c].T) ** 2).sum(axis=1) / 2
            for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, pooled_share: float = POOLED_SHARE, diagonal_share: float = DIAGONAL_SHARE) -> QualityModel:
    """Fit on ``stats`` and ``quality`` (0 or 1) of all given rows.

    Spark sums the first and second moments; the driver sees one number for each
    class and pair of statistics. A class without rows takes the mean and
    covariance of all rows, so that scores stay defined.
    """
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
    x = [F.col("stats")[i] for i in range(DIMENSIONS)]
    moments = (
        labelled.filter("quality in (0, 1)")
        .groupBy("quality")
        .agg(F.count("*"), F.array(*[F.sum(v) for v in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]))
        .collect()
    )
    count, total, square = np.zeros(2), np.zeros((2, DIMENSIONS)), np.zeros((2, DIMENSIONS, DIMENSIONS))
    for quality, n, first, second in moments:
        count[quality], total[quality] = n, first
        for (i, j), v in zip(pairs, second):
            square[quality, i, j] = square[quality, j, i] = v

    def normal(n: float, s: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return s / max(n, 1), q / max(n, 1) - np.outer(s, s) / max(n, 1) ** 2

    all_mean, pooled = normal(count.sum(), total.sum(axis=0), square.sum(axis=0))
    means, whitens, dets = [], [], []
    for c in (0, 1):
        mean, own = normal(count[c], total[c], square[c]) if count[c] else (all_mean, pooled)
        covariance = (1 - pooled_share - diagonal_share) * own + pooled_share * pooled
        covariance += diagonal_share * np.diag(np.diag(own)) + 1e-6 * np.eye(DIMENSIONS)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        whitens.append(np.linalg.inv(factor))
        dets.append(2 * np.log(np.diag(factor)).sum())
    prior = np.log((count + 1) / (count.sum() + 2))
    return QualityModel(prior, np.array(means), np.array(whitens), np.array(dets))


def held_out(column: str = "doc_id", folds: int = 5, fold: int = 0):
    """Whether a row is kept from training: the CRC-32 of its id as text falls in ``fold``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def _known(labels: DataFrame) -> DataFrame:
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    return known.dropna().distinct()


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document, learning from labelled documents outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``KEEP_SCORE`` on), a row for each input row. NULL texts count as empty. Labels
    other than 0 and 1 and rows without an id teach nothing but documents without an
    id are scored. Without any labels every score is 0.5.
    """
    table = materialize(statistics_table(narrow(docs, id_col, text_col)))
    model = fit(table.filter(~held_out()).join(_known(labels), "doc_id"))

    def run(batches):
        for batch in batches:
            stats = np.stack(batch["stats"].to_numpy()) if len(batch) else np.empty((0, DIMENSIONS))
            yield batch[["doc_id"]].assign(score=model.score(stats))

    return table.mapInPandas(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those scored as low quality, by the model of ``score_quality``.

    Each row is judged by its own text, whatever its id. All columns stay.
    """
    known = _known(labels)
    taught = narrow(docs, id_col, text_col).filter(~held_out()).join(known, "doc_id", "left_semi")
    model = fit(statistics_table(taught).join(known, "doc_id"))

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        stats = np.array([text_statistics((t or "").encode()) for t in texts]).reshape(-1, DIMENSIONS)
        return pd.Series(model.score(stats) >= KEEP_SCORE)

    return docs.filter(good(F.col(text_col)))
