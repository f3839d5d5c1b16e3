"""One function of (spark, data_dir) for each corpus job, over whole tables.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.context import scratch_path, tune
from shoplens.llm import (
    decontaminate,
    language_model,
    personal,
    pieces,
    quality,
    recompression,
    simhash,
    suffixes,
    tokenstore,
    topk,
    whitening,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tune(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash fingerprints."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def piece_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL))


def token_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a store and look every document up in it."""
    docs = read_table(spark, data_dir, "documents")
    root = scratch_path(spark, "token-store")
    tokenstore.write_token_store(docs, root, tokenizer_path(WORD_TOKENIZER))
    return tokenstore.checksums(tokenstore.look_up(spark, root, docs))


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier."""
    return suffixes.removal_digest(suffixes.remove_repeated_bytes(read_table(spark, data_dir, "documents")))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class language model scores of every document."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(topk.every_hundredth(vectors), vectors)


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document."""
    docs = read_table(spark, data_dir, "documents")
    return decontaminate.contamination_digest(docs, read_table(spark, data_dir, "benchmark"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    docs = read_table(spark, data_dir, "documents")
    return recompression.passages_digest(recompression.remove_repeated_passages(docs))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal.span_digest(personal.find_personal_data(read_table(spark, data_dir, "documents")))


def whitened_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors projected on their main directions, by component."""
    return whitening.by_component(whitening.whiten(read_table(spark, data_dir, "embeddings")))
