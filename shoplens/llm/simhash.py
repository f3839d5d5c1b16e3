"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints within three bits are found without comparing all pairs. Each
fingerprint has two 31-bit halves, and two fingerprints that differ in at most
three bits differ in at most one bit of one half. The anchors are the codewords
of the [31,26] Hamming code, which lie within one bit of every 31-bit value. A
half is sent to each anchor within two bits (covering radius plus threshold), so
two halves within one bit of each other always meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.context import materialize
from shoplens.llm.batches import arrow_schema_of, map_texts, narrow, to_batch
from shoplens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
HALF_BITS = 31
# Fingerprints of one anchor that a task compares at once; larger anchors are dealt out in pairs of blocks.
BLOCK = 4096
# Groups up to this size are compared in one vectorised sweep, larger ones by growing trees of links.
SWEEP = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, of any type, and ``bits``, the fingerprint as a signed long. NULL texts count as empty."""

    def run(ids, texts):
        bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        yield {"doc_id": ids, "bits": bits.view(np.int64)}

    return map_texts(docs, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for bit in range(HALF_BITS):
        out ^= ((values >> bit) & 1) * (bit + 1)
    return out


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords within two bits of each 31-bit value, with the index of the value."""
    syndrome = _syndromes(half)
    flip = np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    found, index = [half ^ flip], [np.arange(len(half))]
    for a in range(1, HALF_BITS + 1):
        b = a ^ syndrome
        two = np.flatnonzero((syndrome > 0) & (b > a))
        found.append(half[two] ^ (1 << (a - 1)) ^ (1 << (b[two] - 1)))
        index.append(two)
    return np.concatenate(found), np.concatenate(index)


def _to_anchors(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False)
        for side, shift in enumerate((0, 32)):
            anchor, index = anchors((bits >> shift) & ((1 << HALF_BITS) - 1))
            yield to_batch({"anchor": anchor | (side << HALF_BITS), "bits": bits[index]}, schema)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _tree_links(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what all near pairs would connect, one at most for each member."""
    rest = bits
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = _near(rest, x, max_bits)
            found, rest = rest[near], rest[~near]
            yield np.full(len(found), x), found
            front.extend(found)


def _group_links(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    small = np.repeat(sizes <= SWEEP, sizes)
    k, b = keys[small], bits[small]
    for step in range(1, SWEEP):
        same = np.flatnonzero(k[step:] == k[:-step])
        if not len(same):
            break
        same = same[_near(b[same], b[same + step], max_bits)]
        left.append(b[same])
        right.append(b[same + step])
    for start, size in zip(starts[sizes > SWEEP], sizes[sizes > SWEEP]):
        for a, c in _tree_links(bits[start : start + size], max_bits):
            left.append(a)
            right.append(c)
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column ``bits``) within ``max_bits`` <= 3.

    Members of an anchor are linked by trees, so the number of links stays in
    proportion to the members however dense a group is. An anchor with more than
    ``BLOCK`` fingerprints is dealt out as pairs of blocks to many tasks.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    schema = arrow_schema_of(prints, "anchor long, bits long")
    at = prints.mapInArrow(lambda batches: _to_anchors(batches, schema), "anchor long, bits long")
    large = at.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    cells = at.join(large, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "anchor",
        "bits",
        F.explode(
            F.transform(
                F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
            )
        ).alias("cell"),
    ).select(F.xxhash64("anchor", "cell").alias("cell"), "bits")
    out = arrow_schema_of(prints, "a long, b long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
            bits = np.r_[bits, batch.column(1).to_numpy(zero_copy_only=False)]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last cell may go on
            if whole:
                a, b = _group_links(keys[:whole], bits[:whole], max_bits)
                yield to_batch({"a": a, "b": b}, out)
                keys, bits = keys[whole:], bits[whole:]
        if len(keys):
            a, b = _group_links(keys, bits, max_bits)
            yield to_batch({"a": a, "b": b}, out)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` of the group, for each row."""
    found = materialize(fingerprints(docs, shingle_words))
    prints = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    roots = materialize(connected_components(near_links(prints.select("bits"), max_bits)))
    placed = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(placed.join(least, "root").select("bits", "component_id"), "bits")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document with its fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id that links of at most ``max_bits`` differing bits reach. One
    row comes back for each input row. NULL and empty texts have fingerprint zero
    and are linked like any other. Rows without an id take part; the component of
    a group in which no row has an id is NULL.
    """
    return _grouped(narrow(docs, id_col, text_col), shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept.

    The smallest id stays, a row without an id only where the group has no other. Of rows
    that share an id, the smallest hash of the text decides; of rows equal in both, any one stays.
    """
    key = {
        "_no_id": F.col(id_col).isNull(),
        "_id": F.coalesce(F.col(id_col).cast("long"), F.lit(0)),
        "_hash": F.coalesce(F.xxhash64(text_col), F.lit(0)),
    }
    rows = docs.select(F.struct(*(c.alias(n) for n, c in key.items())).alias("doc_id"), F.col(text_col).alias("text"))
    kept = _grouped(rows, shingle_words, max_bits).filter("doc_id = component_id").select("doc_id.*").distinct()
    return docs.withColumns(key).join(kept, [*key], "left_semi").dropDuplicates([*key]).select(docs.columns)
