"""Benchmark decontamination with suffix arrays over the training texts.

Documents are handled in shards. A shard's word sequence, written in the ids of
the benchmark's words, gets a suffix array over the places where a benchmark
window could start; every benchmark suffix is then looked up in it by binary
search. Neighbouring hits on one diagonal join into the longest verbatim matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, narrow, stored

WINDOW_WORDS = 13
# A document is contaminated when hits cover one word in this many, or more.
HIT_ONE_IN = 20
# Benchmark text that one pass over the documents carries to every task.
PASS_BYTES = 32_000_000

# Letters a-z, digits and all non-ASCII bytes stay; A-Z become small; the rest separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Windows:
    """The windows of benchmark items: sorted keys of ``WINDOW_WORDS`` word ids, and where each comes from."""

    vocabulary: dict[bytes, int]
    keys: np.ndarray
    length: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    names: list[str]


def _keys(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Byte strings of ``width`` ids from each start, which sort like the suffixes there."""
    padded = np.r_[ids, np.zeros(width, ids.dtype)].astype(">u4")
    rows = padded[starts[:, None] + np.arange(width)]
    return np.ascontiguousarray(rows).view(f"S{4 * width}").ravel()


def benchmark_windows(items: list[tuple[str, bytes]], width: int = WINDOW_WORDS) -> Windows:
    """All windows of (name, text) items; an item of fewer words, but not none, is one window."""
    vocabulary: dict[bytes, int] = {}
    keys, length, item, offset = [np.empty(0, f"S{4 * width}")], [], [], []
    for number, (_, text) in enumerate(items):
        ids = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], np.uint32)
        if len(ids):
            starts = np.arange(max(1, len(ids) - width + 1))
            keys.append(_keys(ids, starts, width))
            length.append(np.full(len(starts), min(width, len(ids))))
            item.append(np.full(len(starts), number))
            offset.append(starts)
    join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
    return Windows(vocabulary, np.concatenate(keys), join(length), join(item), join(offset), [n for n, _ in items])


def match_shard(texts: list[bytes], windows: Windows, width: int = WINDOW_WORDS):
    """Word counts of the texts, and matches as arrays (text, word, item, item word, words), longest possible."""
    get = windows.vocabulary.get
    counts, parts = [], []
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        parts.append(np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)))
        parts.append(np.zeros(1, np.uint32))  # matches end with the text
    ids = np.concatenate(parts) if parts else np.empty(0, np.uint32)
    none = [np.empty(0, np.int64)] * 5
    if not len(windows.keys) or not len(ids):
        return counts, none
    stops = np.flatnonzero(ids == 0)
    room = stops[np.searchsorted(stops, np.arange(len(ids)))] - np.arange(len(ids))
    starts = np.flatnonzero(room >= windows.length.min())
    keys = _keys(ids, starts, width)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = starts[order], keys[order]
    # A short item matches every suffix that begins with it: up to its key followed by the highest ids.
    upper = windows.keys.astype(f"S{4 * width}").copy()
    short = np.flatnonzero(windows.length < width)
    raw = upper.view(np.uint8).reshape(len(upper), 4 * width)
    for k in short:
        raw[k, 4 * windows.length[k] :] = 255
    low = np.searchsorted(keys, windows.keys, "left")
    high = np.searchsorted(keys, upper, "right")
    hits = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(hits)), hits)
    at = suffixes[np.repeat(low - np.r_[0, np.cumsum(hits)[:-1]], hits) + np.arange(len(window))]
    item, offset, length = windows.item[window], windows.offset[window], windows.length[window]
    # Hits that follow each other in the text and in the item are one longer match.
    order = np.lexsort((at, at - offset, item))
    at, item, offset, length = at[order], item[order], offset[order], length[order]
    first = np.flatnonzero(
        np.r_[True, (np.diff(item) != 0) | (np.diff(at - offset) != 0) | (np.diff(at) != 1)][: len(at)]
    )
    last = np.r_[first[1:], len(at)][: len(first)] - 1
    text_starts = np.r_[0, np.cumsum(np.array(counts) + 1)[:-1]]
    text = np.searchsorted(text_starts, at[first], "right") - 1
    return counts, [text, at[first] - text_starts[text], item[first], offset[first], at[last] - at[first] + length[last]]


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Benchmark items in blocks of bounded size. Items are dealt by hash, so that each block can be read alone."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // PASS_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [benchmark.filter(block == b) for b in range(blocks)]


def find_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Verbatim matches of benchmark text in each document.

    Returns a row for each input row: ``doc_id``, ``n_words`` and ``matches``, an array
    of (item_id, word, item_word, words) with positions and lengths in words. NULL
    texts have no words. ``benchmark`` has ``item_id`` and ``text``; items without an
    id go by an empty name, items without words match nothing.

    A large benchmark is matched in several passes, one block of it at a time. What they
    find is put together by a stored key of each row, as ids may repeat or be missing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna(subset="text").distinct()
    kind = "array<struct<item_id:string,word:long,item_word:long,words:long>>"

    def match(texts: DataFrame, block: DataFrame) -> tuple[DataFrame, Broadcast]:
        """The matches of one block, by the first column of ``texts``."""
        rows = [(i or "", t.encode()) for i, t in block.collect()]
        carried = docs.sparkSession.sparkContext.broadcast(benchmark_windows(rows, window_words))
        key = texts.columns[0]

        def run(keys, texts):
            windows = carried.value
            counts, (text, word, item, item_word, words) = match_shard(texts, windows, window_words)
            order = np.argsort(text, kind="stable")
            offsets = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
            matches = pa.StructArray.from_arrays(
                [pa.array([windows.names[i] for i in item[order]], pa.string()), word[order], item_word[order], words[order]],
                ["item_id", "word", "item_word", "words"],
            )
            yield {key: keys, "n_words": counts, "matches": pa.ListArray.from_arrays(pa.array(offsets), matches)}

        return map_texts(texts, run, f"{key} long, n_words long, matches {kind}"), carried

    texts, blocks = narrow(docs, id_col, text_col), _blocks(items)
    if len(blocks) == 1:
        return match(texts, blocks[0])[0]
    keyed = stored(texts.withColumn("row", F.monotonically_increasing_id()), "keyed-texts")
    passes = []
    for block in blocks:
        found, carried = match(keyed.select("row", "text"), block)
        passes.append(stored(found, "benchmark-matches"))
        carried.destroy()
    merged = reduce(DataFrame.unionByName, passes).groupBy("row", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    return keyed.select("row", "doc_id").join(merged, "row").select("doc_id", "n_words", "matches")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many words benchmark windows hit, in which items, and whether that is contamination.

    Adds ``n_hit`` (words inside any match), ``items`` (sorted distinct item ids) and
    ``contaminated`` to the columns of ``find_matches``.
    """
    found = find_matches(docs, benchmark, id_col, text_col)
    # Covered words: each match, in order, adds what lies beyond the furthest end so far.
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["word"].alias("at"), (m["word"] + m["words"]).alias("to"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    covered = F.aggregate(
        spans,
        start,
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["to"] - F.greatest(s["at"], a["to"]), F.lit(0))).alias("n"),
            F.greatest(a["to"], s["to"]).alias("to"),
        ),
        lambda a: a["n"],
    )
    return found.withColumn("n_hit", covered).withColumns(
        {
            "items": F.array_sort(F.array_distinct("matches.item_id")),
            "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_ONE_IN >= F.col("n_words")),
        }
    )


def contamination_digest(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` in short: the number of items hit and a SHA-256 of their ids, comma-joined."""
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated ones, all columns kept.

    Rows go by a 64-bit hash of id and text, so each is judged by its own text, whatever its id.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    keyed = docs.select(row.alias("doc_id"), F.col(text_col).alias("text"))
    gone = contamination(keyed, benchmark).filter("contaminated").select(F.col("doc_id").alias("_gone_row")).distinct()
    return docs.join(gone, row == F.col("_gone_row"), "left_anti")
