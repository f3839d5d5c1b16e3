"""Removal of repeated byte strings with difference-cover suffix arrays.

Stretches of text that may repeat meet in one task (see ``repeats``). There the
suffixes at two of every three positions, the difference cover, are sorted by their
first three symbols; equal triples are told apart by sorting the string of triple
names in the same way; the remaining suffixes follow from their first symbol and the
rank behind it and are merged in. Neighbours in the suffix array that agree in
``length`` bytes are repeats, and all but the first occurrence are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import arrow_schema_of, narrow, to_batch
from shoplens.llm.hashing import eight_bytes, mix, range_hashes
from shoplens.llm.repeats import id_of_place, merged, repeated_ranges, with_place

LENGTH = 100
# Bytes whose hash makes a position a landmark.
LANDMARK_BYTES = 24
# Three numbers up to this one can be packed into a long.
PACKED_SYMBOLS = 2_000_000


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order."""
    n = len(symbols)
    s = np.r_[np.unique(symbols, return_inverse=True)[1] + 1, 0, 0, 0].astype(np.int64)
    base = int(s.max(initial=0)) + 1
    at = np.arange(n + (n % 3 == 1))  # a position behind the end keeps the two halves of the names apart
    cover = np.r_[at[at % 3 == 1], at[at % 3 == 2]]
    pairs = s[:-1] * base + s[1:]
    if base > PACKED_SYMBOLS:  # three symbols no longer fit a long, but a pair's rank and a symbol do
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[cover] * base + s[cover + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    if len(distinct) < len(cover):
        order = suffix_array(names + 1)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 4, np.int64)
    rank[cover[order]] = np.arange(1, len(cover) + 1)
    sampled = cover[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    ranks = len(cover) + 2
    by_one = s[rest] * ranks + rank[rest + 1]
    order = np.argsort(by_one)
    rest, by_one = rest[order], by_one[order]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(s[ones] * ranks + rank[ones + 1], by_one)
    by_two = pairs[rest] * ranks + rank[rest + 2]
    before += np.searchsorted(pairs[twos] * ranks + rank[twos + 2], by_two)
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    out[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    out[free] = sampled
    return out


class ByteRepeats:
    """Finds byte strings of a certain length that also start earlier."""

    keeps_first = True

    def __init__(self, length: int = LENGTH):
        if length < LANDMARK_BYTES:
            raise ValueError(f"length must be at least {LANDMARK_BYTES}")
        self.window = length

    def landmarks(self, texts):
        """The landmark of a window is its ``LANDMARK_BYTES`` string with the smallest hash, the first of equals."""
        sizes = np.array([len(t) for t in texts], np.int64)
        text = np.frombuffer(b"".join(texts), np.uint8)
        count = len(text) - self.window + 1
        if count <= 0:
            none = np.empty(0, np.int64)
            return none, none.view(np.uint64), none.view(np.uint64), none, none
        eight = eight_bytes(text)
        name = np.zeros(len(text) - LANDMARK_BYTES + 1, np.uint64)
        for step in range(0, LANDMARK_BYTES, 8):
            name = mix(name + np.uint64(step + 1) ^ eight[step : step + len(name)])
        low = np.uint64((1 << 32) - 1)
        least = (name & ~low) | np.arange(len(name), dtype=np.uint64)
        choices, span = self.window - LANDMARK_BYTES + 1, 1
        while 2 * span <= choices:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < choices:
            least = np.minimum(least[: len(least) - (choices - span)], least[choices - span :])
        chosen = (least[:count] & low).astype(np.int64)
        starts = np.r_[0, np.cumsum(sizes)]
        owner = np.repeat(np.arange(len(texts)), sizes)[:count]
        valid = np.arange(count) + self.window <= starts[owner + 1]
        first = np.flatnonzero(valid & np.r_[True, (np.diff(chosen) != 0) | (np.diff(owner) != 0)])
        stop = np.r_[np.flatnonzero(~valid), count]
        ends = np.minimum(np.r_[first[1:], count], stop[np.searchsorted(stop, first)])
        content = range_hashes(name, first, ends + self.window - LANDMARK_BYTES)
        return owner[first], name[chosen[first]], content, first - starts[owner[first]], ends - first

    def stretches(self, text, starts, counts):
        more = self.window - 1
        return [text[a : a + n + more] for a, n in zip(starts.tolist(), counts.tolist())]

    def repeated(self, names, stretches, places, copied):
        sizes = np.array([len(s) for s in stretches], np.int64)
        starts = np.r_[0, np.cumsum(sizes)]
        text = np.frombuffer(b"".join(stretches), np.uint8)
        owner = np.repeat(np.arange(len(stretches)), sizes)
        begins = np.arange(len(text)) + self.window <= starts[owner + 1]
        order = suffix_array(text)
        order = order[begins[order]]
        same = np.r_[False, self._agree(text, order[:-1], order[1:])] if len(order) else np.empty(0, bool)
        group = np.cumsum(~same)
        # In each group of equal strings, all but the earliest are repeats.
        start = places[owner[order], 2] + order - starts[owner[order]]
        by_place = np.lexsort((start, places[owner[order], 1], places[owner[order], 0], group))
        later = np.r_[False, np.diff(group[by_place]) == 0][: len(order)]
        flags = np.zeros(len(text), bool)
        flags[order[by_place[later]]] = True
        return [flags[a : b - self.window + 1] for a, b in zip(starts, starts[1:])]

    def _agree(self, text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the strings at two positions agree in the window's length, eight bytes at a time."""
        eight = eight_bytes(text)
        left = np.arange(len(a))
        for step in [*range(0, self.window - 8, 8), self.window - 8]:
            left = left[eight[a[left] + step] == eight[b[left] + step]]
        out = np.zeros(len(a), bool)
        out[left] = True
        return out


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    document; strings are judged on the given texts. Returns a row for each input
    row: ``doc_id``, ``n_bytes``, ``removed`` (array of byte ranges) and ``kept``, the
    remaining bytes, which may begin or end inside a character. NULL texts are empty.
    """
    placed = with_place(narrow(docs, id_col, text_col))
    ranges = repeated_ranges(placed, ByteRepeats(length))
    kind = "doc_id long, n_bytes long, removed array<struct<from:int,to:int>>, kept binary"
    schema = arrow_schema_of(docs, kind)

    def cut(batches):
        for batch in batches:
            out = {name: [] for name in schema.names}
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                text = (text or "").encode()
                removed = merged([(r["from"], r["to"]) for r in found or []])
                edges = [0, *(e for r in removed for e in r), len(text)]
                out["doc_id"].append(doc_id)
                out["n_bytes"].append(len(text))
                out["removed"].append([{"from": a, "to": b} for a, b in removed])
                out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield to_batch(out, schema)

    joined = placed.join(ranges, ["place_id", "place_hash"], "left").select(id_of_place(), "text", "ranges")
    return joined.mapInArrow(cut, kind)


def removal_digest(removed: DataFrame) -> DataFrame:
    """``remove_repeated_bytes`` in numbers, with a SHA-256 of the remaining bytes."""
    return removed.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
