"""Removal of repeated passages found by recompression.

A text's words become symbols, and in every round runs of one symbol and certain
pairs of neighbours become one symbol each. A new symbol's name is a hash of what it
stands for, so all tasks name equal runs and pairs alike without asking each other.
Whether a pair merges depends on its two names only. Equal passages therefore get the
same symbols in their interior, and a few high-level symbols that occur again reveal
every long repeat, which is then verified window by window.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import arrow_schema_of, narrow, to_batch
from shoplens.llm.hashing import mix, range_hashes
from shoplens.llm.repeats import NO_ID, id_of_place, merged, repeated_ranges, with_place

WINDOW_WORDS = 35
ROUNDS = 3
# Words whose hashes a worker remembers; it starts anew when they are reached.
CACHE_WORDS = 600_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_HASHES = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


class Symbols:
    """The symbols of a level: name, first word, and the words that decided on the symbol.

    ``text`` keeps symbols of different texts apart. The deciding words reach from
    ``since`` to ``until``; beyond a text's first or last word they reach outside it.
    """

    def __init__(self, name, text, start, since, until):
        self.name, self.text, self.start, self.since, self.until = name, text, start, since, until

    def _neighbours(self) -> np.ndarray:
        return self.text[1:] == self.text[:-1]

    def _grouped(self, joined: np.ndarray, name: np.ndarray, since: np.ndarray, until: np.ndarray) -> Symbols:
        """One symbol for each run of joined neighbours; ``name`` holds the new names at the run's first symbol."""
        first = np.flatnonzero(np.r_[True, ~joined])
        last = np.r_[first[1:], len(self.name)] - 1
        return Symbols(name[first], self.text[first], self.start[first], since[first], until[last])

    def _reach(self) -> tuple[np.ndarray, np.ndarray]:
        """How far the neighbours' deciding words go on either side."""
        beside = self._neighbours()
        before = np.where(np.r_[False, beside], np.r_[0, self.since[:-1]], -1 << 40)
        after = np.where(np.r_[beside, False], np.r_[self.until[1:], 0], 1 << 40)
        return before, after

    def merge_runs(self) -> Symbols:
        """Name each run of one symbol by the symbol and the run's length. Its ends depend on both neighbours."""
        joined = self._neighbours() & (self.name[1:] == self.name[:-1])
        first = np.flatnonzero(np.r_[True, ~joined])
        length = np.diff(np.r_[first, len(self.name)]).astype(np.uint64)
        name = self.name.copy()
        name[first] = np.where(length > 1, mix(self.name[first] + length * _STEP), self.name[first])
        return self._grouped(joined, name, *self._reach())

    def merge_pairs(self, round_number: int) -> Symbols:
        """Join each neighbour pair whose first name falls on the left side and second on the right."""
        left = (mix(self.name + np.uint64(round_number)) & np.uint64(1)).astype(bool)
        joined = self._neighbours() & left[:-1] & ~left[1:]
        name = self.name.copy()
        name[:-1][joined] = mix(self.name[:-1][joined] * _STEP + mix(self.name[1:][joined]))
        # A pair depends on itself alone; a symbol left over depends on the neighbour it might have joined.
        before, after = self._reach()
        first, second = np.r_[joined, False], np.r_[False, joined]
        since = np.where(~left & ~second, np.minimum(before, self.since), self.since)
        until = np.where(left & ~first, np.maximum(after, self.until), self.until)
        return self._grouped(joined, name, since, until)


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The index of the smallest value in each range, the first of equals. Ranges are not empty."""
    out = np.empty(len(low), np.int64)
    best = np.arange(len(values))
    span, size = 1, high - low
    while span <= size.max(initial=0):
        now = np.flatnonzero((size >= span) & (size < 2 * span))
        a, b = best[low[now]], best[high[now] - span]
        out[now] = np.where(values[b] < values[a], b, a)
        a, b = best[:-span], best[span:]  # from the best of each span to that of spans twice as long
        best = np.where(values[b] < values[a], b, a)
        span *= 2
    return out


class WordRepeats:
    """Finds runs of a certain number of words that occur more than once."""

    keeps_first = False

    def __init__(self, window: int = WINDOW_WORDS):
        self.window = window

    def landmarks(self, texts):
        """The landmark of a window is one of the symbols that the window's words alone decide: of
        those on the highest level, the one with the smallest hash, the first of equals."""
        words = [t.split() for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.r_[0, np.cumsum(sizes)]
        text = np.repeat(np.arange(len(texts)), sizes)
        at = np.arange(len(text))
        symbols = Symbols(word_hashes([w for ws in words for w in ws]), text, at, at, at + 1)
        levels = [symbols]
        for number in range(ROUNDS if len(text) else 0):
            symbols = symbols.merge_runs().merge_pairs(number)
            levels.append(symbols)
        beside = self._hashes(levels[0].name, self.window // 3)
        left = np.flatnonzero(at + self.window <= starts[text + 1])
        chosen, name = np.full(len(text), -1, np.int64), np.zeros(len(text), np.uint64)
        for level in range(len(levels) - 1, -1, -1):
            symbols = levels[level]
            inside = np.flatnonzero((symbols.since >= 0) & (symbols.until <= len(text)))
            low = np.searchsorted(symbols.since[inside], left)
            high = np.searchsorted(symbols.until[inside], left + self.window, "right")
            some = high > low
            symbol = inside[_least(mix(symbols.name[inside] + np.uint64(level)), low[some], high[some])]
            chosen[left[some]] = symbol * len(levels) + level
            name[left[some]] = self._name(symbols, symbol, level, left[some], beside)
            left = left[~some]
        change = np.r_[True, (np.diff(chosen) != 0) | (np.diff(name) != 0) | (np.diff(text) != 0)][: len(text)]
        first = np.flatnonzero((chosen >= 0) & change)
        change = np.r_[np.flatnonzero(change), len(text)]
        ends = change[np.searchsorted(change, first, "right")]
        content = range_hashes(levels[0].name, first, ends + self.window - 1)
        return text[first], name[first], content, first - starts[text[first]], ends - first

    def _name(self, symbols: Symbols, symbol: np.ndarray, level: int, windows: np.ndarray, beside: np.ndarray) -> np.ndarray:
        """Names that also stand for the words beside the symbol, a third of a window of them.

        Short symbols are common, but with their surroundings they are not. The words
        before the symbol are taken where the window holds them, else those behind it.
        """
        size = self.window // 3
        start = symbols.start[symbol]
        end = np.r_[symbols.start[1:], len(beside) + size - 1][symbol]
        before, after = start - size >= windows, end + size <= windows + self.window
        at = np.where(before, start - size, np.where(after, end, 0))
        context = np.where(before | after, beside[at] + before, np.uint64(level))
        return mix(mix(symbols.name[symbol] + np.uint64(level)) + context)

    def _hashes(self, words: np.ndarray, size: int) -> np.ndarray:
        """The hash of so many words from each position on."""
        if len(words) < size:
            return np.zeros(1, np.uint64)
        out = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            out = out * (_STEP | np.uint64(1)) + words[k : k + len(out)]
        return mix(out)

    def stretches(self, text, starts, counts):
        """A hash for each window, in a row."""
        hashes = self._hashes(word_hashes(text.split()), self.window)
        return [hashes[a : a + n].tobytes() for a, n in zip(starts.tolist(), counts.tolist())]

    def repeated(self, names, stretches, places, copied):
        sizes = np.array([len(s) // 8 for s in stretches], np.int64)
        owner = np.repeat(np.arange(len(stretches)), sizes)
        hashes = np.frombuffer(b"".join(stretches), np.uint64)
        order = np.lexsort((hashes, names[owner]))
        same = (np.diff(hashes[order]) == 0) & (np.diff(names[owner[order]]) == 0)
        flags = copied[owner]
        flags[order[1:][same]] = True
        flags[order[:-1][same]] = True
        return np.split(flags, np.cumsum(sizes)[:-1])


def _cut(text: str | None, ranges: list[dict] | None) -> tuple[int, list[dict], str | None]:
    """The number of words, the merged word ranges, and the text without them."""
    raw = (text or "").encode()
    if ranges is None or not len(ranges):
        return len(raw.split()), [], text
    removed = merged([(r["from"], r["to"]) for r in ranges])
    begins = [m.start() for m in _WORD.finditer(raw)] + [len(raw)]
    edges = [0, *(begins[e] for r in removed for e in r), len(raw)]
    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(begins) - 1, [{"from": a, "to": b} for a, b in removed], kept.decode()


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each text without the words of any run of ``window_words`` words that occurs elsewhere too.

    No occurrence is kept; runs are judged on the given texts. Returns a row for each
    input row: ``doc_id``, ``n_words``, ``removed`` (array of word ranges) and ``kept``,
    the text left, with its white space. NULL texts have no words and stay NULL. Rows
    equal in id and text are one document.
    """
    placed = with_place(narrow(docs, id_col, text_col))
    ranges = repeated_ranges(placed, WordRepeats(window_words))
    kind = "doc_id long, n_words long, removed array<struct<from:int,to:int>>, kept string"
    schema = arrow_schema_of(docs, kind)

    def cut(batches):
        for batch in batches:
            ids, texts, found = (c.to_pylist() for c in batch.columns)
            rows = [_cut(t, r) for t, r in zip(texts, found)]
            columns = [list(c) for c in zip(*rows)] or [[], [], []]
            yield to_batch(dict(zip(schema.names, [ids, *columns])), schema)

    joined = placed.join(ranges, ["place_id", "place_hash"], "left").select(id_of_place(), "text", "ranges")
    return joined.mapInArrow(cut, kind)


def passages_digest(removed: DataFrame) -> DataFrame:
    """``remove_repeated_passages`` in numbers, with a SHA-256 of the words left, joined by one space."""
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    return removed.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from its texts; all rows and all columns stay."""
    placed = with_place(narrow(docs, id_col, text_col))
    ranges = repeated_ranges(placed, WordRepeats()).toDF("_cut_id", "_cut_hash", "_cut_ranges")

    @F.pandas_udf("string")
    def kept(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, r)[2] for t, r in zip(texts, found)], dtype=object)

    same = (F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)) == F.col("_cut_id")) & (
        F.xxhash64(docs[text_col]) == F.col("_cut_hash")
    )
    found = F.col("_cut_ranges")
    text = F.when(found.isNull(), F.col(text_col)).otherwise(kept(F.col(text_col), found))
    return docs.join(ranges, same, "left").withColumn(text_col, text).select(docs.columns)
