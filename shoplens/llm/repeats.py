"""Finding every window of fixed length that occurs more than once in a corpus.

Comparing all windows would shuffle many times the corpus. Instead each window is
assigned to a landmark inside it, chosen by the window's content alone, so that
equal windows always share their landmark's name. Only landmarks whose name occurs
again are looked at closer, by the stretch of text that holds a landmark's windows.
Stretches with equal content are combined by their hashes, so copied text is not
sent around for every copy. One stretch of each content goes to the task of its name
if other contents share the name, and a finder compares their windows there. (The
windows of one stretch all differ, as each has the landmark at another distance.)

No name has to fit in a task. Stretches that occur again within one step of a task, such
as text that repeats itself, are settled there and only one of them is sent on. Names with
very many stretches are taken apart: each of their windows goes to the task of its own hash.

A window's place is its document's id, then its text's hash, then its start. Rows
equal in id and text are one document; rows without an id come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import BATCH_ROWS, arrow_schema_of, to_batch
from shoplens.llm.hashing import mix

# Bytes of text or of stretches that one vectorised step handles.
STEP_BYTES = 1_000_000
# A name with more stretches than this is compared by single windows.
LARGE_NAME = 50_000
# Stands for a NULL id, before all others.
NO_ID = -(1 << 63)


class Finder(Protocol):
    """What distinguishes one search for repeats from another. Units are bytes or words."""

    window: int
    keeps_first: bool  # whether the first occurrence of a window is no repeat

    def landmarks(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, name, hash of the stretch, first window, number of windows) of each landmark with windows."""

    def stretches(self, text: bytes, starts: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """What must be equal for so many windows from each start to be equal."""

    def repeated(
        self, names: np.ndarray, stretches: list[bytes], places: np.ndarray, copied: np.ndarray
    ) -> list[np.ndarray]:
        """Per stretch, which of its windows are repeats.

        ``places`` has rows (id, text hash, start). ``copied`` says that the whole
        stretch is known to be a repeat. All stretches of a name come together.
        """


def with_place(docs: DataFrame) -> DataFrame:
    """``text``, ``place_id`` and ``place_hash``. The id is not kept beside its place, so that
    all joins by place read one and the same shuffle of the texts; ``id_of_place`` gives it back."""
    return docs.select("text", F.coalesce("doc_id", F.lit(NO_ID)).alias("place_id"), F.xxhash64("text").alias("place_hash"))


def id_of_place() -> Column:
    return F.nullif("place_id", F.lit(NO_ID)).alias("doc_id")


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _settled(
    finder: Finder, ids: np.ndarray, hashes: np.ndarray, text: np.ndarray,
    name: np.ndarray, content: np.ndarray, start: np.ndarray, windows: np.ndarray,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The first landmark of each stretch in these texts, and the ranges (text, from, to) of known repeats.

    ``ids`` and ``hashes`` place the texts; the other arrays are those of ``Finder.landmarks``.
    """
    place = np.stack([ids[text], hashes[text], start])
    order = np.lexsort((*place[::-1], content, name))
    new = np.r_[True, (np.diff(name[order]) != 0) | (np.diff(content[order]) != 0)][: len(order)]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    again = (place[:, order] != place[:, order[first[group]]]).any(axis=0)
    if not finder.keeps_first and len(first):
        again = np.logical_or.reduceat(again, first)[group]
    known = order[again]
    ends = start[known] + windows[known] + finder.window - 1
    apart = ends.max(initial=0) + 1  # keeps the ranges of different texts from touching
    low, high = _covered(text[known] * apart + start[known], text[known] * apart + ends)
    return order[first], (low // apart, low % apart, low % apart + high - low)


def repeated_ranges(placed: DataFrame, finder: Finder) -> DataFrame:
    """Per document (``place_id``, ``place_hash``) the ``ranges`` (from, to) that repeated windows cover.

    ``placed`` has the columns of ``with_place``. Documents without repeats are left out.
    """
    placed.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    key = ["place_id", "place_hash"]
    marks_kind = "name long, content long, place_id long, place_hash long, start int, windows int"
    marks_schema = arrow_schema_of(placed, marks_kind)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _bytes(batch.column(0))
            ids, hashes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            ends = np.cumsum([0] + [len(t) for t in texts])
            cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + STEP_BYTES, STEP_BYTES)))
            for a, b in zip(cuts, [*cuts[1:], len(texts)]):
                text, name, content, start, windows = found = finder.landmarks(texts[a:b])
                sent, (of, low, high) = _settled(finder, ids[a:b], hashes[a:b], *found)
                owner = np.r_[text[sent], of]
                # Known repeats have a negative number of windows and a name that nothing else has.
                own = mix(mix((ids[a:b][of] ^ hashes[a:b][of]).view(np.uint64)) + low.astype(np.uint64))
                yield to_batch(
                    {"name": np.r_[name[sent], own].view(np.int64),
                     "content": np.r_[content[sent], np.zeros(len(of), np.uint64)].view(np.int64),
                     "place_id": ids[a:b][owner], "place_hash": hashes[a:b][owner],
                     "start": np.r_[start[sent], low].astype(np.int32),
                     "windows": np.r_[windows[sent], low - high + finder.window - 1].astype(np.int32)},
                    marks_schema,
                )

    marks = placed.select("text", *key).mapInArrow(mark, marks_kind)
    of_name, alike = Window.partitionBy("name"), Window.partitionBy("name", "content")
    again = marks.withColumns({
        "n": F.count("*").over(of_name),
        "varied": F.min("content").over(of_name) != F.max("content").over(of_name),
    }).filter("n > 1 or windows < 0")
    place = F.struct(*key, "start")
    again = again.withColumns({"first": F.min(place).over(alike), "last": F.max(place).over(alike)})
    known = F.col("windows") < 0
    copied = known | (F.col("first") != (place if finder.keeps_first else F.col("last")))
    compared = F.when(F.col("varied") & (place == F.col("first")) & ~known, F.col("name"))
    large = F.col("n") > LARGE_NAME
    wanted = (
        again.select(*key, compared.alias("name"), "start", F.abs("windows").alias("windows"), copied.alias("copied"), large.alias("large"))
        .filter("copied or name is not null")
        .groupBy(*key)
        .agg(F.collect_list(F.struct("name", "start", "windows", "copied", "large")).alias("marks"))
    )
    stretch_kind = "name long, stretch binary, place_id long, place_hash long, start int, windows int, copied boolean"
    stretch_schema = arrow_schema_of(placed, stretch_kind)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches to compare, and without a stretch the ranges (start, windows) that copies cover."""
        for batch in batches:
            ends = np.r_[0, np.cumsum(batch.column(3).value_lengths().to_numpy())]
            found = batch.column(3).flatten()
            sent = found.field(0).is_valid().to_numpy(zero_copy_only=False)
            name = found.field(0).fill_null(0).to_numpy()
            start, windows = (found.field(i).to_numpy() for i in (1, 2))
            copied, large = (found.field(i).to_numpy(zero_copy_only=False) for i in (3, 4))
            ids, hashes = (batch.column(i).to_numpy() for i in (1, 2))
            for i, text in enumerate(_bytes(batch.column(0))):
                own = np.arange(ends[i], ends[i + 1])
                go, known = own[sent[own] & ~large[own]], own[copied[own]]
                low, high = _covered(start[known], start[known] + windows[known] + finder.window - 1)
                stretches = finder.stretches(text, start[go], windows[go]) if len(go) else []
                split = own[sent[own] & large[own]]
                single = np.concatenate([np.arange(a, a + n) for a, n in zip(start[split], windows[split])] or [start[split]])
                ones = np.ones(len(single), np.int32)
                alone = finder.stretches(text, single, ones) if len(single) else []
                names = np.array([xxhash.xxh3_64_intdigest(w) for w in alone], np.uint64).view(np.int64)
                size = len(go) + len(single) + len(low)
                yield to_batch(
                    {"name": np.r_[name[go], names, np.full(len(low), hashes[i])],
                     "stretch": stretches + alone + [None] * len(low),
                     "place_id": np.full(size, ids[i]), "place_hash": np.full(size, hashes[i]),
                     "start": np.r_[start[go], single, low], "windows": np.r_[windows[go], ones, high - low],
                     "copied": np.r_[copied[go], np.repeat(copied[split], windows[split]), np.zeros(len(low), bool)]},
                    stretch_schema,
                )

    stretches = placed.select("text", *key).join(wanted, key).select("text", *key, "marks").mapInArrow(cut_out, stretch_kind)
    range_kind = "place_id long, place_hash long, from int, to int"
    range_schema = arrow_schema_of(placed, range_kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _compare(batches, finder):
            yield to_batch(dict(zip(range_schema.names, rows)), range_schema)

    ranges = stretches.repartition("name").sortWithinPartitions("name", *key, "start").mapInArrow(compare, range_kind)
    return ranges.groupBy(*key).agg(F.collect_list(F.struct("from", "to")).alias("ranges"))


def _covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges in order, with those that touch joined."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.r_[0, apart + 1][: len(starts)]], ends[np.r_[apart, len(ends) - 1][: len(ends)]]


def _compare(batches: Iterator[pa.RecordBatch], finder: Finder) -> Iterator[tuple[list, list, list, list]]:
    """Ranges covered by repeats, from stretches sorted by name and place.

    A stretch that is alone with its name isn't held, nor is one that came twice before.
    """
    rows: list[tuple] = []
    held = 0

    def settle() -> tuple[list, list, list, list]:
        out: tuple[list, list, list, list] = ([], [], [], [])
        if rows:
            places = np.array([r[2:5] for r in rows], np.int64)
            names, copied = np.array([r[0] for r in rows], np.int64), np.array([r[6] for r in rows])
            flags = finder.repeated(names, [r[1] for r in rows], places, copied)
            for (place_id, place_hash, start), flag in zip(places.tolist(), flags):
                edges = np.flatnonzero(np.diff(np.r_[False, flag, False])).tolist()
                for a, b in zip(edges[::2], edges[1::2]):
                    for column, value in zip(out, (place_id, place_hash, start + a, start + b + finder.window - 1)):
                        column.append(value)
        return out

    for batch in batches:
        known = batch.filter(batch.column(1).is_null())
        start, size = (known.column(i).to_numpy() for i in (4, 5))
        yield known.column(2), known.column(3), start, start + size
        more: list[tuple] = []
        for row in zip(*(c.to_pylist() for c in batch.filter(batch.column(1).is_valid()).columns)):
            if rows and rows[-1][0] == row[0] and rows[-1][2:5] == row[2:5]:
                continue  # the same document, given twice
            if len(rows) > 1 and rows[-2][:2] == rows[-1][:2] == row[:2]:
                more.append((*row[2:5], row[4] + row[5] + finder.window - 1))
                continue
            if rows and rows[-1][0] != row[0]:
                if len(rows) == 1 or rows[-2][0] != rows[-1][0]:
                    held -= len(rows.pop()[1])
                if held > STEP_BYTES:
                    yield settle()
                    rows, held = [], 0
            rows.append(row)
            held += len(row[1])
        if more:
            yield tuple(map(list, zip(*more)))
    yield settle()


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlap; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
