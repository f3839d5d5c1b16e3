"""Text scores under a Brown class n-gram model.

A text's probability is the product, over its tokens, of a transition between word
classes and the emission of the word from its class. Classes come from exchange
clustering: each word moves to the class that makes its own neighbours likeliest.

A small clustering of the most frequent words and of the endings of all others gives
every word its first class. Then, round by round, the classes beside every word of the
vocabulary are counted and the word chooses anew. Words that training never saw take
the class of their ending.

A word finds its class in a table of fixed size by its hash, so every task can hold the
classes of any vocabulary; words that share an entry choose together. The words' own
counts stay distributed: a bounded number of the most frequent ones travels to the
tasks, and those of the others are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.context import stored
from shoplens.llm.batches import arrow_schema_of, narrow, to_batch

CLASSES = 32
# Units of the first clustering: so many frequent words, and so many endings for all other words.
WORD_UNITS = 300
ENDING_UNITS = 210
ENDING_BYTES = 3
# Entries of the table of classes, and of the blocks in which tasks pass on what they count for it.
SLOT_BITS, BLOCK_BITS = 24, 14
SLOTS, BLOCK = 1 << SLOT_BITS, 1 << BLOCK_BITS
# Words whose counts every task holds, at most; those of all others are joined.
FREQUENT_WORDS = 200_000
EXCHANGE_ROUNDS = 20
# Most rounds in which all words choose their class anew; they end once the likelihood stops rising.
WORD_ROUNDS = 3
FOLDS, HELD_OUT_FOLD = 7, 2
# Distinct words that a task remembers before it begins anew.
KNOWN_WORDS = 500_000
# Tokens whose neighbours a task counts at once, and texts that it holds as words at once.
COUNTED_TOKENS = 4_000_000
TEXTS_AT_ONCE = 500

# The end of a text is a token too; words are never empty.
END = b""
_END_UNIT, _OTHER_UNIT = 0, 1


def held_out(column: str = "doc_id"):
    """Whether a row is kept from training, by the CRC-32 of its id as text."""
    fold = F.crc32(F.col(column).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over all texts; the end of a text counts as the empty word."""
    schema = arrow_schema_of(docs, "word binary, n long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                counts.update((text or b"").lower().split())
            counts[END] += len(batch)
            if len(counts) > KNOWN_WORDS:
                yield to_batch({"word": list(counts), "n": list(counts.values())}, schema)
                counts.clear()
        yield to_batch({"word": list(counts), "n": list(counts.values())}, schema)

    return docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Units:
    """What is clustered: frequent words, and endings for the rest."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    def of(self, words: list[bytes]) -> list[int]:
        known, endings = self.words, self.endings
        return [known[w] if w in known else endings.get(w[-ENDING_BYTES:], _OTHER_UNIT) for w in words]

    def __len__(self) -> int:
        return 2 + len(self.words) - 1 + len(self.endings)


def choose_units(counts: DataFrame) -> Units:
    words = counts.filter(F.length("word") > 0).orderBy(F.desc("n"), "word")
    top = [bytes(r.word) for r in words.limit(WORD_UNITS).collect()]
    rest = counts.filter((F.length("word") > 0) & ~F.col("word").isin([bytearray(w) for w in top])) if top else words
    ending = F.expr(f"substring(word, greatest(length(word) - {ENDING_BYTES - 1}, 1), {ENDING_BYTES})").alias("ending")
    endings = rest.groupBy(ending).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ENDING_UNITS)
    known = {END: _END_UNIT} | {w: 2 + i for i, w in enumerate(top)}
    return Units(known, {bytes(r.ending): 2 + len(top) + i for i, r in enumerate(endings.collect())})


def slot_of(word: bytes) -> int:
    """The word's entry in the table of classes. The end of a text has entry 0 to itself."""
    return max(zlib.crc32(word) >> (32 - SLOT_BITS), 1) if word else 0


def _from_blocks(rows: DataFrame, empty: int, kind: type) -> np.ndarray:
    """A table of all slots from rows of (block, cells). Its size doesn't depend on the data."""
    table = np.full(SLOTS, empty, kind)
    for row in rows.collect():
        table[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.cells, kind)
    return table


def slot_units(counts: DataFrame, units: Units) -> np.ndarray:
    """The unit of each slot's most frequent word, -1 where there is none."""
    schema = arrow_schema_of(counts, "slot int, unit int, n long")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield to_batch({"slot": list(map(slot_of, words)), "unit": units.of(words), "n": batch.column(1)}, schema)

    best = F.max(F.struct("n", "unit")).alias("best")
    found = counts.select("word", "n").mapInArrow(name, "slot int, unit int, n long").groupBy("slot").agg(best)
    pairs = found.select(F.shiftright("slot", BLOCK_BITS).alias("block"), "slot", F.col("best.unit").alias("unit"))
    schema = arrow_schema_of(counts, "block int, cells binary")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (slots, found) in _blocks(batches):
            cells = np.full(BLOCK, -1, np.int16)
            cells[slots % BLOCK] = found
            yield to_batch({"block": [block], "cells": [cells.tobytes()]}, schema)

    return _from_blocks(pairs.repartition("block").sortWithinPartitions("block").mapInArrow(gather, "block int, cells binary"), -1, np.int16)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The other columns' values of each block, from number columns sorted by block."""
    block, parts = None, []
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        for start, end in _runs(columns[0]):
            if columns[0][start] != block:
                if parts:
                    yield block, [np.concatenate(c) for c in zip(*parts)]
                block, parts = int(columns[0][start]), []
            parts.append([c[start:end] for c in columns[1:]])
    if parts:
        yield block, [np.concatenate(c) for c in zip(*parts)]


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of equal values begins and ends."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return zip([0, *cuts], [*cuts, len(values)]) if len(values) else iter(())


class _Vocabulary(dict):
    """Numbers words as they come, and keeps each one's slot and count. The end of a text is 0."""

    def __init__(self, counts: dict[bytes, int], units: Units, of_slot: np.ndarray):
        super().__init__()
        self.counts, self.units, self.of_slot = counts, units, of_slot
        self.new: list[bytes] = []
        self.words, self.slots, self.n = np.zeros(0, object), np.zeros(0, np.int32), np.zeros(0, np.int64)
        self[END]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def learn(self) -> None:
        """Look up the words met since the last call. A count of -1 has to be joined."""
        slots = np.array(list(map(slot_of, self.new)), np.int32)
        # A word that training can't have seen goes by its ending, in entries behind the table.
        unseen = np.flatnonzero(self.of_slot[slots] < 0)
        slots[unseen] = SLOTS + np.array(self.units.of([self.new[i] for i in unseen]), np.int32)
        words = np.empty(len(self.new), object)
        words[:] = self.new
        self.words = np.append(self.words, words)
        self.slots = np.append(self.slots, slots)
        self.n = np.append(self.n, np.array([self.counts.get(w, -1) for w in self.new], np.int64))
        self.new = []


def encode(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Each text as ``slots`` (of its tokens), with the summed ``logs`` and number (``known``) of
    its frequent words, and its other words as ``rare``. ``row`` tells rows apart, as ids may repeat."""
    kind = "row long, doc_id long, training boolean, n_tokens long, slots binary, logs double, known long, rare array<binary>"
    schema = arrow_schema_of(docs, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        known = _Vocabulary(*model.value)
        for whole in batches:
            for first in range(0, len(whole), TEXTS_AT_ONCE):
                batch, line, sizes = whole.slice(first, TEXTS_AT_ONCE), [], []
                for text in batch.column(1).cast(pa.binary()).to_pylist():
                    before = len(line)
                    line.extend(map(known.__getitem__, (text or b"").lower().split()))
                    line.append(0)
                    sizes.append(len(line) - before)
                known.learn()
                at, ends = np.array(line), np.cumsum(sizes)
                starts, n, slots = ends - sizes, known.n[at], known.slots[at]
                rare = np.flatnonzero(n < 0)
                offsets = np.searchsorted(rare, np.r_[starts, len(at)]).astype(np.int32)
                yield to_batch({
                    "row": np.arange(row, row + len(batch)), "doc_id": batch.column(0), "training": batch.column(2), "n_tokens": sizes,
                    "slots": [slots[a:b].tobytes() for a, b in zip(starts, ends)],
                    "logs": np.add.reduceat(np.log10(np.maximum(n, 0) + 1), starts), "known": np.add.reduceat((n > 0).astype(np.int64), starts),
                    "rare": pa.ListArray.from_arrays(offsets, pa.array(known.words[at[rare]].tolist(), pa.binary())).cast(schema.field("rare").type),
                }, schema)
                row += len(batch)
                if len(known) > KNOWN_WORDS:
                    known = _Vocabulary(*model.value)

    return docs.withColumn("training", ~held_out()).mapInArrow(run, kind)


def _lines(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[np.ndarray]:
    """The slots of many texts as one line that begins with the end of another text."""
    parts, size = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            parts.append(text)
            size += len(text) // 4
            if size > COUNTED_TOKENS:
                yield np.r_[np.int32(end), np.frombuffer(b"".join(parts), np.int32)]
                parts, size = [], 0
    if parts:
        yield np.r_[np.int32(end), np.frombuffer(b"".join(parts), np.int32)]


def bigrams(texts: DataFrame, groups: np.ndarray, size: int) -> np.ndarray:
    """How often each group of slots follows each other one in ``texts`` (column ``slots``)."""
    schema = arrow_schema_of(texts, "pair long, n long")
    sent, end = texts.sparkSession.sparkContext.broadcast(groups), slot_of(END)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for line in _lines(batches, end):
            of = sent.value[line].astype(np.int64)
            total += np.bincount(of[:-1] * size + of[1:], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield to_batch({"pair": pairs, "n": total[pairs]}, schema)

    out = np.zeros(size * size)
    for pair, n in texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    sent.destroy()
    return out.reshape(size, size)


def exchange_clusters(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """The class of each unit. The end of a text (unit 0) keeps class 0 to itself."""

    def xlogx(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = len(bigrams)
    by_count = np.argsort(-bigrams.sum(axis=0)[1:], kind="stable") + 1
    of = np.zeros(size, np.int64)
    of[by_count] = 1 + np.arange(size - 1) % (classes - 1)
    members = np.eye(classes)[of]
    table = members.T @ bigrams @ members
    for _ in range(rounds):
        moved = 0
        for unit in by_count:
            after = np.bincount(of, bigrams[unit], classes)
            before = np.bincount(of, bigrams[:, unit], classes)
            own, self_count = of[unit], bigrams[unit, unit]
            after[own] -= self_count
            before[own] -= self_count
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= self_count
            # What the likelihood gains if the unit joins each class.
            gain = (xlogx(table + after) - xlogx(table)).sum(axis=1) + (xlogx(table.T + before) - xlogx(table.T)).sum(axis=1)
            corner = np.diag(table)
            gain += xlogx(corner + after + before + self_count) - xlogx(corner + after) - xlogx(corner + before) + xlogx(corner)
            for side, more in ((table.sum(axis=1), after.sum()), (table.sum(axis=0), before.sum())):
                gain -= xlogx(side + more + self_count) - xlogx(side)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-9:
                best = own
            moved += best != own
            of[unit] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += self_count
        if not moved:
            break
    return of


def likelihood(table: np.ndarray) -> float:
    """The log likelihood of the training text under its class bigrams, but for a constant."""
    def xlogx(x: np.ndarray) -> float:
        return float((x * np.log(np.maximum(x, 1))).sum())

    return xlogx(table) - xlogx(table.sum(axis=1)) - xlogx(table.sum(axis=0))


def best_classes(own: np.ndarray, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that makes each word's neighbours likeliest. A word's own share in its class doesn't count."""
    both = np.c_[table, table.T]  # per class, what follows and what precedes it
    after, n = table.sum(axis=1), counts[:, :CLASSES].sum(axis=1)
    gain = counts @ np.log(both + 1).T - 2 * n[:, None] * np.log(after + CLASSES)
    rows = np.arange(len(own))
    without = np.maximum(both[own] - counts, 0)
    gain[rows, own] = (counts * np.log(without + 1)).sum(axis=1) - 2 * n * np.log(np.maximum(after[own] - n, 0) + CLASSES)
    gain[:, 0] = -np.inf  # the end's own class
    best = gain.argmax(axis=1)
    best = np.where(gain[rows, best] > gain[rows, own] + 1e-9, best, own)
    return np.where(own == 0, 0, best)


def choose_classes(texts: DataFrame, classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Let every word choose its class by the classes beside it, given all classes and their bigrams."""
    context, end = texts.sparkSession.sparkContext, slot_of(END)
    sent = context.broadcast(classes)
    kind = "block int, cells binary, counts binary"
    schema = arrow_schema_of(texts, kind)
    width = 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in _lines(batches, end):
            of = sent.value[line]
            # What follows each word but the last, then what precedes each word but the first. All fits in 32 bits.
            for side, (words, beside) in enumerate(((line[:-1], of[1:]), (line[1:], of[:-1]))):
                cells, n = np.unique((words * width + side * CLASSES + beside)[words < SLOTS], return_counts=True)
                blocks = cells // (BLOCK * width)
                runs = list(_runs(blocks))
                cells, n = (cells % (BLOCK * width)).astype(np.uint32), n.astype(np.uint32)
                yield to_batch({
                    "block": blocks[[a for a, _ in runs]], "cells": [cells[a:b].tobytes() for a, b in runs],
                    "counts": [n[a:b].tobytes() for a, b in runs],
                }, schema)

    out = arrow_schema_of(texts, "block int, cells binary")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(block: int, beside: np.ndarray) -> pa.RecordBatch:
            own = sent.value[block * BLOCK : (block + 1) * BLOCK].copy()
            beside = beside.reshape(BLOCK, width)
            used = np.flatnonzero(beside.any(axis=1))
            own[used] = best_classes(own[used].astype(np.int64), beside[used], table)
            return to_batch({"block": [block], "cells": [own.tobytes()]}, out)

        last, beside = None, np.zeros(BLOCK * width)
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for a, b in _runs(numbers):
                if last is not None and numbers[a] != last:
                    yield chosen(last, beside)
                    beside = np.zeros(BLOCK * width)
                last = int(numbers[a])
                cells, n = [np.frombuffer(b"".join(batch.column(i).slice(a, b - a).to_pylist()), np.uint32) for i in (1, 2)]
                beside += np.bincount(cells, n, BLOCK * width)
        if last is not None:
            yield chosen(last, beside)

    counted = texts.mapInArrow(count, kind).repartition("block").sortWithinPartitions("block")
    found = classes.copy()
    found[:SLOTS] = _from_blocks(counted.mapInArrow(choose, "block int, cells binary"), 0, np.uint8)
    sent.destroy()
    return found


def exchange_words(texts: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rounds in which all words choose, from the given classes on. Returns the likeliest classes and their bigrams."""
    table = bigrams(texts, classes, CLASSES)
    for _ in range(WORD_ROUNDS):
        moved = choose_classes(texts, classes, table)
        after = bigrams(texts, moved, CLASSES)
        if likelihood(after) <= likelihood(table):
            break
        classes, table = moved, after
    return classes, table


def words_of_classes(counts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How many distinct words each class has."""
    schema = arrow_schema_of(counts, "class int, n long")
    sent = counts.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            total += np.bincount(sent.value[list(map(slot_of, batch.column(0).to_pylist()))], minlength=CLASSES)
        yield to_batch({"class": np.arange(CLASSES), "n": total}, schema)

    out = np.zeros(CLASSES)
    for c, n in counts.select("word").mapInArrow(run, "class int, n long").groupBy("class").agg(F.sum("n")).collect():
        out[c] = n
    return out


def frequent_words(counts: DataFrame) -> tuple[dict[bytes, int], int]:
    """The counts of all words from some count on, at most ``FREQUENT_WORDS`` words, and that count.

    The number of words is summed for each size of count first, so that no more
    than the chosen words reach the driver.
    """
    size = F.floor(8 * F.log2("n")).alias("size")
    sizes = counts.groupBy(size).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    total, least = 0, 1 << 62
    for row in sizes:
        total += row.words
        if total > FREQUENT_WORDS:
            break
        least = row.least
    chosen = counts.filter((F.col("n") >= least) | (F.length("word") == 0))
    found = chosen.select("word", "n").toArrow()
    return {END: 0} | dict(zip(found["word"].to_pylist(), found["n"].to_pylist())), least


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text, learning from those outside the held-out fold.

    Returns a row for each input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one smoothed single words), ``score`` (log10
    probability under the class model) and ``perplexity`` per token. NULL texts count
    as empty, and rows without an id as training texts. A very long text takes memory
    of a few times its own length.
    """
    docs = narrow(docs, id_col, text_col)
    context = docs.sparkSession.sparkContext
    counts = stored(word_counts(docs.filter(~held_out())), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    frequent, least = frequent_words(counts)
    units = choose_units(counts)
    of_slot = slot_units(counts, units)
    model = context.broadcast((frequent, units, of_slot))
    texts = stored(encode(docs, model), "encoded-texts")
    model.destroy()
    del frequent, model

    training = texts.filter("training").select("slots")
    of_slot[of_slot < 0] = _OTHER_UNIT
    of_slot = np.append(of_slot, np.arange(len(units), dtype=np.int16))  # the endings' own entries
    of_unit = exchange_clusters(bigrams(training, of_slot, len(units))).astype(np.uint8)
    first = of_unit[of_slot]
    del of_slot
    classes, table = exchange_words(training, first)
    moves = table + 1
    # log10 of transition (add-one smoothed) over the target class's emission total.
    step = np.log10(moves / moves.sum(axis=1, keepdims=True)) - np.log10(table.sum(axis=0) + words_of_classes(counts, classes) + 1)
    sent = context.broadcast(classes)
    kind = "row long, doc_id long, n_tokens long, logs double, known long, steps double"
    schema = arrow_schema_of(docs, kind)

    def add_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for slots in batch.column(5).to_pylist():
                of = sent.value[np.frombuffer(slots, np.int32)]
                steps.append(float(step[np.r_[np.uint8(0), of[:-1]], of].sum()))
            yield to_batch(dict(zip(schema.names, [*batch.columns[:5], steps])), schema)

    stepped = texts.select("row", "doc_id", "n_tokens", "logs", "known", "slots").mapInArrow(add_steps, kind)
    rare = texts.select("row", F.explode("rare").alias("word")).join(counts.filter(F.col("n") < least), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known")
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    score = F.col("steps") + logs
    return stepped.join(rare, "row", "left").select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )
