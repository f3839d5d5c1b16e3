"""Token ids on disk: raw payload files with a minimal perfect hash index over document ids.

A store is a folder of shards in ascending doc_id order and a Parquet manifest.
Each shard has a payload, the ids of its documents one after the other as
little-endian unsigned integers, and an index. The index maps a document id to
its row in constant time through a minimal perfect hash and recognises absent
ids by a stored fingerprint. Shard files get a new name for each task attempt,
and only the manifest, which Spark commits, says which ones count; so a lost
executor or a repeated task leaves unreferenced files at worst.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.batches import BATCH_ROWS, arrow_schema_of, narrow, to_batch

END_ID = 2
# Words whose ids a worker remembers; it starts anew when they are reached.
CACHE_WORDS = 600_000
# Words of letters that are encoded as one text.
JOINED_WORDS = 200
# What ends the last token of a word in vocabularies that mark word ends.
WORD_END = "</w>"
# Bits of a hash level for each key that is still to be placed.
LEVEL_BITS = 2

_MANIFEST = "shard string, first_id long, last_id long, n_docs long, n_tokens long"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key for each seed (the finalizer of SplitMix64)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectIndex:
    """Minimal perfect hash from distinct keys to rows, with a fingerprint for each key.

    Level by level, a key that alone hashes to a bit takes that bit; the others go
    on to the next level. A key's slot is the number of taken bits before its own.
    """

    def __init__(self, sizes: np.ndarray, taken: np.ndarray, prints: np.ndarray, rows: np.ndarray):
        self.sizes, self.taken, self.prints, self.rows = sizes, taken, prints, rows
        self.rank = np.cumsum(taken, dtype=np.int64) - taken

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> PerfectIndex:
        sizes, taken, left = [], [np.empty(0, bool)], keys
        while len(left):
            size = max(8, LEVEL_BITS * len(left))
            at = (_mix(left, len(sizes) + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            taken.append(alone)
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate(taken), np.empty(0, np.uint32), np.empty(0, np.int64))
        slots = index._slots(keys)
        index.prints, index.rows = np.empty(len(keys), np.uint32), np.empty(len(keys), np.int64)
        index.prints[slots] = _mix(keys, 0) >> np.uint64(32)
        index.rows[slots] = rows
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no level has taken its bit."""
        slots, base = np.full(len(keys), -1, np.int64), 0
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = base + (_mix(keys[left], level + 1) % np.uint64(size)).astype(np.int64)
            hit = self.taken[at]
            slots[left[hit]] = self.rank[at[hit]]
            left, base = left[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for a key whose fingerprint is not the stored one."""
        slots = self._slots(keys)
        if not len(self.rows):
            return slots
        known = (slots >= 0) & (self.prints[slots] == (_mix(keys, 0) >> np.uint64(32)))
        return np.where(known, self.rows[slots], -1)


@lru_cache(maxsize=2)
def _encoder(model: str) -> tuple[Tokenizer, np.ndarray, dict[bytes, bytes]]:
    """The tokenizer, which of its ids end a word, and the ids of known words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    tokenizer = Tokenizer.from_str(model)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
    return tokenizer, ends, {}


def _encode_each(tokenizer: Tokenizer, ends: np.ndarray, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its ids.

    Words of letters go through the tokenizer many at a time and are told apart by
    the ids that end a word, unless there are more or fewer of these than words.
    """
    texts = [w.decode() for w in words]
    letters = [k for k, text in enumerate(texts) if text.isalpha()]
    alone = [k for k, text in enumerate(texts) if not text.isalpha()]
    blocks = [letters[a : a + JOINED_WORDS] for a in range(0, len(letters), JOINED_WORDS)]
    joined = [" ".join([texts[k] for k in block]) for block in blocks]
    for block, found in zip(blocks, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
        ids = np.array(found.ids, np.uint32)
        cuts = (4 * (np.flatnonzero(ends[ids]) + 1)).tolist()
        if len(cuts) == len(block):
            raw = ids.tobytes()
            yield from ((words[k], raw[a:b]) for k, a, b in zip(block, [0, *cuts], cuts))
        else:
            alone += block
    for k, found in zip(alone, tokenizer.encode_batch_fast([texts[k] for k in alone], add_special_tokens=False)):
        yield words[k], array("I", found.ids).tobytes()


def _stem(word: bytes) -> tuple[bytes, bytes]:
    """A word in small letters, and the full stop or comma behind it, which is encoded apart from letters."""
    if b"<|" in word:  # may be a special token, which is known in its own spelling only
        return word, b""
    if word.isascii():  # else a small letter could merge with the accent behind it, as a capital doesn't
        word = word.lower()
    if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
        return word[:-1], word[-1:]
    return word, b""


def encode_batch(model: str, texts: list[bytes]) -> list[np.ndarray]:
    """Ids of each text. Words between ASCII spaces are encoded once and remembered.

    This gives what encoding whole texts gives for tokenizers that drop white space,
    ignore case and split letters from marks before they merge.
    """
    tokenizer, ends, known = _encoder(model)
    if len(known) > CACHE_WORDS:
        known.clear()
    split = [t.split() for t in texts]
    stems = {w: _stem(w) for w in set().union(*split).difference(known)}
    known.update(_encode_each(tokenizer, ends, list({part for pair in stems.values() for part in pair}.difference(known))))
    for word, (stem, mark) in stems.items():
        known[word] = known[stem] + known[mark] if mark else known[stem]
    return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for words in split]


def _filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, such as file:/shared or hdfs://host/shared."""
    return fs.FileSystem.from_uri("file://" + root[5:] if root.startswith("file:/") and root[6] != "/" else root)


def write_token_store(docs: DataFrame, root: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``END_ID``, and write the store to the new folder ``root``.

    ``root`` must be reachable by every executor. NULL and empty texts hold the end
    id alone. Rows without an id are written first but cannot be looked up; of rows
    that share an id, a lookup finds one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    width = np.dtype("<u2" if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 else "<u4")
    schema = arrow_schema_of(docs, _MANIFEST)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _filesystem(root)
        name, keys, lengths = uuid.uuid4().hex, [], []
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}.bin") as payload:
            for batch in batches:
                keys.extend(batch.column(0).to_pylist())
                texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
                parts = [np.append(ids, np.uint32(END_ID)) for ids in encode_batch(model, texts)]
                lengths.extend(map(len, parts))
                if parts:
                    payload.write(np.concatenate(parts).astype(width).tobytes())
        if not keys:
            return
        ids = np.array([k for k in keys if k is not None], np.int64)
        distinct, rows = np.unique(ids, return_index=True)
        index = PerfectIndex.build(distinct, rows + len(keys) - len(ids))
        saved = io.BytesIO()
        np.savez(
            saved, width=width.itemsize, ends=np.cumsum(lengths, dtype=np.int64), sizes=index.sizes,
            taken=np.packbits(index.taken), prints=index.prints, rows=index.rows,
        )
        with store.open_output_stream(f"{folder}/{name}.idx") as out:
            out.write(saved.getvalue())
        first, last = (int(distinct[0]), int(distinct[-1])) if len(distinct) else (None, None)
        yield to_batch(
            {"shard": [name], "first_id": [first], "last_id": [last], "n_docs": [len(keys)], "n_tokens": [sum(lengths)]}, schema
        )

    ordered = narrow(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _MANIFEST).write.parquet(f"{root}/manifest")


class Shard:
    """Reads one shard's documents by id."""

    def __init__(self, root: str, name: str):
        self.store, folder = _filesystem(root)
        with self.store.open_input_file(f"{folder}/{name}.idx") as file:
            saved = np.load(io.BytesIO(file.read()))
        self.width = np.dtype(f"<u{saved['width']}")
        self.ends = saved["ends"]
        taken = np.unpackbits(saved["taken"])[: saved["sizes"].sum()].astype(bool)
        self.index = PerfectIndex(saved["sizes"], taken, saved["prints"], saved["rows"])
        self.payload = self.store.open_input_file(f"{folder}/{name}.bin")

    def read(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray] | None]:
        """For each key its first token's position in the shard and its ids, or None."""
        for row in self.index.find(keys):
            if row < 0:
                yield None
                continue
            start = int(self.ends[row - 1]) if row else 0
            size = int(self.ends[row]) - start
            raw = self.payload.read_at(size * self.width.itemsize, start * self.width.itemsize)
            yield start, np.frombuffer(raw, self.width)


def look_up(spark: SparkSession, root: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The stored ids of each asked document.

    Returns a row for each row of ``keys``: ``doc_id``, ``start`` (ids of all
    documents before it in the whole store), ``n_tokens`` and ``ids``. An id that is
    NULL or not in the store gets NULLs. The driver holds one manifest row for each
    shard, never one for a document.
    """
    shards = spark.read.parquet(f"{root}/manifest").orderBy(F.asc_nulls_first("first_id"), "last_id").collect()
    base = np.cumsum([0] + [s.n_tokens for s in shards])
    keyed = [(s.shard, s.last_id, int(b)) for s, b in zip(shards, base) if s.last_id is not None]
    names, last, bases = [k[0] for k in keyed], np.array([k[1] for k in keyed], np.int64), [k[2] for k in keyed]
    placed_schema = arrow_schema_of(keys, "doc_id long, place int")
    kind = "doc_id long, start long, n_tokens long, ids array<int>"
    schema = arrow_schema_of(keys, kind)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            yield to_batch({"doc_id": batch.column(0), "place": np.searchsorted(last, ids).astype(np.int32)}, placed_schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard = -1, None
        for batch in batches:
            places = batch.column(1).to_numpy(zero_copy_only=False)
            for place_no in np.unique(places):
                if place_no != opened:
                    opened, shard = place_no, Shard(root, names[place_no]) if place_no < len(names) else None
                asked = batch.column(0).filter(pa.array(places == place_no))
                for start in range(0, len(asked), BATCH_ROWS):
                    part = asked[start : start + BATCH_ROWS]
                    ids = part.fill_null(0).to_numpy(zero_copy_only=False)
                    found = list(shard.read(ids)) if shard else [None] * len(part)
                    found = [f if known else None for f, known in zip(found, part.is_valid().to_pylist())]
                    yield to_batch(
                        {
                            "doc_id": part,
                            "start": [f and f[0] + bases[place_no] for f in found],
                            "n_tokens": [f and len(f[1]) for f in found],
                            "ids": [f and f[1].astype(np.int32) for f in found],
                        },
                        schema,
                    )

    placed = keys.select(F.col(id_col).cast("long").alias("doc_id")).mapInArrow(place, "doc_id long, place int")
    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(read, kind)


def checksums(found: DataFrame) -> DataFrame:
    """Adds to ``look_up``'s rows the CRC-32 of the ids as little-endian unsigned 32-bit integers, in place of the ids."""
    kind = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema = arrow_schema_of(found, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            flat = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip([0, *ends], ends)]
            known = ids.is_valid().to_pylist()
            yield to_batch(
                {
                    "doc_id": batch.column(0),
                    "start": batch.column(1),
                    "n_tokens": batch.column(2),
                    "ids_crc32": [s if k else None for s, k in zip(sums, known)],
                },
                schema,
            )

    return found.mapInArrow(run, kind)
