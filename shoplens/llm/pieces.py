"""SentencePiece BPE encoding and decoding with a table of last tokens.

For every prefix of a text, byte-pair merging ends in one certain token. The
encoder stores that token for each prefix in one pass: an automaton lists the
vocabulary entries that end at a position, and the right one is the entry whose
pair with the last token before it is what merging the pair would give. Reading
the table from the end backwards yields the ids. Time is linear in the text,
however long a word is. Words of usual length share one table, which is filled for
all of them at once, one character further in every step.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, narrow

SPACE = "▁"
# Words whose ids a worker remembers; it starts anew when they are reached.
CACHE_WORDS = 600_000
# Longer words are encoded one by one, as each character of the longest takes all others a step.
LONG_WORD = 48
# Characters of text whose new words are encoded together.
STEP_CHARS = 2_000_000
# Pairs whose compatibility a worker remembers (a power of two).
CACHE_PAIRS = 1 << 20
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes with the BPE model in ``model`` (the bytes of a SentencePiece file)."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(len(self.pieces))]
        self.bytes_at = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if library.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        self.end_id = library.eos_id()
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.spaces_lead = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.output = [self._text_of(i, special[i]) for i in range(len(self.pieces))]
        self.lengths = [len(p) for p in self.pieces]
        self.single = np.array([self.bytes_at.get(b, 0) for b in range(128)] + [0])
        self.sizes = np.array(self.lengths)
        self.sizes[list(self.bytes_at.values())] = 1
        self.pairs: dict[int, bool] = {}
        self.tested, self.fitting = np.full(CACHE_PAIRS, -1, np.int64), np.zeros(CACHE_PAIRS, bool)
        self._trace_merges()
        self._lay_out_automaton()
        self.words: dict[str, bytes] = {}

    def _text_of(self, i: int, special: bool) -> bytes:
        if self.library.is_unknown(i) or self.pieces[i] == "<0x20>":
            return b"\xff"  # never UTF-8: leaves texts with these rare ids to the library
        if self.library.is_byte(i):
            return bytes([int(self.pieces[i][3:5], 16)])
        return b"" if special else self.pieces[i].replace(SPACE, " ").encode()

    def _trace_merges(self) -> None:
        """How merging builds each entry: its turn among all merges (-1: a character) and its two halves."""
        size = len(self.pieces)
        turn = {score: t for t, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.turn, self.halves = np.full(size, -1), np.zeros((size, 2), np.int64)
        self.built, self.in_order = np.zeros(size, bool), np.zeros(size, bool)
        joined: dict[int, int] = {}
        for piece, i in sorted(self.ids.items(), key=lambda entry: -self.scores[entry[0]] if len(entry[0]) > 1 else -np.inf):
            for k in range(1, len(piece)):
                left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if left is not None and right is not None:
                    joined[left * size + right] = turn[self.scores[piece]]
            halves = [self.ids.get(p, 0) for p in self.merge(piece, 2)]
            self.built[i] = len(halves) <= 2
            self.in_order[i] = len(piece) == 1 or self.built[i] and all(self.in_order[h] for h in halves)
            if len(halves) == 2:
                self.turn[i], self.halves[i] = turn[self.scores[piece]], halves
        self.joined = np.array(sorted(joined), np.int64)
        self.joined_turn = np.array([joined[k] for k in self.joined.tolist()], np.int64)

    def _lay_out_automaton(self) -> None:
        """The prefixes of all entries as states, with sorted (state, character) edges."""
        states, edges = {"": 0}, {}
        for piece in self.ids:
            for k in range(1, len(piece) + 1):
                if piece[:k] not in states:
                    states[piece[:k]] = len(states)
                    edges[states[piece[: k - 1]] << 21 | ord(piece[k - 1])] = states[piece[:k]]
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.accepted = np.array([self.ids.get(prefix, 0) for prefix in states], np.int64)

    def _matches(self, codes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, entry) of every entry in a text, from all positions at once; none passes its start's limit."""
        at, state, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            edge = state << 21 | codes[at + length]
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            going = self.edges[place] == edge
            at, state, length = at[going], self.targets[place[going]], length + 1
            entry = self.accepted[state]
            ends = entry > 0
            found.append((at[ends], at[ends] + length, entry[ends]))
            more = at + length < limits[at]
            at, state = at[more], state[more]
        return tuple(np.concatenate(column) for column in zip(*found))

    def merge(self, text: str, parts_left: int = 1) -> list[str]:
        """Plain byte-pair merging of a short text: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > parts_left:
            scored = [(self.scores.get(a + b), -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((s for s in scored if s[0] is not None), default=None)
            if best is None:
                break
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the two entries' joined text gives exactly this pair.

        Id 0 on the left stands for no entry: then ``right`` must come out alone.
        """
        pair = [self.pieces[i] for i in (left, right) if i]
        return self.merge("".join(pair)) == pair

    def all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``compatible`` for arrays of entries."""
        pair = left * len(self.pieces) + right
        slot = (pair * 0x9E3779B1 >> 12) & (CACHE_PAIRS - 1)
        new = np.flatnonzero(self.tested[slot] != pair)
        fits = self.fitting[slot]
        if len(new):
            fits[new] = self._stay_apart(left[new], right[new])
            self.tested[slot[new]] = -1
            self.fitting[slot[new]] = fits[new]
            self.tested[slot[new]] = pair[new]
            self.fitting[slot[new]] = fits[new]
        return fits

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border of two entries.

        Goes back through the merges of both, the latest first. The two parts that touch
        at the border must not have had an earlier turn than the merges that took them away.
        """
        fits = self.built[right] & ((left == 0) | self.built[left])
        odd = fits & ~(self.in_order[right] & ((left == 0) | self.in_order[left]))
        for k in np.flatnonzero(odd):
            fits[k] = self.compatible(int(left[k]), int(right[k]))
        at = np.flatnonzero(fits & ~odd & (left != 0))
        a, b = left[at], right[at]
        a_taken = b_taken = np.full(len(at), len(self.pieces))
        while len(at):
            pair = a * len(self.pieces) + b
            place = np.minimum(np.searchsorted(self.joined, pair), len(self.joined) - 1)
            turn = self.joined_turn[place]
            crossed = (self.joined[place] == pair) & (turn < a_taken) & (turn <= b_taken)
            fits[at[crossed]] = False
            a_turn, b_turn = self.turn[a], self.turn[b]
            more = ~crossed & ((a_turn >= 0) | (b_turn >= 0))
            undo_a = a_turn > b_turn
            a_taken, b_taken = np.where(undo_a, a_turn, a_taken)[more], np.where(undo_a, b_taken, b_turn)[more]
            a, b = np.where(undo_a, self.halves[a, 1], a)[more], np.where(undo_a, b, self.halves[b, 0])[more]
            at = at[more]
        return fits

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, led by a space, as 32-bit integers."""
        short = [k for k, w in enumerate(words) if len(w) < LONG_WORD] if self.spaces_lead else []
        out: list[bytes | None] = [None] * len(words)
        if short:
            text = SPACE + SPACE.join([words[k] for k in short])
            sizes = np.array([len(words[k]) + 1 for k in short])
            ends = np.cumsum(sizes)
            begin = np.repeat(ends - sizes, sizes)
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
            start, end, entry = self._matches(codes, np.repeat(ends, sizes))
            depth = (end - begin[start]).astype(np.int16)
            order = np.argsort(depth, kind="stable")
            start, end, entry = start[order], end[order], entry[order]
            steps = np.searchsorted(depth[order], np.arange(1, LONG_WORD + 2))
            # By the end of the prefix; 0: no entry ends there. A word's first entry has nothing to its left.
            last = np.zeros(len(text) + 1, np.int64)
            for a, b in zip(steps, steps[1:]):
                left = np.where(start[a:b] == begin[start[a:b]], 0, last[start[a:b]])
                fits = self.all_compatible(left, entry[a:b])
                last[end[a:b][fits]] = entry[a:b][fits]
            used = np.zeros(len(text) + 1, np.int64)
            known = np.ones(len(short), bool)
            left, at = np.arange(len(short)), ends
            while len(left):
                entry = last[at]
                unknown = np.flatnonzero(entry == 0)  # spelled as bytes; if it takes several, the other way does it
                entry[unknown] = self.single[np.minimum(codes[at[unknown] - 1], 128)]
                used[at] = entry
                known[left[entry == 0]] = False
                at = at - self.sizes[entry]
                more = (entry > 0) & (at > ends[left] - sizes[left])
                left, at = left[more], at[more]
            places = np.flatnonzero(used)
            raw = used[places].astype(np.int32).tobytes()
            cuts = (4 * np.searchsorted(places, np.r_[0, ends], "right")).tolist()
            for k, whole, a, b in zip(short, known.tolist(), cuts, cuts[1:]):
                if whole:
                    out[k] = raw[a:b]
        return [array("i", self.encode_chunk(SPACE + w)).tobytes() if o is None else o for w, o in zip(words, out)]

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of a text whose spaces are already marked."""
        size, pairs = len(self.pieces), self.pairs
        last = [0] * (len(text) + 1)  # by the length of the prefix; 0: no entry ends there
        for end, i in self.automaton.iter(text):
            if not last[end + 1]:
                left = last[end + 1 - self.lengths[i]]
                fits = pairs.get(left * size + i)
                if fits is None:
                    fits = pairs[left * size + i] = self.compatible(left, i)
                if fits:
                    last[end + 1] = i
        found: list[int] = []
        end = len(text)
        while end:
            i = last[end]
            if i:
                found.append(i)
                end -= self.lengths[i]
            else:  # an unknown character, spelled as bytes
                end -= 1
                found.extend(self.bytes_at[b] for b in reversed(text[end].encode()))
        found.reverse()
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text, without an end id. Words are encoded once and remembered."""
        known = self.words
        if len(known) > CACHE_WORDS:
            known.clear()
        split = [self._words(t) for t in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self.encode_words(new)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def _words(self, text: str) -> list[str]:
        """The parts of a text that are encoded apart, each without the space that leads it."""
        if not text:
            return []
        if self.spaces_lead and "  " not in text and SPACE not in text and text[0] != " ":
            return text.split(" ")
        marked = SPACE + text.replace(" ", SPACE)
        return [c[1:] for c in (_CHUNK.findall(marked) if self.spaces_lead else [marked])]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, as the library's ``decode`` gives it."""
        try:
            text = b"".join([self.output[i] for i in ids]).decode()
        except UnicodeDecodeError:  # unknown ids, or bytes that are no UTF-8
            return self.library.decode(ids)
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec for each model and worker process, kept between tasks."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The model file's bytes; tasks get these, so that only the Spark driver needs the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int): each whole text's ids and then the end id.

    A NULL or empty text gives the end id alone. One row comes back for each input row.
    """
    model = read_model(model_path)

    def run(ids, texts):
        encoder = codec(model)
        end = np.array([encoder.end_id], np.int32)
        step = np.cumsum([len(t) for t in texts]) // STEP_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            found = encoder.encode([t.decode("utf-8", "replace") for t in texts[a:b]])
            offsets = np.cumsum([0] + [len(f) + 1 for f in found]).astype(np.int32)
            tokens = np.concatenate([part for f in found for part in (f, end)]) if found else end[:0]
            yield {"doc_id": ids[a:b], "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))}

    return map_texts(narrow(docs, id_col, text_col), run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of each row; NULL ids give an empty text."""
    model = read_model(model_path)

    def run(batches):
        decoder = codec(model)
        for batch in batches:
            rows = batch.column(1)
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            flat = rows.flatten().to_pylist()
            texts = [decoder.decode(flat[start:end]) for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids (decimal, joined by a space) and of the decoded text."""
    decoded = decode_ids(encode_texts(docs, model_path), model_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
