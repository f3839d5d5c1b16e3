"""Personal data in texts: mail addresses, network addresses, card and phone numbers, web
addresses and account identifiers.

An Aho-Corasick automaton reads each text once and stops at anchors: at-signs, plus
signs, digits, ``://`` and words that introduce an identifier. From an anchor a small
parser for its kind finds where the value begins and ends, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import arrow_schema_of, narrow, to_batch

# Kinds of fixed form, in the order in which they are reported, then those that only this scan adds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

# Words before an identifier that belongs to one person or account.
CUES = (
    "account", "acct", "api key", "api-key", "api_key", "apikey", "customer id", "iban", "passport",
    "passwd", "password", "secret", "social security", "ssn", "tax id", "token", "user id", "username",
)

# Rows whose texts are held as Python objects at once.
ROWS_AT_ONCE = 500

_LOCAL_PART = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_DOTTED = re.compile(rb"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(rb"[0-9]+")
_SPACED_DIGITS = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_WEB_REST = re.compile(rb"[^\x00-\x20\"'<>`{|}]*[^\x00-\x20\"'<>`{|}.,;:!?)]")
_IBAN = re.compile(rb"[\x20:=#]*([A-Za-z]{2}[0-9]{2}(?:\x20?[A-Za-z0-9]{4}){2,7}(?:\x20?[A-Za-z0-9]{1,3})?)(?![A-Za-z0-9])")
_ASSIGNED = re.compile(rb"(?:\x20?(?:number|no\.?|nr\.?|id))?\"?\x20{0,3}[:=#]\x20{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_./+-]*[A-Za-z0-9])", re.I)
_NOT_DIGIT = re.compile(rb"[^0-9]+")

Span = tuple[str, int, int]


def passes_luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = digit - 48
        total += value if place % 2 == 0 else sum(divmod(2 * value, 10))
    return total % 10 == 0


def valid_iban(value: bytes) -> bool:
    """Whether an international account number has a fitting length and a right check number."""
    plain = value.replace(b" ", b"").upper().decode()
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, kind in [("@", "email"), ("+", "phone"), ("://", "url"), *((str(d), "number") for d in range(10))]:
        found.add_word(text, (kind, len(text)))
    for cue in CUES:
        found.add_word(cue, (cue, len(cue)))
    found.make_automaton()
    return found


def _back(text: bytes, at: int, least: int, allowed: frozenset[int]) -> int:
    """Where the run of allowed characters before ``at`` begins, no earlier than ``least``."""
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def _identifier(text: bytes, end: int, cue: str) -> tuple[int, int] | None:
    """The value that a cue ending at ``end`` introduces."""
    if cue == "iban" and (m := _IBAN.match(text, end)) and valid_iban(m[1]):
        return m.span(1)
    m = _ASSIGNED.match(text, end)
    # Words without a digit are rather prose, such as "password: required".
    if m and len(m[1]) >= 4 and re.search(rb"[0-9]", m[1]):
        return m.span(1)
    return None


def find_spans(text: bytes) -> list[Span]:
    """``(kind, start, end)`` of all personal data in UTF-8 text, in bytes, by kind and then start.

    Values of one kind never overlap; a web address may hold a mail address.
    """
    found: list[Span] = []
    done = dict.fromkeys(("email", "phone", "ip", "card", "url", "account"), 0)
    # One character for each byte, so that places in both agree.
    for last, (kind, length) in _anchors().iter(text.lower().decode("latin-1")):
        at = last + 1 - length
        if kind == "number":
            if at >= done["ip"]:
                if m := _DOTTED.match(text, at):
                    if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip(b"0") or b"0" for x in m[0].split(b"."))):
                        found.append(("ip", at, m.end()))
                else:
                    m = _DIGITS.match(text, at)
                done["ip"] = m.end()
            if at >= done["card"]:
                done["card"] = at + 1
                if m := _SPACED_DIGITS.match(text, at):
                    done["card"] = m.end()
                    digits = _NOT_DIGIT.sub(b"", m[0])
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append(("card", at, m.end()))
        elif kind == "email":
            start = _back(text, at, done["email"], _LOCAL_PART)
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                found.append(("email", start, m.end()))
                done["email"] = m.end()
        elif kind == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= len(_NOT_DIGIT.sub(b"", m[0])) <= 15:
                    found.append(("phone", at, m.end()))
        elif kind == "url":
            start = _back(text, at, done["url"], _SCHEME)
            if start < at and (m := _WEB_REST.match(text, last + 1)):
                found.append(("url", start, m.end()))
                done["url"] = m.end()
        elif last >= done["account"] and (value := _identifier(text, last + 1, kind)):
            found.append(("account", *value))
            done["account"] = value[1]
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def in_characters(text: bytes, spans: list[Span]) -> list[Span]:
    """The same spans counted in code points."""
    if not spans or text.isascii():
        return spans
    before = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return [(kind, int(before[start]), int(before[end])) for kind, start, end in spans]


def masked(text: bytes, spans: list[Span]) -> bytes:
    """The text with each value replaced by its kind. Of overlapping values, the first and longest names the gap."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>".encode()]
        at = max(at, end)
    return b"".join(out) + text[at:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns a row for each input row: ``doc_id``, ``spans`` (an array of kind, start and
    end in code points, the end exclusive, by kind and then start) and ``masked_text``,
    in which every value is replaced by its kind. A NULL text has no spans and stays
    NULL. Rows are handled on their own, so repeated rows and missing or shared ids
    change nothing, and a very long text takes memory of a few times its own length.
    """
    kind = "doc_id long, spans array<struct<kind:string,start:long,end:long>>, masked_text string"
    schema = arrow_schema_of(docs, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                spans, texts = [], []
                for text in batch.column(1).cast(pa.binary()).to_pylist():
                    own = find_spans(text) if text else []
                    spans.append([dict(zip(("kind", "start", "end"), span)) for span in in_characters(text, own)])
                    texts.append(masked(text, own) if own else text)
                out = pa.array(texts, pa.binary()).cast(pa.string())
                yield to_batch({"doc_id": batch.column(0), "spans": spans, "masked_text": out}, schema)

    return narrow(docs, id_col, text_col).mapInArrow(run, kind)


def span_digest(found: DataFrame) -> DataFrame:
    """Per row: how many values of each fixed kind there are, a digest of their places, and all places as text."""

    def listed(spans: Column) -> Column:
        places = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(places, ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
