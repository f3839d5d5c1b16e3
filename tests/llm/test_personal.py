"""Personal data found from anchors, against plain searches of whole texts. All values are made up for the test."""

from __future__ import annotations

import random
import re

from shoplens.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                out.append((kind, *m.span()))
    return out


def base_spans(text: str) -> list[tuple[str, int, int]]:
    raw = text.encode()
    return [s for s in personal.in_characters(raw, personal.find_spans(raw)) if s[0] in personal.BASE_KINDS]


def test_fixed_kinds_equal_a_plain_search():
    rng = random.Random(5)
    pieces = [*"@@@....++--  ()%_aZ09é😀\n", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "+49 (30) 123-4567", "a.b@c.de", "256", "://", "token"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 40)))
        assert base_spans(text) == plain_search(text), text


def test_long_runs_end():
    for text in ("1" * 100_000, "a" * 100_000 + "@", "+1" + " " * 100_000, "@" * 100_000):
        assert base_spans(text) == []
    assert len(base_spans("1." * 40_000)) == 10_000


def test_values_behind_schemes_and_cues():
    text = 'é see https://example.com/~jo?x=1. Token = "ab12cd34", IBAN GB82 WEST 1234 5698 7654 32; password: required'
    raw = text.encode()
    found = [(kind, text[a:b]) for kind, a, b in personal.in_characters(raw, personal.find_spans(raw))]
    assert found == [("url", "https://example.com/~jo?x=1"), ("account", "ab12cd34"), ("account", "GB82 WEST 1234 5698 7654 32")]


def test_masking_keeps_the_rest():
    text = b"Mail jo@example.com or jo@example.com from 10.0.0.1!"
    assert personal.masked(text, personal.find_spans(text)) == b"Mail <email> or <email> from <ip>!"


def test_every_row_has_its_result(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in personal.span_digest(personal.find_personal_data(odd_docs)).collect()}
    assert len(rows) == 8 and rows[3].n_email == 0 and rows[3].spans == ""
    assert personal.find_personal_data(odd_docs).filter("doc_id = 3").first().masked_text is None
    assert personal.find_personal_data(no_docs).count() == 0
    long = spark.createDataFrame([(1, "é " * 200_000 + "jo@example.com")], "doc_id long, text string")
    row = personal.span_digest(personal.find_personal_data(long)).first()
    assert row.spans == "email:400000:400014" and row.n_email == 1
