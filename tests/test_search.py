"""Catalogue search against brute-force Python over the same rows, including
made-up names with mixed case, German sharp s, final sigma and punctuation."""

from __future__ import annotations

import regex

from shoplens.operators.search import (
    filter_json,
    filter_tags,
    inverted_index,
    keyword_search,
    lookup_term,
    name_equals_folded,
    prefix_filter,
)

WORD = regex.compile(r"[\p{L}\p{N}]+")

# Made-up products for the tests.
ROWS = [
    (1, "Gaming LAPTOP 15", "A notebook for play", ["eco", "gift"], '{"color": "black"}'),
    (2, "Laptops stand", None, ["Eco"], '{"color": "Black"}'),
    (3, "Straße Lamp", "ΣΟΦΟΣ light; notebook-ready", [], '{"color": 1}'),
    (4, "notebook", "laptop", None, "{not json"),
    (5, "50% off_sale item ", "", ["gift", None], '{"dims": {"color": "black"}}'),
    (6, "straße lamp", None, ["eco"], None),
]
SCHEMA = "product_id bigint, product_name string, description string, tags array<string>, metadata string"


def _words(*texts):
    out = []
    for t in texts:
        if t:
            out += [w.casefold() for w in WORD.findall(t)]
    return out


def test_keyword_search_any_and_all(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for terms in (["laptop", "notebook"], ["LAPTOP"], ["strasse"], ["σοφος"], ["lamp", "light"]):
        folded = [t.casefold() for t in terms]
        for mode in ("any", "all"):
            want = {
                r[0] for r in ROWS
                if (any if mode == "any" else all)(t in _words(r[1], r[2]) for t in folded)
            }
            got = {r[0] for r in keyword_search(df, ["product_name", "description"], terms, mode).collect()}
            assert got == want, (terms, mode)


def test_inverted_index_lookup_equals_search(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    index = inverted_index(df, "product_id", ["product_name", "description"])
    for term in ("notebook", "laptop", "strasse", "lamp", "σοφοσ"):
        got = {r[0] for r in lookup_term(index, term, "product_id").collect()}
        want = {r[0] for r in keyword_search(df, ["product_name", "description"], [term]).collect()}
        assert got == want
    counts = {(r["term"], r["product_id"]): r["occurrences"] for r in index.collect()}
    assert counts[("notebook", 4)] == 1 and counts[("laptop", 4)] == 1


def test_tags_json_names_and_prefix(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert {r[0] for r in filter_tags(df, "tags", ["eco", "gift"], "any").collect()} == {1, 5, 6}
    assert {r[0] for r in filter_tags(df, "tags", ["eco", "gift"], "all").collect()} == {1}
    assert {r[0] for r in filter_json(df, "metadata", "$.color", "black").collect()} == {1}
    assert {r[0] for r in name_equals_folded(df, "product_name", "STRASSE LAMP").collect()} == {3, 6}
    assert {r[0] for r in prefix_filter(df, "product_name", "50%").collect()} == {5}
    assert {r[0] for r in prefix_filter(df, "product_name", "5_%").collect()} == set()
    assert {r[0] for r in prefix_filter(df, "product_name", "Lap", negate=True).collect()} == {1, 3, 4, 5, 6}
