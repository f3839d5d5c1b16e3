"""Base scores and model probabilities of the class language model, against plain counting."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from shoplens.llm import language_model


@pytest.mark.parametrize("frequent", [200_000, 20])
def test_counts_and_base_scores_equal_plain_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(9)
    words = ["Apple", "apple", "É", "é", "x\x0b", "1", " ", *(f"w{i}" for i in range(300))]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(200)] + [None, "", "long " * 50_000, "new words only", "new words only"]
    docs = spark.createDataFrame([(i if i != 3 else None, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)

    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]

    def is_held_out(i):
        return i != 3 and zlib.crc32(str(i).encode()) % 7 == 2

    counts = Counter(w for i, t in enumerate(texts) if not is_held_out(i) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (len(own := tokens(t)), sum(counts[w] > 0 for w in own), round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), 6), is_held_out(i))
        for i, t in enumerate(texts)
    )
    rows = language_model.score_texts(docs).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6), r.held_out) for r in rows) == want
    assert {r.train_tokens for r in rows} == {total} and all(r.score < 0 for r in rows)


def test_corpus_without_training_texts(spark):
    held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    row = language_model.score_texts(spark.createDataFrame([(held_out, "a b")], "doc_id long, text string")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
