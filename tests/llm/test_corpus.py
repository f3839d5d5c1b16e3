"""Corpus operators against brute force, exact round trips and the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.core.broadcast import Broadcast
from tokenizers import Tokenizer

from shoplens.context import scratch_path
from shoplens.llm import decontaminate, language_model, licenses, pieces, quality, recompression, repeats, simhash, suffixes, tokenstore, topk

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_fingerprints_share_an_anchor():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 1 << 31, 200)
    near = bits ^ (1 << rng.integers(0, 31, 200))
    (a, i), (b, j) = simhash.anchors(bits), simhash.anchors(near)
    for k in range(200):
        assert set(a[i == k]) & set(b[j == k])


def test_near_duplicate_groups(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    of = {r.doc_id: r for r in rows}
    assert len(rows) == 9 and of[7].component_id == 1
    assert of[3].fingerprint == "0" * 16 and of[5].component_id == 3
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_pieces_equal_the_library(odd_docs, no_docs):
    library, codec = sentencepiece.SentencePieceProcessor(model_file=PIECES), pieces.codec(pieces.read_model(PIECES))
    for text in ["", " ", "a  b ", "▁x", "naïve 門\n😀", "aaaa" * 50, "<s> </s>"]:
        ids = codec.encode([text])[0].tolist()
        assert ids == library.encode(text) and codec.decode(ids) == library.decode(ids)
    assert pieces.round_trip_digests(odd_docs, PIECES).count() == 9
    assert pieces.round_trip_digests(no_docs, PIECES).count() == 0


def test_words_encoded_together_equal_the_library():
    library, codec = sentencepiece.SentencePieceProcessor(model_file=PIECES), pieces.codec(pieces.read_model(PIECES))
    rng = random.Random(3)
    texts = ["".join(rng.choices("abeinrst  ▁é\n門😀", k=rng.randint(1, 120))) for _ in range(1000)]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)


def test_entries_stay_apart_as_merging_says():
    codec = pieces.codec(pieces.read_model(PIECES))
    rng = random.Random(4)
    halves = [(p[:k], p[k:]) for p in rng.sample(sorted(codec.ids), 500) for k in range(1, len(p))]
    pairs = [(codec.ids[a], codec.ids[b]) for a, b in halves if a in codec.ids and b in codec.ids]
    pairs += [tuple(rng.choices(list(codec.ids.values()), k=2)) for _ in range(2000)]
    left, right = np.array(pairs).T
    assert codec.all_compatible(left, right).tolist() == [codec.compatible(a, b) for a, b in pairs]


def test_words_of_letters_equal_whole_texts():
    with open(WORDS, encoding="utf-8") as file:
        model = file.read()
    texts = ["İstanbul ŉabc ẞ ﬁre ʰx", "a" * 3000 + " b, c.", "日本語 ไทย हिन्दी x²", "<|endoftext|> It's", ""]
    whole = Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in tokenstore.encode_batch(model, [t.encode() for t in texts])] == [w.ids for w in whole]


def test_token_store_round_trip(spark, odd_docs):
    root = scratch_path(spark, "tokens")
    tokenstore.write_token_store(odd_docs, root, WORDS)
    asked = spark.createDataFrame([(1,), (3,), (99,), (None,)], "doc_id long")
    found = {r.doc_id: r for r in tokenstore.look_up(spark, root, asked).collect()}
    text = odd_docs.filter("doc_id = 1").first().text
    assert found[1].ids == Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).ids + [2]
    assert found[3].ids == [2] and found[99].ids is None and found[None].ids is None


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for size in range(40):
        text = rng.integers(1, 4, size).astype(np.uint8)
        raw = text.tobytes()
        assert suffixes.suffix_array(text).tolist() == sorted(range(size), key=lambda i: raw[i:])


def test_repeated_bytes_keep_the_first_occurrence(odd_docs, no_docs):
    kept = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeated_bytes(odd_docs).collect()}
    assert len(kept[1]) > 300 and kept[2] == b" end" and kept[7] == b"" and kept[3] == b"" and kept[6] == b"One."
    assert suffixes.remove_repeated_bytes(no_docs).count() == 0


def test_repeated_passages_keep_no_occurrence(odd_docs, no_docs):
    kept = {r.doc_id: r.kept for r in recompression.remove_repeated_passages(odd_docs).collect()}
    assert kept[1] == kept[7] == "" and kept[2] == "end" and kept[3] is None and kept[6] == "One."
    cut = recompression.without_repeated_passages(odd_docs)
    assert cut.columns == odd_docs.columns and cut.count() == 9
    assert recompression.remove_repeated_passages(no_docs).count() == 0


def _made_up_copies(spark):
    """Made-up texts cut from few passages, so that copies, overlaps and runs of one word abound."""
    rng = np.random.default_rng(5)
    passages = [" ".join(f"w{w}" for w in rng.integers(0, 30, 70)) for _ in range(6)] + ["same " * 60]
    texts = []
    for _ in range(60):
        parts = [passages[k].split()[a : a + n] for k, a, n in zip(rng.integers(0, 7, 3), rng.integers(0, 30, 3), rng.integers(5, 60, 3))]
        texts.append(" ".join(w for p in parts for w in p))
    varied = [" ".join([*(f"a{i}x{k}" for k in range(20)), *passages[0].split()[:20], *(f"b{i % 9}x{k}" for k in range(30))]) for i in range(40)]
    rows = [*enumerate(texts + texts[:5] + varied), (0, texts[0]), (200, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("large_name", [repeats.LARGE_NAME, 1])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, large_name):
    monkeypatch.setattr(repeats, "LARGE_NAME", large_name)
    rows, docs = _made_up_copies(spark)
    seen, want = set(), {}
    for doc_id, text in dict(rows).items():
        raw = (text or "").encode()
        gone = set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        want[doc_id] = bytes(b for i, b in enumerate(raw) if i not in gone)
    got = suffixes.remove_repeated_bytes(docs).collect()
    assert len(got) == len(rows) and all(bytes(r.kept) == want[r.doc_id] for r in got)


@pytest.mark.parametrize("large_name", [repeats.LARGE_NAME, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, large_name):
    monkeypatch.setattr(repeats, "LARGE_NAME", large_name)
    rows, docs = _made_up_copies(spark)
    words = {i: (t or "").split() for i, t in dict(rows).items()}
    windows = [(i, k, tuple(w[k : k + 35])) for i, w in words.items() for k in range(len(w) - 34)]
    count = Counter(w for _, _, w in windows)
    gone = {(i, k + j) for i, k, w in windows if count[w] > 1 for j in range(35)}
    for r in recompression.remove_repeated_passages(docs).collect():
        assert (r.kept or "").split() == [w for k, w in enumerate(words[r.doc_id]) if (r.doc_id, k) not in gone]


def test_base_score_and_empty_corpus(odd_docs, no_docs):
    rows = language_model.score_texts(odd_docs).collect()
    assert len(rows) == 9 and all(np.isfinite(r.score) and r.n_tokens > 0 for r in rows)
    training = [r for r in rows if not r.held_out]
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in training)}
    assert all((zlib.crc32(str(r.doc_id).encode()) % 7 == 2) == r.held_out for r in rows if r.doc_id)
    assert language_model.score_texts(no_docs).count() == 0


def test_rare_words_choose_their_class_by_their_neighbours(spark, monkeypatch):
    """Two groups of words with one ending take turns, so a word's group tells the next word's group."""
    rng = np.random.default_rng(6)
    texts = [" ".join(f"{'ab'[k % 2]}{w}ing" for k, w in enumerate(rng.integers(0, 1000, 200))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scored = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert np.mean([r.perplexity for r in scored.values()]) < 1250
    # With few words held by every task, most counts and classes are joined. The scores stay.
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 100)
    for r in language_model.score_texts(docs).collect():
        assert r.n_known == scored[r.doc_id].n_known and abs(r.score - scored[r.doc_id].score) < 1e-6


def test_top_k_breaks_ties_by_id(spark):
    rows = [(0, [1.0, 0.5]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.top_k(vectors.filter("vec_id = 0"), vectors, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 1 << 20), (3, 1 << 20), (7, -(1 << 20))]


def test_top_k_holds_one_block_of_queries_at_a_time(spark, monkeypatch):
    rng = np.random.default_rng(7)
    vectors = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(60)], "vec_id long, embedding array<float>")
    whole = sorted(topk.top_k(vectors, vectors, k=3).collect())
    context, steps = type(spark.sparkContext), []
    send, destroy = context.broadcast, Broadcast.destroy
    monkeypatch.setattr(context, "broadcast", lambda *a: steps.append("sent") or send(*a))
    monkeypatch.setattr(Broadcast, "destroy", lambda *a: steps.append("gone") or destroy(*a))
    monkeypatch.setattr(topk, "QUERIES_OF_BLOCK", 20)
    assert sorted(topk.top_k(vectors, vectors, k=3).collect()) == whole and len(whole) == 180
    assert steps == ["sent", "gone"] * 3


def test_top_k_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(11)
    vectors = {i: (rng.integers(-3, 4, 12) / 2).tolist() for i in range(300)}  # coarse steps, so that ties abound
    table = spark.createDataFrame([*vectors.items(), (300, []), (301, [1.0])], "vec_id long, embedding array<float>")
    monkeypatch.setattr(topk, "CANDIDATES_OF_STEP", 7)
    whole = np.array([vectors[i] for i in range(300)]) * 1024
    want = []
    for q in range(0, 300, 100):
        score = (whole @ whole[q]).astype(int)
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:10]
        want += [(q, rank, i, score[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_k(topk.every_hundredth(table), table).collect())) == want
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_short_benchmark_items_match_anywhere(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "Word5 word6"), (2, "word6 word5"), (3, None), (4, "one")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.contamination(odd_docs, items).collect()}
    assert rows[1].items == ["1"] and rows[1].n_hit == 2 and not rows[1].contaminated
    assert rows[6].items == ["4"] and rows[6].contaminated and rows[3].n_words == 0
    assert decontaminate.contamination(no_docs, items).count() == 0


def test_benchmark_in_several_passes_keeps_rows_apart(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "alpha beta"), (None, "clean text"), (4, "gamma delta"), (4, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta"), (2, "gamma delta"), (3, "beta")], "item_id long, text string")
    digest = lambda: sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontaminate.contamination(docs, items).collect())
    whole = digest()
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 8)
    assert digest() == whole and [r[-1] for r in whole] == [False, True, False, True]


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels).filter("held_out").join(labels, "doc_id")
    assert scored.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_filters_judge_each_row_alone(spark):
    """Made-up rows without an id or with a shared one; only the row at fault goes."""
    kind = "doc_id long, text string, _id string"
    docs = spark.createDataFrame([(None, "alpha beta", "a"), (None, "clean text", "b"), (4, "alpha beta", "c"), (4, None, "d")], kind)
    items = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    assert sorted(r._id for r in decontaminate.remove_contaminated(docs.withColumnRenamed("_id", "x"), items).toDF(*docs.columns).collect()) == ["b", "d"]

    good = "The committee met on Tuesday, and its members agreed that the bridge should be repaired before winter. " * 4
    junk = "$$$ !!! 000 ### " * 40
    taught = [(i, f"{good} {i}" if i % 2 else f"{junk} {i}") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    docs = spark.createDataFrame([*taught, (None, good), (None, junk), (1, junk)], "doc_id long, text string")
    kept = sorted((r.doc_id or -1, r.text) for r in quality.keep_good(docs, labels).collect())
    assert kept == sorted([(i, t) for i, t in taught if i % 2] + [(-1, good)])


def test_one_row_of_each_group_stays(spark):
    """Made-up copies, with and without ids."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(None, a), (None, a), (None, b), (7, b), (5, b), (5, b), (5, c), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, a), (5, b), (5, c), (9, "")]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_licence_notices_in_common_forms(spark):
    files = {
        "a.c": "// SPDX-License-Identifier: MIT\nint x;",
        "b.c": "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */\nint x;",
        "c.js": "/*! tool.js v1.2 (c) 2020 Someone | Released under the MIT license | example.org/tool */\nrun()",
        "d.txt": "A plain text about a driving licence and how to get one.",
        "two/LICENSE-APACHE": "Licensed under the Apache License, Version 2.0",
        "two/LICENSE-MIT": "Released under the MIT License",
        "two/src/x.c": "int x;",
        "e.c": None,
    }
    rows = {r.path: r for r in licenses.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert [rows[p].license for p in ("a.c", "b.c", "c.js", "d.txt", "e.c")] == ["MIT", "(GPL-2.0-only OR MIT)", "MIT", None, None]
    assert rows["two/src/x.c"].choices == ["Apache-2.0", "MIT"] and rows["two/src/x.c"].declared_in == "two"
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licence_of_the_nearest_directory(spark):
    files = [("a/LICENSE", "All rights reserved."), ("a/b/x", ""), ("a/b/c/COPYING", "Released under the MIT License"),
             ("a/b/c/y", None), ("a/b/c/z", "Licensed under the Apache License, Version 2.0."), (None, "x"), ("q", "x")]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": "proprietary", "a/b/x": "proprietary", "a/b/c/COPYING": "MIT", "a/b/c/y": "MIT",
                     "a/b/c/z": "Apache-2.0", None: None, "q": None}


def test_whole_licence_texts(spark):
    """Real licence texts, wrapped and on one line, in licence files and in header comments."""
    texts = {name: text for name, text in licenses.passages()[: len(licenses.FULL_TEXTS)]}
    owner, files = "Copyright 2020 Example. All rights reserved.\n\n", {}
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"):
        flat = " ".join(texts[name].split())
        files[f"{name}/wrapped/LICENSE"] = owner + texts[name]
        files[f"{name}/flat/COPYING"] = owner + flat
        files[f"{name}/hash/a.py"] = "".join(f"# {line}\n" for line in (owner + texts[name]).split("\n")) + "\nimport os\n" * 50
        files[f"{name}/star/a.c"] = f"/*\n{owner}{flat}\n*/\n" + "int count = 0;\n" * 50
    for name in ("MIT", "BSD-3-Clause"):
        grant = next(text for of, text in licenses.passages()[len(texts) :] if of == name)
        files[f"{name}/grant/notes.txt"] = f"Some notes on the tool.\n\n{owner}{grant}\n\nMore notes follow here."
    files["GPL-1.0-or-later/title/x"] = "GNU GENERAL PUBLIC LICENSE"
    rows = licenses.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {path: path.split("/")[0] for path in files}
