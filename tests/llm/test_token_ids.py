"""Token ids in the store against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from array import array

from tokenizers import Tokenizer

from shoplens.context import scratch_path
from shoplens.llm import tokenstore

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_texts(n: int) -> list[str]:
    rng = random.Random(8)
    marks = "̧̱̌̈̊́ͅ‍"
    letters = "JHTWYjhtwyAaİıßΣσςǅÅé門😀.,!'<|> \n0"
    return ["".join(c + rng.choice(marks) * (rng.random() < 0.3) for c in rng.choices(letters, k=rng.randint(0, 40))) for _ in range(n)]


def test_accented_capitals_equal_the_library():
    library = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        model = file.read()
    texts = random_texts(5000)
    for text, ids in zip(texts, tokenstore.encode_batch(model, [t.encode() for t in texts])):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_store_gives_places_and_checksums(spark):
    library = Tokenizer.from_file(WORDS)
    texts = [*random_texts(60), None, "", "long words " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    root = scratch_path(spark, "token-ids")
    tokenstore.write_token_store(docs, root, WORDS)
    rows = sorted(tokenstore.checksums(tokenstore.look_up(spark, root, docs)).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, tokenstore.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)
