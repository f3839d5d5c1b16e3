"""Whitening against numpy on small tables."""

from __future__ import annotations

import numpy as np

from shoplens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "clash") for i, v in vectors], SCHEMA).repartition(3)


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 3).astype(np.float32)
    good[100:200] = good[100]  # repeated rows
    vectors = [(i, v.tolist()) for i, v in enumerate(good)] + [
        (900, None), (901, []), (902, [None] + [0.0] * 11), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1.0]),
    ]
    rows = whitening.by_component(whitening.whiten(table(spark, vectors))).collect()
    assert len(rows) == 300 * 8 and {r.n for r in rows} == {300}

    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    sums, centred = x.sum(axis=0), x - x.sum(axis=0) / 300
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1], directions[:, ::-1]
    want = centred @ directions / np.sqrt(values)
    got = np.zeros((300, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int(((300 * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((got * want[:, :8]).sum(axis=0))
    assert np.allclose(got * signs, want[:, :8], atol=1e-8)


def test_few_vectors(spark):
    assert whitening.by_component(whitening.whiten(table(spark, []))).count() == 0
    one = whitening.by_component(whitening.whiten(table(spark, [(1, [0.5, 2.0])]))).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, 0, 0), (2, 0, 0, 0)]
    line = whitening.whiten(table(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (None, [2.0, 2.0])])).collect()
    assert len(line) == 3 and line[0].identity_error < 1e-9 and {r.whitened[1] for r in line} == {0}
