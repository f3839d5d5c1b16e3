"""Skew-safe global numbering equals a plain window, including ties, NULLs and
a value shared by most rows; NTILE from row numbers equals SQL NTILE."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import ranking
from shoplens.operators.ranking import global_row_number, global_tiles, ntile


def _frame(spark, n, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # most rows share one value (a hot key); some are NULL
        v = None if i % 17 == 0 else (5 if rng.random() < 0.6 else rng.randint(0, 40))
        rows.append((i, v, rng.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "id bigint, v int, s string")


def test_global_row_number_equals_plain_window(spark):
    df = _frame(spark, 2000)
    keys = [("v", False), ("s", True), ("id", True)]
    got = global_row_number(df.repartition(7), keys, "rn")
    assert got.select("_n").distinct().collect() == [(2000,)]
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("s").asc_nulls_first(), F.col("id"))
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_row_numbers_do_not_depend_on_the_size_of_a_range(spark, monkeypatch):
    df = _frame(spark, 500)
    keys = [("v", True), ("id", True)]
    want = sorted(global_row_number(df.repartition(5), keys, "rn").select("id", "rn", "_n").collect())
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 20)
    assert sorted(global_row_number(df.repartition(5), keys, "rn").select("id", "rn", "_n").collect()) == want


def test_global_tiles_equal_sql_ntile(spark):
    df = _frame(spark, 777, seed=11)
    got = global_tiles(df, [("v", True), ("id", True)], 10, "tile")
    w = Window.orderBy(F.col("v").asc_nulls_first(), "id")
    want = df.withColumn("tile", F.ntile(10).over(w))
    assert sorted(got.select("id", "tile").collect()) == sorted(want.select("id", "tile").collect())


def test_ntile_formula_matches_sql_for_small_counts(spark):
    for n in range(0, 23):
        for k in (1, 2, 3, 5, 10):
            if n == 0:
                continue
            df = spark.range(n).withColumn("rn", F.row_number().over(Window.orderBy("id")))
            got = [r[0] for r in df.orderBy("id").select(ntile(F.col("rn"), n, k)).collect()]
            want = [r[0] for r in df.orderBy("id").select(F.ntile(k).over(Window.orderBy("id"))).collect()]
            assert got == want, (n, k)


def test_empty_input(spark):
    df = spark.createDataFrame([], "id bigint, v int")
    assert global_row_number(df, [("v", True), ("id", True)], "rn").count() == 0
