"""Exact half-up rounding of quotients, against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions.numbers import line_value, round_div


def _exact(num: Decimal, den: Decimal, scale: int) -> Decimal:
    # exact rational rounding, away from zero at halves
    from fractions import Fraction

    value = Fraction(num) / Fraction(den) * 10 ** scale
    sign = -1 if value < 0 else 1
    units = (abs(value) * 2 + 1) // 2
    return Decimal(sign * int(units)).scaleb(-scale)


def test_round_div_matches_exact_rounding(spark):
    rng = random.Random(7)
    cases = [(Decimal("1.005"), Decimal("1")), (Decimal("-2.5"), Decimal("1")), (Decimal("0"), Decimal("3")),
             (Decimal("10"), Decimal("0")), (Decimal("1"), Decimal("3")), (Decimal("-1"), Decimal("-8"))]
    for _ in range(300):
        num = Decimal(rng.randint(-10**9, 10**9)).scaleb(-rng.randint(0, 6))
        den = Decimal(rng.randint(-10**5, 10**5)).scaleb(-rng.randint(0, 2))
        cases.append((num, den))
    df = spark.createDataFrame([(str(n), str(d)) for n, d in cases], "n string, d string").select(
        F.col("n").cast("decimal(24,6)").alias("n"), F.col("d").cast("decimal(10,2)").alias("d")
    )
    for scale in (0, 2, 3, 6):
        got = df.select("n", "d", round_div(F.col("n"), F.col("d"), scale).alias("r")).collect()
        for row in got:
            want = None if row["d"] == 0 else _exact(row["n"], row["d"], scale)
            assert row["r"] == want, (row, scale, want)


def test_line_value_uses_stored_total_or_computes_it(spark):
    rows = [(1, 3, "9.99", "10.00", None), (2, 2, "5.00", None, "7.77"), (3, 1, "0.01", "25.00", None)]
    df = spark.createDataFrame(rows, "order_item_id int, quantity bigint, unit_price string, discount string, line_total string")
    df = df.select(
        "order_item_id", "quantity", F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.col("discount").cast("decimal(5,2)").alias("discount"), F.col("line_total").cast("decimal(12,2)").alias("line_total"),
    )
    got = {r[0]: r[1] for r in df.select("order_item_id", line_value().alias("v")).collect()}
    assert got[1] == Decimal("26.973")
    assert got[2] == Decimal("7.77")
    assert got[3] == Decimal("0.0075")
