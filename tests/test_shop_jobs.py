"""Recommendations, stage durations, the monthly close and review batches, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from shoplens.context import scratch_path
from shoplens.model import SHOP_SCHEMAS
from shoplens.plans.close import reconcile_monthly_close
from shoplens.plans.fulfillment import fulfillment_bottlenecks
from shoplens.plans.recommendations import ranked_rules, recommend, rules_in_reach
from shoplens.plans.reviews import ReviewTable
from shoplens.sources.store import read_stored
from shoplens.sources.tables import Tables


def order(order_id, customer, day, amount="10.00", status="Shipped", loaded=None, country="FR"):
    day = dt.datetime.fromisoformat(day)
    return (order_id, customer, day, Decimal(amount), None, None, status, None, country, dt.datetime.fromisoformat(loaded) if loaded else day)


def test_recommendations_skip_what_was_bought(spark):
    rules = spark.createDataFrame(
        [(1, 2, Decimal("50.00"), Decimal("2.0000")), (3, 2, Decimal("50.00"), Decimal("3.0000")), (1, 4, Decimal("60.00"), Decimal("1.5000")),
         (2, 1, Decimal("90.00"), Decimal("2.0000")), (3, 5, Decimal("50.00"), Decimal("3.0000"))],
        "source_id long, product_id long, confidence_pct decimal(12,2), lift_score decimal(14,4)",
    )
    bought = spark.createDataFrame([(7, 1), (7, 3), (8, 2), (9, 99)], "customer_id long, product_id long")
    got = [tuple(r) for r in recommend(bought, rules, 2).orderBy("customer_id", "recommendation_rank").collect()]
    assert got == [
        (7, 1, 4, 1, Decimal("60.00"), Decimal("1.5000")),
        (7, 2, 2, 3, Decimal("50.00"), Decimal("3.0000")),
        (8, 1, 1, 2, Decimal("90.00"), Decimal("2.0000")),
    ]


def test_recommendations_join_only_the_rules_that_can_matter(spark):
    rng = random.Random(5)
    rows = [(a, b, Decimal(rng.randint(1, 9)), Decimal(rng.randint(11, 13)) / 10) for a in range(40) for b in range(40) if a != b]
    rules = spark.createDataFrame(rows, "source_id long, product_id long, confidence_pct decimal(12,2), lift_score decimal(14,4)")
    owned = {c: set(rng.sample(range(40), c % 9 + 1)) for c in range(30)}
    bought = spark.createDataFrame([(c, p) for c, ps in owned.items() for p in ps], "customer_id long, product_id long")
    want = []
    for customer, products in owned.items():
        best = {}
        for source, product, confidence, lift in sorted(rows, key=lambda r: (-r[2], -r[3], r[1], r[0])):
            if source in products and product not in products:
                best.setdefault(product, (customer, len(best) + 1, product, source, confidence, lift))
        want += list(best.values())[:3]
    assert sorted(tuple(r) for r in recommend(bought, rules, 3).collect()) == sorted(want)
    reached = rules_in_reach(bought, ranked_rules(rules), 3).groupBy("customer_id").count().collect()
    # Each product has 39 rules; from one source only 3 and one for each other purchase are needed.
    assert all(r["count"] <= len(owned[r.customer_id]) * (len(owned[r.customer_id]) + 2) for r in reached)


def test_bottlenecks_take_the_exact_nth_duration(spark):
    start = dt.datetime(2026, 1, 5)
    orders = [order(i, 1, "2026-01-05", status="Processing" if i == 21 else "Delivered", country=None) for i in range(1, 22)]
    scans = [(i, i, " packed" if i == 20 else "processing ", start + dt.timedelta(hours=i)) for i in range(1, 21)]
    t = Tables(spark, frames={
        "order_headers": spark.createDataFrame(orders, SHOP_SCHEMAS["order_headers"]),
        "order_milestones": spark.createDataFrame(scans, "milestone_id long, order_id long, milestone string, reached_at timestamp_ntz"),
    })
    # Nineteen finished, in 1 to 19 hours: the 18th is the 90th percentile. One order has no scans yet.
    assert [tuple(r) for r in fulfillment_bottlenecks(t).collect()] == [(None, "processing", 19, 1, 10.0, 18.0)]


def test_monthly_close_names_each_difference(spark):
    rows = [
        order(1, 1, "2026-01-05"), order(1, 1, "2026-01-05", "12.00", loaded="2026-02-03"), order(1, 1, "2026-01-05", "12.00", loaded="2026-02-03"),
        order(2, 2, "2026-01-06"), order(3, 3, "2026-01-07", loaded="2026-02-02"),
        order(4, 4, "2025-12-30"), order(4, 4, "2026-02-01", loaded="2026-02-05"), order(5, 5, "2025-11-30"),
    ]
    t = Tables(spark, frames={"order_headers": spark.createDataFrame(rows, SHOP_SCHEMAS["order_headers"])})
    got = {r.month.month: tuple(r)[1:] for r in reconcile_monthly_close(t).collect()}
    assert got == {
        1: (2, 3, Decimal("20.00"), Decimal("32.00"), 2, 3, 0, 1, 1, False),
        12: (1, 0, Decimal("10.00"), Decimal("0.00"), 1, 0, 1, 0, 0, False),
        11: (1, 1, Decimal("10.00"), Decimal("10.00"), 1, 1, 0, 0, 0, True),
    }
    stored = read_stored(spark, "monthly_close_differences", "2026-02-01 00:00:00")
    assert {(r.customer_id, r.difference) for r in stored.collect()} == {(1, "changed"), (3, "only_current"), (4, "only_booked")}


def test_review_batch_loads_once_and_says_why_rows_fail(spark):
    # Made-up reviews, some of them broken on purpose.
    lines = [
        (1, 10, 1, 1, " 5 ", "fine", "2026-01-01 10:00:00", "1"), (2, 10, 1, 1, "4", "again", None, None),
        (3, 11, 1, 1, "6", "x", None, None), (4, 12, 1, 9, None, "x", "2026-02-30 00:00:00", "yes"),
        (5, 13, 1, 1, "", None, " ", ""), (6, 14, 1, 1, "1", "x" * 2001, None, None), (7, 1, 1, 1, "1", "x", None, None),
    ]
    t = Tables(spark, frames={
        "products": spark.createDataFrame([(1,)], "product_id long"), "customers": spark.createDataFrame([(1,)], "customer_id long"),
        "product_reviews": spark.createDataFrame([(1, 1, 1, 9, "kept", None, None)], SHOP_SCHEMAS["product_reviews"]),
    })
    batch = spark.createDataFrame(
        lines, "ImportLine long, ReviewID long, ProductID long, CustomerID long, Rating string, ReviewText string, ReviewDate string, IsVerifiedPurchase string"
    )
    table = ReviewTable(t, scratch_path(spark, "reviews"))
    for name in ("first", "first", "the same under another name"):
        table.load(batch, name)
        assert sorted(tuple(r) for r in table.rows().collect()) == [
            (1, 1, 1, 9, "kept", None, None), (10, 1, 1, 5, "fine", dt.datetime(2026, 1, 1, 10), True),
            (13, 1, 1, None, None, dt.datetime(2026, 2, 17), False),
        ]
    assert {r.ImportLine: r.reasons for r in table.rejected("first").collect()} == {
        2: ["repeated in the batch"], 3: ["rating is not 1 to 5"],
        4: ["date is not a time", "flag is not 0 or 1", "unknown customer"], 6: ["text is too long"], 7: ["already loaded"],
    }
