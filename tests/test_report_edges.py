"""Edge cases of the reports on small tables built in the test (all rows are
made up): thresholds, NULL labels and the scoring directions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.model import SHOP_SCHEMAS
from shoplens.plans import customers, pricing, sales
from shoplens.sources.tables import Tables, load_tables

D = Decimal
AS_OF = "2026-02-17 00:00:00"


def _t(spark, **rows):
    frames = {name: spark.createDataFrame(rows.get(name, []), SHOP_SCHEMAS[name]) for name in SHOP_SCHEMAS}
    return Tables(spark, None, frames)


def _order(oid, cust, day, amount, status, country="USA", pay="Card", loaded=None):
    when = dt.datetime(2026, 2, 1) + dt.timedelta(days=day)
    return (oid, cust, when, D(amount), D("0"), D("0"), status, pay, country, loaded or when)


def test_first_month_is_strong_downward(spark):
    t = _t(
        spark,
        products=[(10, "P10", "Cat", None, 1, D("1"), D("1"), D("1"), True, None, None, None, None)],
        order_headers=[_order(1, 1, -20, "10", "Shipped"), _order(2, 1, 5, "30", "Shipped")],
        order_items=[(1, 1, 10, 1, D("10"), None, None), (2, 2, 10, 3, D("10"), D("10"), None)],
    )
    rows = {r["month"]: r for r in sales.revenue_forecast(t, AS_OF).collect()}
    jan, feb = rows["2026-01"], rows["2026-02"]
    assert jan["mom_growth_pct"] is None and jan["trend_direction"] == "Strong Downward"
    assert jan["forecast_next_month"] is None and jan["forecast_confidence"] == "High"
    assert feb["actual_revenue"] == D("27.00") and feb["mom_growth_pct"] == D("170.00")
    assert feb["trend_direction"] == "Strong Upward"


def test_shipping_flag_by_status(spark):
    orders = [_order(i, 1, -3, "100", s, loaded=None) for i, s in
              enumerate(["Pending", None, "Shipped", "delivered ", "Cancelled"], start=1)]
    t = _t(spark, order_headers=orders)
    flags = {r["order_id"]: r["shipping_sla_met"] for r in sales.order_sla_timeline(t, AS_OF).collect()}
    assert flags == {1: None, 2: 0, 3: 1, 4: 1, 5: None}


def test_unit_elastic_and_insufficient(spark):
    products = [(10, "P10", "Cat", "Sub", 1, D("15"), D("15"), D("9"), True, None, None, None, None)]
    prices = [(1, 10, D("10.00"), dt.datetime(2025, 6, 1), None, None),
              (2, 10, D("15.00"), dt.datetime(2025, 6, 11), None, None),
              (3, 10, D("15.00"), dt.datetime(2025, 7, 1), None, None)]
    orders = [(i, 1, dt.datetime(2025, 6, 2) + dt.timedelta(days=i % 9 if i <= 10 else 9 + i % 9), D("1"), D("0"), D("0"),
               "Delivered", "Card", "USA", dt.datetime(2025, 5, 1)) for i in range(1, 16)]
    items = [(i, i, 10, 1, D("10"), None, None) for i in range(1, 16)]
    t = _t(spark, products=products, price_history=prices, order_headers=orders, order_items=items)
    got = {r["price_history_id"]: r for r in pricing.elasticity_estimate(t, AS_OF).collect()}
    assert got[1]["price_elasticity"] == D("-1.000") and got[1]["elasticity_type"] == "Unit Elastic"
    assert got[2]["price_elasticity"] is None and got[2]["elasticity_type"] == "Insufficient Data"


def test_rfm_scores_both_directions_equal_plain_windows(spark, sf001):
    t = load_tables(spark, sf001)
    base = customers.rfm_scores(t, AS_OF, "low_is_best")
    by = lambda c, asc: Window.orderBy(F.col(c).asc() if asc else F.col(c).desc(), F.col("customer_id"))
    want = base.select(
        "customer_id",
        F.ntile(5).over(by("recency_days", True)).alias("r"),
        F.ntile(5).over(by("total_orders", False)).alias("f"),
        F.ntile(5).over(by("total_spending", False)).alias("m"),
    )
    got = base.select("customer_id", "recency_score", "frequency_score", "monetary_score")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    high = customers.rfm_scores(t, AS_OF, "high_is_best")
    want = high.select(
        "customer_id",
        (6 - F.ntile(5).over(by("recency_days", True))).alias("r"),
        F.ntile(5).over(by("total_orders", True)).alias("f"),
        F.ntile(5).over(by("total_spending", True)).alias("m"),
    )
    got = high.select("customer_id", "recency_score", "frequency_score", "monetary_score")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
