"""Checks find injected violations; reconciliation reports each kind of difference."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators.quality import reconcile
from shoplens.plans.checks import assign_surrogate_keys, constraint_violations, duplicate_keys, orphan_rows
from shoplens.plans.loading import _with_reasons, validate_and_load
from shoplens.sources.tables import load_tables


def _with_injected(spark, sf0001):
    t = load_tables(spark, sf0001)
    customers = t["customers"]
    # Made-up customers: a NULL email, an unknown segment, an over-long name, a
    # repeated id with other values, and another customer's email in other case.
    first = customers.orderBy("customer_id").first()
    bad = spark.createDataFrame(
        [
            (900001, None, "A", "B", "USA", None, "Gold", True),
            (900002, "x900002@example.test", "A", "B", "USA", None, "Diamond", True),
            (900003, "x900003@example.test", "N" * 101, "B", "USA", None, "Gold", True),
            (first["customer_id"], "other@example.test", "C", "D", "UK", None, "Gold", True),
            (900004, "  " + first["email"].upper(), "E", "F", "UK", None, "Gold", True),
        ],
        customers.schema,
    )
    items = t["order_items"]
    orphan = items.limit(1).withColumn("order_item_id", F.lit(990001).cast("bigint")).withColumn(
        "order_id", F.lit(-42).cast("bigint")
    )
    return t.with_frames(customers=customers.unionByName(bad), order_items=items.unionByName(orphan)), first


def test_constraint_duplicate_and_orphan_checks(spark, sf0001):
    t, first = _with_injected(spark, sf0001)
    cv = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in constraint_violations(t).collect()}
    assert cv[("customers", "email", "not_null")] >= 1
    assert cv[("customers", "customer_segment", "enum")] >= 1
    assert cv[("customers", "first_name", "length")] >= 1
    dk = {(r["table_name"], r["key_name"], r["key_value"]) for r in duplicate_keys(t).collect()}
    assert ("customers", "primary", str(first["customer_id"])) in dk
    assert ("customers", "email", first["email"].strip().lower()) in dk
    orphans = {(r["child_table"], r["child_column"], r["key_value"]) for r in orphan_rows(t).collect()}
    assert ("order_items", "order_id", -42) in orphans


def test_validate_and_load_accounts_for_every_row(spark, sf0001):
    t, _ = _with_injected(spark, sf0001)
    summary = {r["table_name"]: r for r in validate_and_load(t, database="test_clean").collect()}
    for row in summary.values():
        assert row["rows_read"] == row["rows_merged"] + row["rows_quarantined"] + row["rows_loaded"]
    assert summary["customers"]["rows_quarantined"] >= 5
    assert summary["order_items"]["rows_quarantined"] >= 1
    clean = spark.table("test_clean.customers")
    assert clean.columns == t["customers"].columns
    assert clean.count() == summary["customers"]["rows_loaded"]
    reasons = spark.table("test_clean.quarantine").filter("table_name = 'customers'").collect()
    assert len(reasons) == summary["customers"]["rows_quarantined"] and all(r["reasons"] for r in reasons)


def test_checked_rows_are_not_shuffled(spark, sf0001):
    t, _ = _with_injected(spark, sf0001)
    flagged = _with_reasons(t["order_items"], "order_items", {n: t[n] for n in ("order_headers", "products")}, lambda name: True)
    assert "hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert flagged.filter("array_contains(_reasons, 'orphan:order_id')").count() >= 1


def test_surrogate_keys_are_consecutive(spark, sf0001):
    keys = assign_surrogate_keys(load_tables(spark, sf0001), start=10)
    ids = sorted(r[0] for r in keys.select("surrogate_id").collect())
    assert ids == list(range(10, 10 + len(ids)))


def test_reconcile_reports_each_difference(spark):
    schema = "k bigint, m string, v decimal(10,2)"
    left = spark.createDataFrame([(1, "a", Decimal("1.00")), (2, "a", Decimal("2.00")), (3, None, Decimal("3.00")),
                                  (4, "a", None), (5, "a", Decimal("5.00"))], schema)
    right = spark.createDataFrame([(1, "a", Decimal("1.01")), (2, "a", Decimal("2.50")), (3, None, Decimal("3.00")),
                                   (4, "a", Decimal("4.00")), (6, "a", Decimal("6.00"))], schema)
    got = {(r["k"], r["status"]) for r in reconcile(left, right, ["k", "m"], ["v"], Decimal("0.01")).collect()}
    assert got == {(2, "value_diff"), (4, "value_diff"), (5, "only_left"), (6, "only_right")}


def test_reconcile_compares_every_value_column(spark):
    left = spark.createDataFrame([(1, 2.0, 3), (2, 2.0, 3)], "k int, revenue double, orders int")
    right = spark.createDataFrame([(1, 2.0, 4), (2, 2.0, 3)], "k int, revenue double, orders int")
    found = reconcile(left, right, ["k"], ["revenue", "orders"], 0.01).collect()
    assert [(r.k, r.status, r.left_orders, r.right_orders) for r in found] == [(1, "value_diff", 3, 4)]
