"""Physical plans: filters reach the Parquet scan, only needed columns are
read, global ranks never use a single-partition window, and the reports run
without row-at-a-time Python."""

from __future__ import annotations

from shoplens.operators import ranking
from shoplens.operators.versions import current_orders
from shoplens.plans import customers, sales, usage
from shoplens.sources import layout
from shoplens.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    t = load_tables(spark, sf0001)
    plan = _plan(usage.heaviest_jobs(t))
    assert "PushedFilters: [IsNotNull(creation_time), GreaterThanOrEqual(creation_time" in plan
    plan = _plan(sales.order_sla_timeline(t))
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz,total_amount" in plan
    assert "customer_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stored_current_orders_prune_day_partitions(spark, sf0001):
    t = load_tables(spark, sf0001)
    by_day = layout.write_orders_by_day(current_orders(t["order_headers"]), "test_current_by_day")
    pruned = t.with_frames(current_orders=by_day)
    plan = _plan(sales.order_sla_timeline(pruned))
    assert "PartitionFilters: [isnotnull(order_day" in plan
    got = sales.order_sla_timeline(pruned)
    want = sales.order_sla_timeline(t)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reports_have_no_python(spark, sf0001):
    t = load_tables(spark, sf0001)
    for df in (customers.customer_lifetime_value(t), customers.rfm_scores(t), sales.sales_dashboard(t)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranks_use_ranged_windows_beyond_the_per_task_bound(spark, sf0001, monkeypatch):
    t = load_tables(spark, sf0001)
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 20)
    for df in (customers.customer_lifetime_value(t), customers.rfm_scores(t)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "hashpartitioning(_range" in plan
