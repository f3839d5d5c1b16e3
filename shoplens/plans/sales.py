"""Sales reports: the dashboard, the revenue forecast and fulfillment SLAs,
with their stages (period comparison, top products, monthly category revenue
and the per-order SLA timeline)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import (
    add_months,
    days_between,
    hours_between,
    month_first_day,
    month_start,
    shift_days,
    shift_hours,
    ts_lit,
)
from shoplens.functions.numbers import dec, line_value, round_div, round_money
from shoplens.functions.text import folded, status_in
from shoplens.model import DEFAULT_AS_OF, FULFILLED
from shoplens.operators.ranking import top_per_group
from shoplens.plans.common import broadcast_if_within, order_lines, orders, products
from shoplens.sources.tables import Tables

ITEM_COLUMNS = ("product_id", "quantity", "unit_price", "discount", "line_total")


def pct_at_least(new: Column, old: Column, threshold: int | str) -> Column:
    """Exact ``100 * (new - old) / old >= threshold`` for a positive ``old``."""
    return (new - old) * 100 >= old * dec(threshold)


def growth_pct(new: Column, old: Column) -> Column:
    """``100 * (new - old) / old`` to two places, NULL unless ``old > 0``."""
    return F.when(old > 0, round_div((new - old) * 100, old, 2, "decimal(12,2)"))


def _fulfilled_lines(t: Tables, since) -> DataFrame:
    """Distinct lines of current Shipped/Delivered orders placed since ``since``,
    with order and product attributes."""
    fulfilled = order_lines(
        t, ("customer_id", "order_date", "total_amount", "order_status", "shipping_country"), ITEM_COLUMNS,
        since=since, rule=status_in(F.col("order_status"), FULFILLED),
    )
    return fulfilled.join(
        products(t, ("product_id", "product_name", "category", "sub_category")), "product_id"
    )


def _period_base(t: Tables, as_of) -> DataFrame:
    """Fulfilled lines of the two compared years (since the month start 24 months back)."""
    return _fulfilled_lines(t, add_months(month_start(as_of), -24))


def _period_groups(t: Tables, as_of, base: DataFrame | None = None) -> DataFrame:
    """Unrounded period measures per category, sub-category and country, with
    share and ranks over all groups."""
    m = month_start(as_of)
    start_current, start_prior = add_months(m, -12), add_months(m, -24)
    base = _period_base(t, as_of) if base is None else base
    date = F.col("order_date")
    current = date >= ts_lit(start_current)
    prior = (date >= ts_lit(start_prior)) & (date < ts_lit(start_current))
    this_month = date >= ts_lit(m)
    value = line_value()
    groups = base.groupBy("category", "sub_category", "shipping_country").agg(
        F.sum(F.when(current, value).otherwise(dec("0"))).alias("_cur_rev"),
        F.sum(F.when(current, F.col("quantity")).otherwise(0)).alias("_cur_units"),
        F.count_distinct(F.when(current, F.col("order_id"))).alias("_cur_orders"),
        F.sum(F.when(prior, value).otherwise(dec("0"))).alias("_prior_rev"),
        F.sum(F.when(prior, F.col("quantity")).otherwise(0)).alias("_prior_units"),
        F.sum(F.when(this_month, value).otherwise(dec("0"))).alias("_month_rev"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
        F.sum("discount").alias("_disc_sum"),
        F.count("discount").alias("_disc_n"),
    )
    # The group count is bounded by categories x sub-categories x countries, so
    # these windows rank a small aggregate, not the facts.
    by_category = Window.partitionBy("category")
    overall = Window.orderBy(F.col("_cur_rev").desc())
    in_category = Window.partitionBy("category").orderBy(F.col("_cur_rev").desc())
    return groups.withColumns(
        {
            "_cat_total": F.sum("_cur_rev").over(by_category),
            "revenue_rank": F.rank().over(overall).cast("int"),
            "category_rank": F.dense_rank().over(in_category).cast("int"),
        }
    )


def _period_columns() -> list[Column]:
    return [
        "category",
        "sub_category",
        "shipping_country",
        round_money(F.col("_cur_rev")).alias("current_year_revenue"),
        F.col("_cur_units").cast("bigint").alias("current_year_units"),
        F.col("_cur_orders").cast("bigint").alias("current_year_orders"),
        round_money(F.col("_prior_rev")).alias("prior_year_revenue"),
    ]


def period_comparison(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current against prior year revenue and units per category, sub-category
    and country, with growth, category share and ranks."""
    g = _period_groups(t, as_of)
    return g.select(
        *_period_columns(),
        F.col("_prior_units").cast("bigint").alias("prior_year_units"),
        round_money(F.col("_month_rev")).alias("current_month_revenue"),
        growth_pct(F.col("_cur_rev"), F.col("_prior_rev")).alias("yoy_revenue_growth_pct"),
        growth_pct(F.col("_cur_units"), F.col("_prior_units")).alias("yoy_units_growth_pct"),
        round_div(F.col("_cur_rev") * 100, F.col("_cat_total"), 2, "decimal(12,2)").alias("category_market_share_pct"),
        "revenue_rank",
        "category_rank",
    )


def top_products(t: Tables, as_of=DEFAULT_AS_OF, n: int = 1, months: int = 12,
                 base: DataFrame | None = None) -> DataFrame:
    """The ``n`` best-selling product names per category by fulfilled revenue
    over the trailing months (products sharing a name add up). ``base`` may be
    any fulfilled-lines frame covering that period; it is cut to the period."""
    since = add_months(as_of, -months)
    if base is None:
        base = _fulfilled_lines(t, since)
    else:
        base = base.filter(F.col("order_date") >= ts_lit(since))
    revenue = base.groupBy("category", "product_name").agg(F.sum(line_value()).alias("_rev"))
    best = top_per_group(revenue, ["category"], [F.col("_rev").desc(), F.col("product_name").asc()], n,
                         output="product_rank")
    return best.select(
        "category",
        F.col("product_rank").cast("int"),
        F.col("product_name").alias("top_product"),
        round_money(F.col("_rev")).alias("top_product_revenue"),
    )


def sales_dashboard(t: Tables, as_of=DEFAULT_AS_OF, min_revenue=1000) -> DataFrame:
    """Sales dashboard: period comparison groups above ``min_revenue`` with mean
    price and discount, the category's top product and a growth tier."""
    base = _period_base(t, as_of)
    g = _period_groups(t, as_of, base).filter(round_money(F.col("_cur_rev")) > dec(min_revenue))
    # The top-product period (12 months back from as_of) lies inside the two
    # compared years, so both read the same lines once.
    top = top_products(t, as_of, 1, base=base).filter(F.col("product_rank") == 1).drop("product_rank")
    cur, prior = F.col("_cur_rev"), F.col("_prior_rev")
    tier = (
        F.when((prior > 0) & pct_at_least(cur, prior, 20), "High Growth")
        .when((prior > 0) & pct_at_least(cur, prior, 5), "Steady Growth")
        .when((prior > 0) & pct_at_least(cur, prior, -5), "Stable")
        .when((prior > 0) & pct_at_least(cur, prior, -20), "Declining")
        .otherwise("Significant Decline")
    )
    # At most one row per category of the catalogue.
    return g.join(broadcast_if_within(t, top, "products"), "category", "left").select(
        *_period_columns(),
        round_money(F.col("_month_rev")).alias("current_month_revenue"),
        growth_pct(cur, prior).alias("yoy_revenue_growth_pct"),
        growth_pct(F.col("_cur_units"), F.col("_prior_units")).alias("yoy_units_growth_pct"),
        round_div(cur * 100, F.col("_cat_total"), 2, "decimal(12,2)").alias("category_market_share_pct"),
        "revenue_rank",
        "category_rank",
        round_div(F.col("_price_sum"), F.col("_price_n"), 2, "decimal(18,2)").alias("avg_unit_price"),
        round_div(F.col("_disc_sum"), F.col("_disc_n"), 2, "decimal(12,2)").alias("avg_discount_pct"),
        "top_product",
        "top_product_revenue",
        tier.alias("performance_tier"),
    )


def _monthly_groups(t: Tables, as_of, months: int) -> DataFrame:
    """Unrounded revenue, orders, buyers and per-line order totals per month and
    category. Lines are first folded per order, so distinct orders become a
    plain count."""
    base = _fulfilled_lines(t, add_months(as_of, -months)).withColumn(
        "month", month_first_day(F.col("order_date"))
    )
    per_order = base.groupBy("month", "category", "order_id", "customer_id").agg(
        F.sum(line_value()).alias("_rev"),
        F.count(F.lit(1)).alias("_lines"),
        F.first("total_amount").alias("_total"),
    )
    return per_order.groupBy("month", "category").agg(
        F.sum("_rev").alias("_rev"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum(F.col("_total") * F.col("_lines")).alias("_total_sum"),
        F.sum(F.when(F.col("_total").isNotNull(), F.col("_lines"))).alias("_total_n"),
    )


def monthly_category_revenue(t: Tables, as_of=DEFAULT_AS_OF, months: int = 18) -> DataFrame:
    """Revenue, distinct orders, distinct buyers and mean order total (weighted
    by line count) per calendar month and category."""
    g = _monthly_groups(t, as_of, months)
    return g.select(
        "month",
        "category",
        round_money(F.col("_rev")).alias("revenue"),
        F.col("order_count").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        round_div(F.col("_total_sum"), F.col("_total_n"), 2, "decimal(18,2)").alias("avg_order_value"),
    )


def trend_forecast(series: DataFrame, key: str, time: str, value: str, momentum: str = "1.2") -> DataFrame:
    """Moving averages over 3 and 6 rows, growth against 1 and 12 rows back, a
    next-period forecast and a seasonality index per ``key`` in ``time`` order.

    Windows count existing rows: gaps in the series are not filled. Results are
    kept as exact numerator/denominator pairs and rounded once.
    """
    w = Window.partitionBy(key).orderBy(time)
    v = F.col(value)
    s = series.withColumns(
        {
            "_sum3": F.sum(v).over(w.rowsBetween(-2, 0)),
            "_n3": F.count(v).over(w.rowsBetween(-2, 0)),
            "_sum6": F.sum(v).over(w.rowsBetween(-5, 0)),
            "_n6": F.count(v).over(w.rowsBetween(-5, 0)),
            "_prev": F.lag(v, 1).over(w),
            "_prev12": F.lag(v, 12).over(w),
        }
    )
    prev, prev12 = F.col("_prev"), F.col("_prev12")
    n3, sum3, n6, sum6 = F.col("_n3"), F.col("_sum3"), F.col("_n6"), F.col("_sum6")
    trend = (
        F.when((prev > 0) & pct_at_least(v, prev, 10), "Strong Upward")
        .when((prev > 0) & pct_at_least(v, prev, 5), "Moderate Upward")
        .when((prev > 0) & pct_at_least(v, prev, -5), "Stable")
        .when((prev > 0) & pct_at_least(v, prev, -10), "Moderate Downward")
        .otherwise("Strong Downward")
    )
    # |seasonality - 1| = |v*n6 - sum6| / |sum6|
    gap = F.abs(v * n6 - sum6)
    confidence = (
        F.when((sum6 != 0) & (gap < F.abs(sum6) * dec("0.2")), "High")
        .when((sum6 != 0) & (gap < F.abs(sum6) * dec("0.4")), "Medium")
        .otherwise("Low")
    )
    return s.withColumns(
        {
            "moving_avg_3_month": round_div(sum3, n3, 2, "decimal(18,2)"),
            "moving_avg_6_month": round_div(sum6, n6, 2, "decimal(18,2)"),
            "mom_growth_pct": growth_pct(v, prev),
            "yoy_growth_pct": growth_pct(v, prev12),
            "forecast_next_month": F.when(
                prev.isNotNull(), round_div(sum3 + (v - prev) * dec(momentum) * n3, n3, 2, "decimal(18,2)")
            ),
            "seasonality_index": round_div(v * n6, sum6, 2, "decimal(12,2)"),
            "trend_direction": trend,
            "forecast_confidence": confidence,
        }
    )


def category_trend_forecast(t: Tables, as_of=DEFAULT_AS_OF, history_months: int = 18) -> DataFrame:
    """The forecast stage over every month of the history (not only the last
    year): moving averages, growth, forecast and seasonality per category."""
    g = _monthly_groups(t, as_of, history_months)
    f = trend_forecast(g, "category", "month", "_rev")
    return f.select(
        "month", "category", round_money(F.col("_rev")).alias("revenue"),
        "moving_avg_3_month", "moving_avg_6_month", "mom_growth_pct", "yoy_growth_pct",
        "forecast_next_month", "seasonality_index", "trend_direction", "forecast_confidence",
    )


def revenue_forecast(t: Tables, as_of=DEFAULT_AS_OF, history_months: int = 18, output_months: int = 12) -> DataFrame:
    """Revenue forecast per category and month of the last year from eighteen
    months of fulfilled sales."""
    g = _monthly_groups(t, as_of, history_months)
    f = trend_forecast(g, "category", "month", "_rev")
    first_month = ts_lit(add_months(as_of, -output_months))
    return f.filter(F.col("month").cast("timestamp_ntz") >= first_month).select(
        F.date_format(F.col("month"), "yyyy-MM").alias("month"),
        "category",
        round_money(F.col("_rev")).alias("actual_revenue"),
        F.col("order_count").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        round_div(F.col("_total_sum"), F.col("_total_n"), 2, "decimal(18,2)").alias("avg_order_value"),
        "moving_avg_3_month",
        "moving_avg_6_month",
        "mom_growth_pct",
        "yoy_growth_pct",
        "forecast_next_month",
        "seasonality_index",
        "trend_direction",
        "forecast_confidence",
    )


# Countries with the faster shipping promise, compared trimmed and case-ignored.
FAST_SHIPPING_COUNTRIES = ("usa", "uk", "germany")


def _timeline(t: Tables, as_of, months: int, premium_amount) -> DataFrame:
    o = orders(
        t,
        ("order_id", "order_date", "total_amount", "order_status", "payment_method", "shipping_country"),
        since=add_months(as_of, -months),
    )
    start = F.col("order_date")
    status = folded(F.col("order_status"))
    shipped_like = status.isin(*FULFILLED)
    processing = shift_hours(start, 2)
    packed = shift_hours(start, 24)
    shipped = F.when(shipped_like, shift_days(start, 1))
    delivered = F.when(status == "delivered", shift_days(start, 5))
    sla_processing = F.when(F.col("total_amount") >= dec(premium_amount), 12).otherwise(24)
    sla_shipping = F.when(folded(F.col("shipping_country")).isin(*FAST_SHIPPING_COUNTRIES), 48).otherwise(72)
    o = o.withColumns(
        {
            "processing_start_time": processing,
            "packaging_completed_time": packed,
            "shipped_time": shipped,
            "delivered_time": delivered,
            "processing_sla_hours": sla_processing.cast("int"),
            "shipping_sla_hours": sla_shipping.cast("int"),
        }
    )
    to_ship = hours_between(start, F.col("shipped_time"))
    return o.withColumns(
        {
            "processing_time_hours": hours_between(start, F.col("processing_start_time")),
            "packaging_time_hours": hours_between(F.col("processing_start_time"), F.col("packaging_completed_time")),
            "time_to_ship_hours": to_ship,
            "time_to_deliver_days": days_between(start, F.col("delivered_time")).cast("bigint"),
            "processing_sla_met": F.when(
                hours_between(start, F.col("packaging_completed_time")) <= F.col("processing_sla_hours"), 1
            ).otherwise(0).cast("int"),
            "shipping_sla_met": F.when(to_ship <= F.col("shipping_sla_hours"), 1)
            .when(F.col("order_status").isNotNull() & ~shipped_like, None)
            .otherwise(0)
            .cast("int"),
            "order_age_hours": hours_between(start, ts_lit(as_of)),
        }
    )


def order_sla_timeline(t: Tables, as_of=DEFAULT_AS_OF, months: int = 3, premium_amount=500) -> DataFrame:
    """Fixed-offset fulfillment milestones, stage durations and SLA flags per
    recent order."""
    return _timeline(t, as_of, months, premium_amount).select(
        "order_id",
        "processing_start_time",
        "packaging_completed_time",
        "shipped_time",
        "delivered_time",
        "processing_time_hours",
        "packaging_time_hours",
        "time_to_ship_hours",
        "time_to_deliver_days",
        "processing_sla_hours",
        "shipping_sla_hours",
        "processing_sla_met",
        "shipping_sla_met",
        "order_age_hours",
    )


def fulfillment_sla(t: Tables, as_of=DEFAULT_AS_OF, months: int = 3, min_orders: int = 5,
                    premium_amount=500) -> DataFrame:
    """Fulfillment SLA report per shipping country, order status and payment
    method over recent orders."""
    tl = _timeline(t, as_of, months, premium_amount)
    status = folded(F.col("order_status"))

    def count_status(*names):
        return F.count(F.when(status.isin(*names), 1))

    g = tl.groupBy("shipping_country", "order_status", "payment_method").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("_rev"),
        F.count("total_amount").alias("_rev_n"),
        F.sum("processing_time_hours").alias("_ph"),
        F.count("processing_time_hours").alias("_ph_n"),
        F.sum("packaging_time_hours").alias("_pk"),
        F.count("packaging_time_hours").alias("_pk_n"),
        F.sum("time_to_ship_hours").alias("_sh"),
        F.count("time_to_ship_hours").alias("_sh_n"),
        F.sum("time_to_deliver_days").alias("_dd"),
        F.count("time_to_deliver_days").alias("_dd_n"),
        F.sum("processing_sla_met").alias("_pm"),
        F.sum("shipping_sla_met").alias("_sm"),
        F.count("shipping_sla_met").alias("_sm_n"),
        count_status("pending").alias("pending_orders"),
        count_status("processing").alias("processing_orders"),
        count_status("shipped").alias("shipped_orders"),
        count_status("delivered").alias("delivered_orders"),
        count_status("cancelled", "returned").alias("problematic_orders"),
    ).filter(F.col("total_orders") >= min_orders)
    n, pm, sm, sm_n, bad = (F.col(c) for c in ("total_orders", "_pm", "_sm", "_sm_n", "problematic_orders"))
    # 0.4*(100*pm/n) + 0.4*(100*sm/sm_n) + 0.2*(100 - 100*bad/n) over the common denominator n*sm_n
    score_num = pm * 40 * sm_n + sm * 40 * n + n * sm_n * 20 - bad * 20 * sm_n
    score = F.when(sm_n > 0, round_div(score_num, n * sm_n, 2, "decimal(12,2)"))
    grade = (
        F.when(score >= 90, "Excellent").when(score >= 75, "Good").when(score >= 60, "Acceptable")
        .otherwise("Needs Improvement")
    )
    action = (
        F.when(pm * 100 < n * 80, "Improve processing speed")
        .when((sm_n > 0) & (sm * 100 < sm_n * 80), "Review shipping partners")
        .when(bad * 100 > n * 10, "Investigate cancellations/returns")
        .when(F.col("pending_orders") > F.col("processing_orders") * 2, "Clear pending backlog")
        .otherwise("Performance on track")
    )
    return g.select(
        "shipping_country",
        "order_status",
        "payment_method",
        F.col("total_orders").cast("bigint"),
        round_money(F.coalesce(F.col("_rev"), dec("0"))).alias("total_revenue"),
        round_div(F.col("_rev"), F.col("_rev_n"), 2, "decimal(18,2)").alias("avg_order_value"),
        round_div(F.col("_ph"), F.col("_ph_n"), 1, "decimal(10,1)").alias("avg_processing_hours"),
        round_div(F.col("_pk"), F.col("_pk_n"), 1, "decimal(10,1)").alias("avg_packaging_hours"),
        round_div(F.col("_sh"), F.col("_sh_n"), 1, "decimal(10,1)").alias("avg_time_to_ship_hours"),
        round_div(F.col("_dd"), F.col("_dd_n"), 1, "decimal(10,1)").alias("avg_delivery_days"),
        round_div(pm * 100, n, 2, "decimal(12,2)").alias("processing_sla_compliance_pct"),
        round_div(sm * 100, sm_n, 2, "decimal(12,2)").alias("shipping_sla_compliance_pct"),
        F.col("pending_orders").cast("bigint"),
        F.col("processing_orders").cast("bigint"),
        F.col("shipped_orders").cast("bigint"),
        F.col("delivered_orders").cast("bigint"),
        F.col("problematic_orders").cast("bigint"),
        round_div(bad * 100, n, 2, "decimal(12,2)").alias("problematic_order_pct"),
        score.alias("fulfillment_score"),
        grade.alias("performance_grade"),
        action.alias("recommended_action"),
    )
