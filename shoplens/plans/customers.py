"""Customer reports: lifetime value, cohort retention and RFM segmentation,
with their stages (order summary, favourite category, cohort activity, RFM
scores and segments)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import add_months, days_between, month_first_day, months_between_calendar, ts_lit
from shoplens.functions.numbers import dec, line_value, round_div, round_money
from shoplens.functions.text import status_in
from shoplens.model import DEFAULT_AS_OF, FULFILLED
from shoplens.operators.ranking import global_row_number, ntile, top_per_group
from shoplens.plans.common import active, order_lines, orders, products, status_filter
from shoplens.sources.tables import Tables


def _status_label(recency, total_orders):
    return (
        F.when(recency > 180, "At Risk")
        .when(recency > 90, "Declining")
        .when(total_orders >= 5, "Active")
        .otherwise("New")
    )


def _order_totals(t: Tables, statuses: Iterable[str] | None,
                  customer_columns: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Per customer: order count, revenue, first and last order over qualifying
    current orders of active, known customers (with the given customer columns)."""
    qualifying = orders(t).filter(status_filter(statuses))
    per_customer = qualifying.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customers = active(t["customers"]).select(*customer_columns)
    return per_customer.join(customers, "customer_id")


def customer_order_summary(t: Tables, as_of=DEFAULT_AS_OF, statuses: Iterable[str] | None = None) -> DataFrame:
    """Per active customer with a qualifying order: counts, revenue, dates,
    lifespan, recency, annualized revenue and lifecycle status."""
    as_of_col = ts_lit(as_of)
    base = _order_totals(t, statuses)
    age = days_between(F.col("first_order_date"), as_of_col)
    return base.select(
        "customer_id",
        "total_orders",
        round_money(F.col("_revenue")).alias("total_revenue"),
        round_div(F.col("_revenue"), F.col("total_orders"), 2, "decimal(18,2)").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        days_between(F.col("first_order_date"), F.col("last_order_date")).cast("int").alias("customer_lifespan_days"),
        days_between(F.col("last_order_date"), as_of_col).cast("int").alias("days_since_last_order"),
        F.when(age < 30, round_money(F.col("_revenue")))
        .otherwise(round_div(F.col("_revenue") * F.lit(365), age, 2, "decimal(18,2)"))
        .alias("annualized_revenue"),
        _status_label(days_between(F.col("last_order_date"), as_of_col), F.col("total_orders")).alias(
            "customer_status"
        ),
    )


def customer_activity(t: Tables, as_of=DEFAULT_AS_OF, statuses: Iterable[str] | None = None) -> DataFrame:
    """Annualized revenue, recency and lifecycle status per active customer
    with a qualifying order (the activity part of the order summary)."""
    return customer_order_summary(t, as_of, statuses).select(
        "customer_id", "annualized_revenue", "days_since_last_order", "customer_status"
    )


def favorite_category(t: Tables, statuses: Iterable[str] | None = None) -> DataFrame:
    """Per customer: the category with the largest line spend over qualifying
    orders (ties to the smaller name), and that spend."""
    qualifying_lines = order_lines(t, ("customer_id",), ("product_id", "quantity", "unit_price", "discount", "line_total"),
                                   rule=status_filter(statuses))
    spend = (
        qualifying_lines.join(products(t, ("product_id", "category")), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum(line_value()).alias("_spend"))
    )
    best = top_per_group(spend, ["customer_id"], [F.col("_spend").desc(), F.col("category").asc()])
    return best.select(
        "customer_id",
        F.col("category").alias("favorite_category"),
        round_money(F.col("_spend")).alias("favorite_category_spend"),
    )


def customer_lifetime_value(t: Tables, as_of=DEFAULT_AS_OF, min_revenue=100) -> DataFrame:
    """Lifetime-value report: per active customer with a qualifying order, the
    order summary, revenue rank and decile over all such customers, favourite
    category and ``0.4*revenue + 15*orders + 0.3*annualized`` as the score."""
    as_of_col = ts_lit(as_of)
    enriched = _order_totals(
        t, None, ("customer_id", "email", "first_name", "last_name", "country", "customer_segment")
    )
    ranked = global_row_number(enriched, [("_revenue", False), ("customer_id", True)], "revenue_rank")
    ranked = ranked.filter(F.col("_revenue") > dec(min_revenue))
    age = days_between(F.col("first_order_date"), as_of_col)
    recency = days_between(F.col("last_order_date"), as_of_col)
    revenue = F.col("_revenue")
    orders_n = F.col("total_orders")
    # 0.4*R + 15*O + 0.3*annualized, with annualized = R*365/age once age >= 30,
    # as a single exact quotient.
    score_young = revenue * dec("0.4") + orders_n * 15 + revenue * dec("0.3")
    score_num = revenue * dec("0.4") * age + orders_n * 15 * age + revenue * dec("109.5")
    report = ranked.join(favorite_category(t), "customer_id", "left").select(
        "customer_id",
        "email",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "country",
        "customer_segment",
        "total_orders",
        round_money(revenue).alias("total_revenue"),
        round_div(revenue, orders_n, 2, "decimal(18,2)").alias("avg_order_value"),
        F.when(age < 30, round_money(revenue))
        .otherwise(round_div(revenue * F.lit(365), age, 2, "decimal(18,2)"))
        .alias("annualized_revenue"),
        days_between(F.col("first_order_date"), F.col("last_order_date")).cast("int").alias(
            "customer_lifespan_days"
        ),
        recency.cast("int").alias("days_since_last_order"),
        _status_label(recency, orders_n).alias("customer_status"),
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        ntile(F.col("revenue_rank"), F.col("_n"), 10).alias("revenue_decile"),
        "favorite_category",
        "favorite_category_spend",
        F.when(age < 30, round_money(score_young))
        .otherwise(round_div(score_num, age, 2, "decimal(18,2)"))
        .alias("clv_score"),
    )
    return report


def _cohort_orders(t: Tables, as_of, months: int) -> DataFrame:
    since = ts_lit(add_months(as_of, -months))
    customers = active(t["customers"]).filter(F.col("registration_date") >= since).select(
        "customer_id", "registration_date"
    )
    fulfilled = orders(t, ("order_id", "customer_id", "order_date", "total_amount", "order_status")).filter(
        status_in(F.col("order_status"), FULFILLED)
    )
    return fulfilled.join(customers, "customer_id").select(
        "customer_id",
        "order_id",
        "total_amount",
        month_first_day(F.col("registration_date")).alias("cohort_month"),
        months_between_calendar(F.col("registration_date"), F.col("order_date")).cast("int").alias("month_offset"),
    )


def cohort_activity(t: Tables, as_of=DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Long-form cohort table: buyers, orders and revenue per registration
    month and calendar-month offset."""
    return (
        _cohort_orders(t, as_of, months)
        .groupBy("cohort_month", "month_offset")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
        )
    )


RETENTION_OFFSETS = (1, 2, 3, 6, 12)
REVENUE_OFFSETS = (1, 3, 6)


def cohort_retention(t: Tables, as_of=DEFAULT_AS_OF, months: int = 24, min_cohort: int = 10) -> DataFrame:
    """Cohort retention report.

    Orders are first reduced to one row per (cohort, customer) holding a flag
    and revenue per tracked offset, so every distinct count becomes a plain
    sum and the input is shuffled once.
    """
    per_order = _cohort_orders(t, as_of, months)
    off = F.col("month_offset")
    amount = F.col("total_amount")
    flags = [F.max(F.when(off == k, 1).otherwise(0)).alias(f"_has{k}") for k in (0, *RETENTION_OFFSETS)]
    sums = [F.sum(F.when(off == k, amount)).alias(f"_rev{k}") for k in (0, *REVENUE_OFFSETS)]
    per_customer = per_order.groupBy("cohort_month", "customer_id").agg(
        *flags,
        *sums,
        F.count(F.when(off == 0, 1)).alias("_n0"),
        F.sum(F.when(off >= 1, amount)).alias("_rep_sum"),
        F.count(F.when(off >= 1, 1)).alias("_rep_n"),
    )
    cohorts = per_customer.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"_has{k}").alias(f"_m{k}") for k in (0, *RETENTION_OFFSETS)],
        *[F.sum(f"_rev{k}").alias(f"_r{k}") for k in (0, *REVENUE_OFFSETS)],
        F.sum("_n0").alias("_n0"),
        F.sum("_rep_sum").alias("_rep_sum"),
        F.sum("_rep_n").alias("_rep_n"),
    ).filter(F.col("cohort_size") >= min_cohort)
    m0 = F.col("_m0")
    cols = [
        F.date_format(F.col("cohort_month"), "yyyy-MM").alias("cohort_month"),
        F.col("cohort_size").cast("bigint"),
        m0.cast("bigint").alias("month0_customers"),
        round_money(F.coalesce(F.col("_r0"), dec("0.00"))).alias("month0_revenue"),
        round_div(F.col("_r0"), F.col("_n0"), 2, "decimal(18,2)").alias("month0_avg_order_value"),
    ]
    for k in RETENTION_OFFSETS:
        cols.append(F.col(f"_m{k}").cast("bigint").alias(f"month{k}_customers"))
        cols.append(round_div(F.col(f"_m{k}") * 100, m0, 2, "decimal(12,2)").alias(f"month{k}_retention_pct"))
    for k in REVENUE_OFFSETS:
        cols.append(
            round_div(F.coalesce(F.col(f"_r{k}"), dec("0.00")), F.col(f"_m{k}"), 2, "decimal(18,2)").alias(
                f"month{k}_revenue_per_customer"
            )
        )
    cols.append(round_div(F.col("_rep_sum"), F.col("_rep_n"), 2, "decimal(18,2)").alias("repeat_avg_order_value"))
    # 0.1*m0 + 0.4*(100*m3/m0) + 0.5*(100*m6/m0) as one exact quotient.
    quality_num = m0 * m0 * dec("0.1") + F.col("_m3") * 40 + F.col("_m6") * 50
    cols.append(round_div(quality_num, m0, 2, "decimal(12,2)").alias("cohort_quality_score"))
    return cohorts.select(*cols)


def _rfm_base(t: Tables, as_of) -> DataFrame:
    as_of_col = ts_lit(as_of)
    fulfilled = orders(t).filter(status_in(F.col("order_status"), FULFILLED))
    per_customer = fulfilled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("_spending"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    customers = active(t["customers"]).select("customer_id")
    return per_customer.join(customers, "customer_id").withColumn(
        "recency_days", days_between(F.col("_last"), as_of_col).cast("int")
    )


def _with_quintiles(base: DataFrame, measures: dict[str, tuple[str, bool]]) -> DataFrame:
    """Add quintiles over all rows: for each output name, of a column in ascending or
    descending order, ties by customer id.

    All measures are ranked in one sort of (measure, value, customer) rows.
    """
    value = "decimal(28,2)"
    rows = [
        F.struct(
            F.lit(i).alias("_measure"),
            (F.col(column) if ascending else -F.col(column)).cast(value).alias("_value"),
            (F.struct(*base.columns) if i == 0 else F.lit(None)).alias("_row"),
        )
        for i, (column, ascending) in enumerate(measures.values())
    ]
    ranked = global_row_number(
        base.select("customer_id", F.inline(F.array(*rows))), [("_measure", True), ("_value", True), ("customer_id", True)], "_rn"
    )
    # Every measure has one row for each customer, and they follow one another.
    n = F.expr(f"_n div {len(measures)}")
    tiled = ranked.select("customer_id", "_measure", "_row", ntile(F.col("_rn") - F.col("_measure") * n, n, 5).alias("_tile"))
    tiles = [F.max(F.when(F.col("_measure") == i, F.col("_tile"))).alias(name) for i, name in enumerate(measures)]
    return tiled.groupBy("customer_id").agg(F.first("_row", ignorenulls=True).alias("_row"), *tiles).select("_row.*", *measures)


def _rfm_scored(t: Tables, as_of, scoring: str) -> DataFrame:
    if scoring not in ("high_is_best", "low_is_best"):
        raise ValueError("scoring must be 'high_is_best' or 'low_is_best'")
    high = scoring == "high_is_best"
    scored = _with_quintiles(_rfm_base(t, as_of), {
        "_r_tile": ("recency_days", True),
        "frequency_score": ("total_orders", high),
        "monetary_score": ("_spending", high),
    })
    recency = (F.lit(6) - F.col("_r_tile")) if high else F.col("_r_tile")
    return scored.withColumn("recency_score", recency.cast("int")).withColumn(
        "rfm_score",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ),
    )


def rfm_scores(t: Tables, as_of=DEFAULT_AS_OF, scoring: str = "high_is_best") -> DataFrame:
    """Recency, frequency and monetary value with quintile scores (exact NTILE
    over all scored customers) and the three-digit code."""
    return _rfm_scored(t, as_of, scoring).select(
        "customer_id",
        "recency_days",
        "total_orders",
        round_money(F.col("_spending")).alias("total_spending"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
    )


def _segment_columns():
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    recency, total = F.col("recency_days"), F.col("total_orders")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 4) & (m >= 4), "Loyal Customers")
        .when((r >= 4) & (f <= 2) & (m >= 3), "Big Spenders")
        .when((r >= 4) & (f >= 3) & (m <= 3), "Promising")
        .when((r >= 3) & (f >= 2) & (m >= 2), "Potential Loyalists")
        .when((r <= 2) & (f >= 4) & (m >= 4), "At Risk")
        .when((r <= 2) & (f >= 2) & (m >= 3), "Cant Lose Them")
        .when((r >= 3) & (f <= 2) & (m <= 2), "Need Attention")
        .when((r <= 2) & (f <= 2), "Hibernating")
        .otherwise("About to Sleep")
    )
    value_tier = (
        F.when((m >= 4) & (f >= 4), "High Value").when((m >= 3) & (f >= 3), "Medium Value").otherwise("Low Value")
    )
    churn = F.when(recency > 180, "High Risk").when(recency > 90, "Medium Risk").otherwise("Low Risk")
    action = (
        F.when((recency <= 30) & (total >= 5), "Likely to purchase soon")
        .when((recency <= 60) & (m >= 4), "Target for premium products")
        .when((recency > 90) & (total >= 3), "Send reactivation offer")
        .when(recency > 180, "High churn risk - urgent action needed")
        .otherwise("Monitor")
    )
    return segment, value_tier, churn, action


def _with_segments(scored: DataFrame) -> DataFrame:
    segment, value_tier, churn, action = _segment_columns()
    return scored.withColumns(
        {"rfm_segment": segment, "value_tier": value_tier, "churn_risk": churn, "next_action": action}
    )


def rfm_segments(t: Tables, as_of=DEFAULT_AS_OF, scoring: str = "high_is_best") -> DataFrame:
    """Segment, value tier, churn risk and next action per scored customer."""
    return _with_segments(_rfm_scored(t, as_of, scoring)).select(
        "customer_id", "rfm_segment", "value_tier", "churn_risk", "next_action"
    )


# Marketing strategy per RFM segment; other segments get the general label.
MARKETING_STRATEGIES = {
    "Champions": "Reward program, early access to new products",
    "Loyal Customers": "Upsell higher value products",
    "Big Spenders": "Premium offers, VIP treatment",
    "At Risk": "Reactivation campaign, special discounts",
    "Cant Lose Them": "Win-back campaign, personalized offers",
    "Promising": "Engagement campaign, build loyalty",
    "Need Attention": "Limited time offers",
    "Hibernating": "Re-engagement email series",
}
DEFAULT_STRATEGY = "General marketing"


def rfm_segmentation(t: Tables, as_of=DEFAULT_AS_OF, scoring: str = "high_is_best") -> DataFrame:
    """RFM segmentation report: scores, segment, tiers, strategy and next action
    with the customer's contact details."""
    segmented = _with_segments(_rfm_scored(t, as_of, scoring))
    strategy = F.lit(DEFAULT_STRATEGY)
    for name, label in reversed(list(MARKETING_STRATEGIES.items())):
        strategy = F.when(F.col("rfm_segment") == name, label).otherwise(strategy)
    customers = t["customers"].select(
        "customer_id", "email", "first_name", "last_name", "country", "customer_segment"
    )
    return segmented.join(customers, "customer_id").select(
        "customer_id",
        "email",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "country",
        F.col("customer_segment").alias("current_segment"),
        "recency_days",
        "total_orders",
        round_money(F.col("_spending")).alias("total_spending"),
        round_div(F.col("_spending"), F.col("total_orders"), 2, "decimal(18,2)").alias("avg_order_value"),
        days_between(F.col("_first"), F.col("_last")).cast("int").alias("customer_lifespan_days"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
        "rfm_segment",
        "value_tier",
        "churn_risk",
        strategy.alias("marketing_strategy"),
        "next_action",
    )
