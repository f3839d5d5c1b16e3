"""Price elasticity report and its stages: price-change intervals, sales
before and after each change, product price context and the elasticity
estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import add_days, add_months, days_between, shift_days, ts_lit
from shoplens.functions.numbers import dec, line_value, round_div, round_money
from shoplens.functions.text import status_in
from shoplens.model import DEFAULT_AS_OF, FULFILLED
from shoplens.plans.common import active, broadcast_if_within, order_lines
from shoplens.sources.tables import Tables


def ratio_cmp(num: Column, den: Column, op: str, k: str | int) -> Column:
    """Exact comparison of ``num / den`` with ``k``; NULL when ``den`` is 0 or NULL."""
    diff = (num - den * dec(k)) * F.signum(den).cast("int")
    expr = {"<": diff < 0, ">": diff > 0, "<=": diff <= 0, ">=": diff >= 0}[op]
    return F.when(den != 0, expr)


def price_change_intervals(t: Tables, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Each recent price of a product paired with the next one: prices, dates,
    days at the old price and percent change."""
    recent = t["price_history"].filter(F.col("effective_date") >= ts_lit(add_months(as_of, -months)))
    w = Window.partitionBy("product_id").orderBy("effective_date", "price_history_id")
    paired = recent.withColumns(
        {"new_price": F.lead("price").over(w), "new_price_date": F.lead("effective_date").over(w)}
    ).filter(F.col("new_price_date").isNotNull())
    old, new = F.col("price"), F.col("new_price")
    return paired.select(
        "price_history_id",
        "product_id",
        old.alias("old_price"),
        new.alias("new_price"),
        F.col("effective_date").alias("old_price_date"),
        "new_price_date",
        days_between(F.col("effective_date"), F.col("new_price_date")).cast("int").alias("days_at_old_price"),
        round_div((new - old) * 100, old, 2, "decimal(12,2)").alias("price_change_pct"),
    )


def before_after_sales(t: Tables, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Fulfilled units, revenue and orders in equal windows before and after
    each price change.

    Lines are folded per (product, order) first; the intervals of the fixed-size
    price catalogue are broadcast, so the keyed range join never shuffles the
    facts and a best-selling product cannot skew it.
    """
    changes = price_change_intervals(t, as_of, months)
    windows = changes.select(
        "price_history_id",
        "product_id",
        F.col("old_price_date").alias("_lo"),
        F.col("new_price_date").alias("_mid"),
        shift_days(F.col("new_price_date"), F.col("days_at_old_price")).alias("_hi"),
    )
    per_order = (
        order_lines(t, ("order_date",), ("product_id", "quantity", "unit_price", "discount", "line_total"),
                    since=add_months(as_of, -months), rule=status_in(F.col("order_status"), FULFILLED))
        .groupBy("product_id", "order_id", "order_date")
        .agg(F.sum("quantity").alias("_units"), F.sum(line_value()).alias("_rev"))
    )
    w = broadcast_if_within(t, windows, "price_history").alias("w")
    s = per_order.alias("s")
    joined = s.join(
        w,
        (F.col("s.product_id") == F.col("w.product_id"))
        & (F.col("s.order_date") >= F.col("w._lo"))
        & (F.col("s.order_date") < F.col("w._hi")),
    )
    before = F.col("s.order_date") < F.col("w._mid")
    sums = joined.groupBy(F.col("w.price_history_id").alias("price_history_id")).agg(
        F.sum(F.when(before, F.col("_units")).otherwise(0)).alias("_u0"),
        F.sum(F.when(before, F.col("_rev")).otherwise(dec("0"))).alias("_r0"),
        F.count(F.when(before, 1)).alias("_o0"),
        F.sum(F.when(~before, F.col("_units")).otherwise(0)).alias("_u1"),
        F.count(F.when(~before, 1)).alias("_o1"),
    )
    zero = F.lit(0).cast("bigint")
    return changes.select("price_history_id").join(sums, "price_history_id", "left").select(
        "price_history_id",
        F.coalesce(F.col("_u0"), zero).cast("bigint").alias("units_at_old_price"),
        round_money(F.coalesce(F.col("_r0"), dec("0"))).alias("revenue_at_old_price"),
        F.coalesce(F.col("_o0"), zero).cast("bigint").alias("orders_at_old_price"),
        F.coalesce(F.col("_u1"), zero).cast("bigint").alias("units_at_new_price"),
        F.coalesce(F.col("_o1"), zero).cast("bigint").alias("orders_at_new_price"),
    )


def _price_context_raw(t: Tables, as_of) -> DataFrame:
    prods = active(t["products"]).select(
        "product_id", "product_name", "category", "sub_category", "current_price", "cost_price"
    )
    by_category = prods.groupBy("category").agg(
        F.sum("current_price").alias("_cat_sum"), F.count("current_price").alias("_cat_n")
    )
    recent = order_lines(t, (), ("product_id",), since=add_days(as_of, -30),
                         rule=status_in(F.col("order_status"), FULFILLED))
    counts = recent.groupBy("product_id").agg(F.count(F.lit(1)).alias("_recent"))
    # One row per category of the catalogue.
    by_category = broadcast_if_within(t, by_category, "products")
    return prods.join(by_category, "category", "left").join(counts, "product_id", "left")


def _context_columns() -> list[Column]:
    cur, cost = F.col("current_price"), F.col("cost_price")
    return [
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "current_price",
        "cost_price",
        round_div((cur - cost) * 100, cur, 2, "decimal(12,2)").alias("current_margin_pct"),
        round_div(F.col("_cat_sum"), F.col("_cat_n"), 2, "decimal(18,2)").alias("category_avg_price"),
    ]


def product_price_context(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Margin, category mean price and recent fulfilled line count per active
    product."""
    return _price_context_raw(t, as_of).select(
        *_context_columns(), F.coalesce(F.col("_recent"), F.lit(0)).cast("bigint").alias("recent_lines_30d")
    )


def _elasticity_raw(t: Tables, as_of, months: int, min_days: int) -> DataFrame:
    changes = price_change_intervals(t, as_of, months)
    sales = before_after_sales(t, as_of, months)
    return changes.join(sales, "price_history_id").filter(F.col("days_at_old_price") >= min_days)


def _elasticity_columns():
    u0, u1 = F.col("units_at_old_price"), F.col("units_at_new_price")
    p0, p1 = F.col("old_price"), F.col("new_price")
    d = F.col("days_at_old_price")
    e_num = (u1 - u0) * p0
    e_den = u0 * (p1 - p0)
    known = (u0 != 0) & (p0 != 0) & (p1 != p0)
    e = F.when(known, round_div(e_num, e_den, 3, "decimal(18,3)"))
    abs_gap = F.abs(e_num) - F.abs(e_den)
    e_type = (
        F.when(~known, "Insufficient Data")
        .when(abs_gap > 0, "Elastic (Price Sensitive)")
        .when(abs_gap < 0, "Inelastic (Price Insensitive)")
        .otherwise("Unit Elastic")
    )
    return {
        "daily_sales_at_old_price": round_div(u0, d, 2, "decimal(12,2)"),
        "daily_sales_at_new_price": round_div(u1, d, 2, "decimal(12,2)"),
        "price_elasticity": e,
        "elasticity_type": e_type,
        "projected_revenue_impact": round_money(u1 * p1 - F.col("revenue_at_old_price")),
        "_e_num": F.when(known, e_num),
        "_e_den": F.when(known, e_den),
    }


def elasticity_estimate(t: Tables, as_of=DEFAULT_AS_OF, months: int = 12, min_days: int = 7) -> DataFrame:
    """Daily sales before and after each change held at least ``min_days``,
    price elasticity of demand, its class and projected revenue impact."""
    return _elasticity_raw(t, as_of, months, min_days).withColumns(_elasticity_columns()).select(
        "price_history_id",
        "product_id",
        "daily_sales_at_old_price",
        "daily_sales_at_new_price",
        "price_elasticity",
        "elasticity_type",
        "projected_revenue_impact",
    )


def price_elasticity(t: Tables, as_of=DEFAULT_AS_OF, months: int = 12, min_days: int = 7) -> DataFrame:
    """Price elasticity report with pricing recommendation and suggested price
    per change of an active product."""
    est = _elasticity_raw(t, as_of, months, min_days).withColumns(_elasticity_columns())
    ctx = broadcast_if_within(t, _price_context_raw(t, as_of), "products")
    r = est.join(ctx, "product_id")
    price, cost = F.col("current_price"), F.col("cost_price")
    cat_sum, cat_n = F.col("_cat_sum"), F.col("_cat_n")
    margin_num, margin_den = (price - cost) * 100, price
    e_num, e_den = F.col("_e_num"), F.col("_e_den")

    def below_avg(k: str) -> Column:
        return price * cat_n < cat_sum * dec(k)

    def above_avg(k: str) -> Column:
        return price * cat_n > cat_sum * dec(k)

    margin_above_30 = ratio_cmp(margin_num, margin_den, ">", 30)
    margin_below_20 = ratio_cmp(margin_num, margin_den, "<", 20)
    e_below_1 = ratio_cmp(e_num, e_den, "<", -1)
    recommendation = (
        F.when(below_avg("0.85") & margin_above_30, "Consider Price Increase")
        .when(above_avg("1.15") & e_below_1, "Consider Price Decrease")
        .when(margin_below_20 & (F.col("units_at_old_price") > F.col("days_at_old_price") * 10),
              "Increase Price to Improve Margin")
        .when(ratio_cmp(e_num, e_den, ">", "-0.5"), "Price Increase Opportunity")
        .when(ratio_cmp(e_num, e_den, "<", -2), "Highly Price Sensitive - Avoid Increases")
        .otherwise("Current Price Optimal")
    )
    suggested = (
        F.when(margin_below_20, price * dec("1.10"))
        .when(below_avg("0.9"), price * dec("1.05"))
        .when(above_avg("1.1") & e_below_1, price * dec("0.95"))
        .otherwise(price)
    )
    return r.select(
        "price_history_id",
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "old_price",
        "new_price",
        "current_price",
        "cost_price",
        round_div(cat_sum, cat_n, 2, "decimal(18,2)").alias("category_avg_price"),
        "price_change_pct",
        round_div(margin_num, margin_den, 2, "decimal(12,2)").alias("current_margin_pct"),
        "units_at_old_price",
        "units_at_new_price",
        "daily_sales_at_old_price",
        "daily_sales_at_new_price",
        "revenue_at_old_price",
        "price_elasticity",
        "elasticity_type",
        "projected_revenue_impact",
        recommendation.alias("pricing_recommendation"),
        round_money(suggested).alias("suggested_price"),
    )
