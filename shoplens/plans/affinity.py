"""Product affinity: co-purchase pairs and association metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import add_months
from shoplens.functions.numbers import dec, round_div
from shoplens.functions.text import status_in
from shoplens.model import DEFAULT_AS_OF, FULFILLED
from shoplens.operators.baskets import basket_items, pairs_by_self_join, pairs_from_arrays
from shoplens.operators.versions import distinct_lines
from shoplens.plans.common import active, dimension, order_lines, orders
from shoplens.sources.tables import Tables


def basket_pairs(t: Tables, min_count: int = 5) -> DataFrame:
    """Orders holding each unordered pair of distinct products, over every order
    in ``order_items``, by a self-join on the order."""
    items = basket_items(t["order_items"], "order_id", "product_id")
    return pairs_by_self_join(items, min_count).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("pair_count").cast("bigint").alias("pair_orders"),
    )


def basket_pairs_from_arrays(t: Tables, min_count: int = 5) -> DataFrame:
    """Same result as :func:`basket_pairs`, from per-order sorted product arrays."""
    items = basket_items(t["order_items"], "order_id", "product_id")
    return pairs_from_arrays(items, min_count).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("pair_count").cast("bigint").alias("pair_orders"),
    )


def association_metrics(pairs: DataFrame, item_counts: DataFrame, basket_count: DataFrame) -> DataFrame:
    """Support, both confidences and lift per pair, each rounded half up (two
    places, lift four), from pair counts, per-item basket counts and the
    one-row total basket count."""
    a_counts = item_counts.select(F.col("item").alias("item_a"), F.col("item_baskets").alias("a_n"))
    b_counts = item_counts.select(F.col("item").alias("item_b"), F.col("item_baskets").alias("b_n"))
    # ``basket_count`` is a single row.
    m = pairs.join(a_counts, "item_a").join(b_counts, "item_b").crossJoin(F.broadcast(basket_count))
    c, n, a_n, b_n = F.col("pair_count"), F.col("basket_count"), F.col("a_n"), F.col("b_n")
    return m.withColumns(
        {
            "support_pct": round_div(c * 100, n, 2, "decimal(12,2)"),
            "confidence_pct_a_to_b": round_div(c * 100, a_n, 2, "decimal(12,2)"),
            "confidence_pct_b_to_a": round_div(c * 100, b_n, 2, "decimal(12,2)"),
            "lift_score": round_div(c * n, a_n * b_n, 4, "decimal(14,4)"),
        }
    )


def mean_unit_price(t: Tables) -> DataFrame:
    """Exact sum and count of unit prices over every distinct line, per product."""
    return (
        distinct_lines(t["order_items"].select("order_id", "order_item_id", "product_id", "unit_price"))
        .groupBy("product_id")
        .agg(F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n"))
    )


def cross_sell_opportunity(rules: DataFrame, prices: DataFrame) -> DataFrame:
    """Expected revenue from recommending B to buyers of A:
    ``a_n * confidence_a_to_b / 100 * mean price of B`` (the mean unrounded)."""
    b_price = prices.select(F.col("product_id").alias("item_b"), "_price_sum", "_price_n")
    r = rules.join(b_price, "item_b", "left")
    opportunity = round_div(
        F.col("a_n") * F.col("confidence_pct_a_to_b") * F.col("_price_sum"), F.col("_price_n") * 100, 2,
        "decimal(18,2)",
    )
    return r.withColumns(
        {
            "product_b_avg_price": round_div(F.col("_price_sum"), F.col("_price_n"), 2, "decimal(18,2)"),
            "potential_revenue_opportunity": opportunity,
        }
    )


def product_affinity(t: Tables, as_of=DEFAULT_AS_OF, months: int = 6, min_pair_orders: int = 5) -> DataFrame:
    """Association rules between active products bought together in recent
    fulfilled orders: support, confidences, lift, revenue opportunity,
    strength and suggested action."""
    baskets = orders(t, ("order_id", "order_status"), since=add_months(as_of, -months)).filter(
        status_in(F.col("order_status"), FULFILLED)
    ).select("order_id")
    basket_count = baskets.agg(F.count(F.lit(1)).alias("basket_count"))
    catalogue = active(dimension(t, "products", ("product_id", "product_name", "category", "is_active"))).drop(
        "is_active"
    )
    held = order_lines(t, (), ("product_id",), since=add_months(as_of, -months),
                       rule=status_in(F.col("order_status"), FULFILLED)).join(catalogue.select("product_id"), "product_id")
    items = basket_items(held, "order_id", "product_id")
    item_counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("item_baskets"))
    rules = association_metrics(pairs_from_arrays(items, min_pair_orders), item_counts, basket_count)
    a_names = catalogue.select(
        F.col("product_id").alias("item_a"), F.col("product_name").alias("product_a_name"),
        F.col("category").alias("product_a_category"),
    )
    b_names = catalogue.select(
        F.col("product_id").alias("item_b"), F.col("product_name").alias("product_b_name"),
        F.col("category").alias("product_b_category"),
    )
    m = cross_sell_opportunity(rules.join(a_names, "item_a").join(b_names, "item_b"), mean_unit_price(t))
    lift, conf = F.col("lift_score"), F.col("confidence_pct_a_to_b")
    strong = (lift >= 3) & (conf >= 30)
    moderate = (lift >= 2) & (conf >= 20)
    strength = (
        F.when(strong, "Strong").when(moderate, "Moderate")
        .when((lift >= dec("1.5")) & (conf >= 10), "Weak").otherwise("Insufficient")
    )
    action = (
        F.when(strong, "Create Bundle Offer").when(moderate, "Add to Recommendation Engine")
        .when(F.col("product_a_category") != F.col("product_b_category"), "Cross-Category Promotion")
        .otherwise("Monitor")
    )
    return m.filter(lift > 1).select(
        F.col("item_a").alias("product_a_id"),
        F.col("item_b").alias("product_b_id"),
        "product_a_name",
        "product_a_category",
        "product_b_name",
        "product_b_category",
        F.col("pair_count").cast("bigint").alias("times_purchased_together"),
        F.col("a_n").cast("bigint").alias("product_a_individual_orders"),
        F.col("b_n").cast("bigint").alias("product_b_individual_orders"),
        "support_pct",
        "confidence_pct_a_to_b",
        "confidence_pct_b_to_a",
        "lift_score",
        "product_b_avg_price",
        "potential_revenue_opportunity",
        strength.alias("recommendation_strength"),
        action.alias("suggested_action"),
    )


def _recent_rules(t: Tables, as_of, months: int, min_pair_orders: int) -> DataFrame:
    baskets = orders(t, ("order_id", "order_status"), since=add_months(as_of, -months)).filter(
        status_in(F.col("order_status"), FULFILLED)
    ).select("order_id")
    basket_count = baskets.agg(F.count(F.lit(1)).alias("basket_count"))
    active_ids = active(dimension(t, "products", ("product_id", "is_active"))).select("product_id")
    held = order_lines(t, (), ("product_id",), since=add_months(as_of, -months),
                       rule=status_in(F.col("order_status"), FULFILLED)).join(active_ids, "product_id")
    items = basket_items(held, "order_id", "product_id")
    item_counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("item_baskets"))
    return association_metrics(pairs_from_arrays(items, min_pair_orders), item_counts, basket_count)


def pair_association_metrics(t: Tables, as_of=DEFAULT_AS_OF, months: int = 6, min_pair_orders: int = 5) -> DataFrame:
    """Support, confidences and lift of every pair of active products bought
    together in at least ``min_pair_orders`` recent fulfilled baskets."""
    return _recent_rules(t, as_of, months, min_pair_orders).select(
        F.col("item_a").alias("product_a_id"), F.col("item_b").alias("product_b_id"),
        F.col("pair_count").cast("bigint").alias("times_purchased_together"),
        F.col("a_n").cast("bigint").alias("product_a_individual_orders"),
        F.col("b_n").cast("bigint").alias("product_b_individual_orders"),
        "support_pct", "confidence_pct_a_to_b", "confidence_pct_b_to_a", "lift_score",
    )


def pair_cross_sell_opportunity(t: Tables, as_of=DEFAULT_AS_OF, months: int = 6,
                                min_pair_orders: int = 5) -> DataFrame:
    """Expected revenue from recommending B to buyers of A, per recent pair."""
    return cross_sell_opportunity(_recent_rules(t, as_of, months, min_pair_orders), mean_unit_price(t)).select(
        F.col("item_a").alias("product_a_id"), F.col("item_b").alias("product_b_id"),
        "product_b_avg_price", "potential_revenue_opportunity",
    )
