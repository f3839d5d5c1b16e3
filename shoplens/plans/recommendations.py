"""Products to recommend to each customer, from association rules and purchase histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.context import BROADCAST_ROW_LIMIT, stored
from shoplens.functions.text import status_in
from shoplens.model import DEFAULT_AS_OF, FULFILLED
from shoplens.operators.ranking import global_row_number, top_per_group
from shoplens.plans.affinity import pair_association_metrics
from shoplens.plans.common import active, order_lines
from shoplens.sources.tables import Tables


def recommendation_rules(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both directions of every association with a lift above 1: ``source_id``
    recommends ``product_id`` with ``confidence_pct`` and ``lift_score``."""
    pairs = pair_association_metrics(t, as_of).filter(F.col("lift_score") > 1)
    rules = [
        F.struct(F.col(source).alias("source_id"), F.col(target).alias("product_id"),
                 F.col(confidence).alias("confidence_pct"), "lift_score")
        for source, target, confidence in (
            ("product_a_id", "product_b_id", "confidence_pct_a_to_b"),
            ("product_b_id", "product_a_id", "confidence_pct_b_to_a"),
        )
    ]
    return pairs.select(F.inline(F.array(*rules)))


def ranked_rules(rules: DataFrame) -> DataFrame:
    """Adds to each rule its ``place`` among all rules, from 1 for the best, and its
    ``turn`` among the rules of its source.

    Best is the highest confidence, then lift, then the smallest product and source, so
    places alone compare candidates, and the rules for one candidate.
    """
    keys = [("confidence_pct", False), ("lift_score", False), ("product_id", True), ("source_id", True)]
    placed = global_row_number(rules, keys, "place").drop("_n")
    return placed.withColumn("turn", F.row_number().over(Window.partitionBy("source_id").orderBy("place")))


def rules_in_reach(bought: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """The rules that can decide a customer's ``k`` best: ``customer_id``, ``product_id``, ``place``.

    A customer with ``n`` products owns at most ``n - 1`` of those that one of them
    recommends, so the first ``k + n - 1`` rules of that one hold ``k`` candidates. No
    rule behind the last of these can matter, whatever its source. So only the rules
    before the nearest such bound are taken, out of the many that the products have.
    """
    n = bought.groupBy("customer_id").agg(F.count("*").alias("n"))
    sources = bought.withColumnRenamed("product_id", "source_id")
    bounds = (
        sources.join(n, "customer_id").select("customer_id", "source_id", (F.col("n") + k - 1).cast("int").alias("turn"))
        .join(ranked.select("source_id", "turn", "place"), ["source_id", "turn"])
        .groupBy("customer_id").agg(F.min("place").alias("bound"))
    )
    within = F.col("bound").isNull() | (F.col("place") <= F.col("bound"))
    rules = ranked.select("source_id", "product_id", "place")
    return sources.join(bounds, "customer_id", "left").join(rules, "source_id").filter(within).select(
        "customer_id", "product_id", "place"
    )


def recommend(bought: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """The ``k`` best products for each customer that they haven't bought.

    ``bought`` has distinct (``customer_id``, ``product_id``) rows, ``rules`` one row for
    each source and product. A product is judged by its best rule: highest confidence,
    then lift, then smallest source. Where the rules are provably few they go to every
    task, so that buyers of a best-seller stay spread out; otherwise adaptive execution
    splits its rows.
    """
    ranked = stored(ranked_rules(rules), "ranked-rules")
    if ranked.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        ranked = F.broadcast(ranked)
    candidates = rules_in_reach(bought, ranked, k)
    # What is owned comes before every rule, at place 0.
    owned = bought.select("customer_id", "product_id", F.lit(0).cast("bigint").alias("place"))
    open_ = candidates.unionByName(owned).groupBy(
        "customer_id", "product_id"
    ).agg(F.min("place").alias("place")).filter(F.col("place") > 0)
    best = top_per_group(open_.select("customer_id", "place"), ["customer_id"], [F.col("place")], k, "rank")
    return best.join(ranked, "place").select(
        "customer_id",
        F.col("rank").cast("int").alias("recommendation_rank"),
        "product_id",
        F.col("source_id").alias("because_of_product_id"),
        F.col("confidence_pct").cast("decimal(12,2)").alias("confidence_pct"),
        F.col("lift_score").cast("decimal(14,4)").alias("lift_score"),
    )


def customer_recommendations(t: Tables, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Per active customer, up to ``k`` products that are bought together with what
    they have. Purchases are fulfilled orders of any date."""
    lines = order_lines(t, ("customer_id",), ("product_id",), rule=status_in(F.col("order_status"), FULFILLED))
    bought = lines.select("customer_id", "product_id").distinct().join(active(t["customers"]).select("customer_id"), "customer_id")
    return recommend(stored(bought, "purchases"), recommendation_rules(t, as_of), k)
