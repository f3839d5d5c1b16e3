"""Where orders wait: stage durations from scanned milestones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.context import stored
from shoplens.functions.dates import add_months
from shoplens.functions.text import folded
from shoplens.model import DEFAULT_AS_OF
from shoplens.operators.ranking import nth_in_group
from shoplens.plans.common import orders
from shoplens.sources.tables import Tables

# Each stage ends with a milestone and begins with the one before, the first with the order itself.
STAGES = (("processing", "processing"), ("packing", "packed"), ("shipping", "shipped"), ("delivery", "delivered"))
CLOSED = ("delivered", "cancelled", "returned")
MICROS_PER_HOUR = 3_600_000_000


def elapsed_micros(start: Column, end: Column) -> Column:
    return ((end - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def stage_times(t: Tables, since) -> DataFrame:
    """A row for each recent order and stage that it has finished or waits in:
    ``micros`` is how long it took, NULL while it waits."""
    label = folded(F.col("milestone"))
    reached = t["order_milestones"].groupBy("order_id").agg(
        *[F.min(F.when(label == end, F.col("reached_at"))).alias(f"_{end}") for _, end in STAGES]
    )
    recent = orders(t, ("order_id", "order_date", "order_status", "shipping_country"), since)
    status = F.coalesce(folded(F.col("order_status")), F.lit(""))
    times = ["order_date", *[f"_{end}" for _, end in STAGES]]
    rows = []
    for i, (stage, _) in enumerate(STAGES):
        start, end, later = F.col(times[i]), F.col(times[i + 1]), [F.col(c) for c in times[i + 1:]]
        waiting = start.isNotNull() & F.coalesce(*later).isNull() & ~status.isin(*CLOSED)
        rows.append(F.struct(F.lit(stage).alias("stage"), F.when(end >= start, elapsed_micros(start, end)).alias("micros"),
                             waiting.alias("waiting")))
    return (
        recent.join(reached, "order_id", "left")
        .select("shipping_country", F.inline(F.array(*rows)))
        .filter(F.col("micros").isNotNull() | F.col("waiting"))
    )


def fulfillment_bottlenecks(t: Tables, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Per shipping country and stage: orders that finished it and how long that took,
    on average and for the slowest tenth, and orders that wait in it now."""
    times = stored(stage_times(t, add_months(as_of, -months)), "stage-times")
    groups = ["shipping_country", "stage"]
    totals = times.groupBy(*groups).agg(
        F.count("micros").alias("finished_orders"),
        F.count_if("waiting").alias("waiting_orders"),
        (F.sum("micros") / F.count("micros") / MICROS_PER_HOUR).alias("avg_hours"),
    )
    slow = nth_in_group(times.filter("micros IS NOT NULL"), groups, "micros", F.expr("(9 * _size + 9) div 10"))
    same = [totals[g].eqNullSafe(slow[g]) for g in groups]
    return totals.join(slow, same[0] & same[1], "left").select(
        totals["shipping_country"], totals["stage"], "finished_orders", "waiting_orders", "avg_hours",
        (F.col("micros") / MICROS_PER_HOUR).alias("p90_hours"),
    )
