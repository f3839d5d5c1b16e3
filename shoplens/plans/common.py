"""Inputs shared by the reports: current orders, their lines and dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.context import BROADCAST_ROW_LIMIT
from shoplens.functions.dates import month_start, parse_ts, ts_lit
from shoplens.functions.text import folded, status_in
from shoplens.model import LOST
from shoplens.operators.versions import current_orders, lines_of_orders
from shoplens.sources.tables import Tables

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "order_status")


def not_lost(col: Column) -> Column:
    """The default qualifying rule: any status but Cancelled or Returned; NULL fails."""
    return col.isNotNull() & ~folded(col).isin(list(LOST))


def status_filter(statuses: Iterable[str] | None) -> Column:
    """Rule for a status list; ``None`` means every status but the lost ones."""
    if statuses is None:
        return not_lost(F.col("order_status"))
    return F.coalesce(status_in(F.col("order_status"), statuses), F.lit(False))


def orders(t: Tables, columns: Sequence[str] = ORDER_COLUMNS, since=None) -> DataFrame:
    """Current orders (latest version per order_id) with the given columns,
    placed at or after ``since`` when given.

    When the bundle holds a stored ``current_orders`` table (one row per order,
    for example the output of the feed merge laid out by day), it is read
    directly; an ``order_day`` or ``order_month`` partition column then receives
    the date bound as well, so Spark lists and reads only the partitions in range. Otherwise the
    feed is reduced to its latest versions first and filtered after, since a
    bound on ``order_date`` cannot be pushed below the choice of version.
    """
    cols = list(dict.fromkeys(columns))
    if t.has("current_orders"):
        df = t["current_orders"]
        if since is not None and "order_day" in df.columns:
            df = df.filter(F.col("order_day") >= F.lit(parse_ts(since).date()))
        if since is not None and "order_month" in df.columns:
            df = df.filter(F.col("order_month") >= F.lit(month_start(since).date()))
        df = df.select(*dict.fromkeys([*cols, "order_date"]))
    else:
        df = current_orders(t["order_headers"], list(dict.fromkeys([*cols, "order_date"])))
    if since is not None:
        df = df.filter(F.col("order_date") >= ts_lit(since))
    return df.select(*cols)


def order_lines(t: Tables, order_columns: Sequence[str], item_columns: Sequence[str], since=None,
                rule: Column | None = None) -> DataFrame:
    """Distinct lines of current orders placed since ``since`` that satisfy
    ``rule`` (a condition on order columns), with the given order and line
    columns plus ``order_id`` and ``order_item_id``.

    When the bundle holds a shared ``current_lines`` table (lines already
    joined to their current order and partitioned by ``order_month``), it is
    filtered directly: partition pruning on the month and no join. Otherwise
    the qualifying orders are joined to the lines.
    """
    wanted = list(dict.fromkeys(["order_id", "order_item_id", *item_columns, *order_columns]))
    if t.has("current_lines"):
        df = t["current_lines"]
        if since is not None:
            df = df.filter(F.col("order_month") >= F.lit(month_start(since).date())).filter(
                F.col("order_date") >= ts_lit(since)
            )
        if rule is not None:
            df = df.filter(rule)
        return df.select(*wanted)
    needed = list(dict.fromkeys(["order_id", *order_columns, "order_status"]))
    qualifying = orders(t, needed, since)
    if rule is not None:
        qualifying = qualifying.filter(rule)
    return lines(t, qualifying.select(*dict.fromkeys(["order_id", *order_columns])), item_columns).select(*wanted)


def lines(t: Tables, orders_df: DataFrame, item_columns: Sequence[str]) -> DataFrame:
    """Distinct order lines of ``orders_df`` with the orders' columns attached."""
    return lines_of_orders(t["order_items"], orders_df, item_columns)


def dimension(t: Tables, name: str, columns: Sequence[str]) -> DataFrame:
    """Columns of a catalogue table, marked for broadcast when the table provably
    holds at most ``BROADCAST_ROW_LIMIT`` rows; otherwise joined by shuffle."""
    df = t[name].select(*columns)
    return F.broadcast(df) if t.is_small(name, BROADCAST_ROW_LIMIT) else df


def broadcast_if_within(t: Tables, df: DataFrame, bounding_table: str) -> DataFrame:
    """Broadcast ``df`` when it has at most one row per row of ``bounding_table``
    and that table provably holds at most ``BROADCAST_ROW_LIMIT`` rows."""
    return F.broadcast(df) if t.is_small(bounding_table, BROADCAST_ROW_LIMIT) else df


def products(t: Tables, columns: Sequence[str]) -> DataFrame:
    """Product columns for joining to facts (broadcast when provably small)."""
    return dimension(t, "products", columns)


def suppliers(t: Tables, columns: Sequence[str]) -> DataFrame:
    return dimension(t, "suppliers", columns)


def active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_active") == F.lit(True))
