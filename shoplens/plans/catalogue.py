"""Catalogue lookups (word search, inverted index, tags, JSON attributes,
names) and nested orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.nesting import nest_lines, unnest_lines
from shoplens.operators.search import (
    filter_json,
    filter_tags,
    inverted_index,
    keyword_search,
    name_equals_folded,
    prefix_filter,
)
from shoplens.operators.versions import current_orders, lines_of_orders
from shoplens.plans.common import dimension
from shoplens.sources.tables import Tables

TEXT_COLUMNS = ("product_name", "description")


def product_keyword_search(t: Tables, terms: Sequence[str] = ("laptop", "notebook"), mode: str = "any") -> DataFrame:
    return keyword_search(t["products"], TEXT_COLUMNS, terms, mode).select("product_id", "product_name")


def product_inverted_index(t: Tables) -> DataFrame:
    index = inverted_index(t["products"], "product_id", TEXT_COLUMNS)
    return index.select("term", "product_id", F.col("occurrences").cast("bigint"))


def products_by_tags(t: Tables, tags: Sequence[str] = ("eco", "gift"), mode: str = "any") -> DataFrame:
    return filter_tags(t["products"], "tags", tags, mode).select("product_id", "tags")


def products_by_json_attribute(t: Tables, path: str = "$.color", value: str = "black") -> DataFrame:
    return filter_json(t["products"], "metadata", path, value).select("product_id", "attribute_value")


def product_name_lookup(t: Tables, name: str) -> DataFrame:
    return name_equals_folded(t["products"], "product_name", name).select("product_id", "product_name", "category")


def product_name_prefix_search(t: Tables, prefix: str, negate: bool = False) -> DataFrame:
    return prefix_filter(t["products"], "product_name", prefix, negate).select("product_id", "product_name")


def nest_order_items(t: Tables) -> DataFrame:
    """One row per current order with its distinct lines as an array of
    (product_id, product_name, quantity, unit_price)."""
    current = current_orders(t["order_headers"], ("order_id", "customer_id", "order_date"))
    known = lines_of_orders(t["order_items"], current.select("order_id", "customer_id", "order_date"),
                            ("product_id", "quantity", "unit_price"))
    named = known.join(dimension(t, "products", ("product_id", "product_name")), "product_id", "left")
    return nest_lines(named)


def unnest_large_quantity_lines(nested: DataFrame, min_quantity: int = 5) -> DataFrame:
    return unnest_lines(nested, min_quantity)
