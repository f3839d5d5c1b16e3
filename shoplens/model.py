"""Canonical shop schemas, status sets and defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# The moment reports are evaluated at unless a caller passes another one.
DEFAULT_AS_OF = "2026-02-17 00:00:00"

# Order statuses, compared after trimming and lower-casing.
ORDER_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled", "Returned")
FULFILLED = ("shipped", "delivered")
DEMAND = ("shipped", "delivered", "processing")
LOST = ("cancelled", "returned")

CUSTOMER_SEGMENTS = ("Bronze", "Silver", "Gold", "Platinum")
TRANSACTION_TYPES = ("Purchase", "Sale", "Return", "Adjustment")

SHOP_SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id bigint, email string, first_name string, last_name string, country string, "
        "registration_date timestamp_ntz, customer_segment string, is_active boolean"
    ),
    "suppliers": (
        "supplier_id bigint, supplier_name string, country string, contact_email string, "
        "rating decimal(3,2), is_active boolean"
    ),
    "products": (
        "product_id bigint, product_name string, category string, sub_category string, "
        "supplier_id bigint, base_price decimal(10,2), current_price decimal(10,2), "
        "cost_price decimal(10,2), is_active boolean, created_date timestamp_ntz, "
        "description string, tags array<string>, metadata string"
    ),
    "order_headers": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(12,2), "
        "shipping_cost decimal(8,2), tax_amount decimal(10,2), order_status string, "
        "payment_method string, shipping_country string, loaded_at timestamp_ntz"
    ),
    "order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
        "unit_price decimal(10,2), discount decimal(5,2), line_total decimal(12,2)"
    ),
    "inventory": (
        "inventory_id bigint, product_id bigint, warehouse_location string, quantity_on_hand bigint, "
        "reorder_level bigint, reorder_quantity bigint, last_restocked timestamp_ntz"
    ),
    "inventory_transactions": (
        "transaction_id bigint, product_id bigint, transaction_type string, quantity bigint, "
        "transaction_date timestamp_ntz, order_id bigint, notes string"
    ),
    "product_reviews": (
        "review_id bigint, product_id bigint, customer_id bigint, rating bigint, review_text string, "
        "review_date timestamp_ntz, is_verified_purchase boolean"
    ),
    "price_history": (
        "price_history_id bigint, product_id bigint, price decimal(10,2), effective_date timestamp_ntz, "
        "end_date timestamp_ntz, change_reason string"
    ),
    "query_jobs": (
        "job_id string, user_email string, creation_time timestamp_ntz, job_type string, "
        "total_bytes_processed bigint, total_slot_ms bigint, query_text string"
    ),
}

# The nine tables of the shop schema proper (the usage log is separate).
SHOP_TABLES = (
    "customers",
    "suppliers",
    "products",
    "order_headers",
    "order_items",
    "inventory",
    "inventory_transactions",
    "product_reviews",
    "price_history",
)

# Columns declared NOT NULL by the shop schema, besides each table's first column.
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("email", "first_name", "last_name"),
    "suppliers": ("supplier_name",),
    "products": ("product_name", "category", "supplier_id", "base_price", "current_price", "cost_price"),
    "order_headers": ("customer_id", "order_date", "total_amount"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
    "inventory": ("product_id", "warehouse_location", "quantity_on_hand", "reorder_level", "reorder_quantity"),
    "inventory_transactions": ("product_id", "quantity"),
    "product_reviews": ("product_id", "customer_id"),
    "price_history": ("product_id", "price", "effective_date"),
}

# Declared maximum text lengths, in characters.
MAX_LENGTHS: dict[str, int] = {
    "customer_segment": 20,
    "order_status": 20,
    "transaction_type": 20,
    "country": 50,
    "shipping_country": 50,
    "payment_method": 50,
    "first_name": 100,
    "last_name": 100,
    "category": 100,
    "sub_category": 100,
    "warehouse_location": 100,
    "product_name": 200,
    "supplier_name": 200,
    "change_reason": 200,
    "email": 255,
    "contact_email": 255,
    "notes": 500,
    "review_text": 2000,
}

# Columns restricted to a list of labels.
ALLOWED_VALUES: dict[str, tuple[str, ...]] = {
    "customer_segment": CUSTOMER_SEGMENTS,
    "order_status": ORDER_STATUSES,
    "transaction_type": TRANSACTION_TYPES,
}

# Foreign keys: (child table, child column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("products", "supplier_id", "suppliers"),
    ("order_headers", "customer_id", "customers"),
    ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("inventory", "product_id", "products"),
    ("inventory_transactions", "product_id", "products"),
    ("inventory_transactions", "order_id", "order_headers"),
    ("product_reviews", "product_id", "products"),
    ("product_reviews", "customer_id", "customers"),
    ("price_history", "product_id", "products"),
)


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a shop table."""
    return T._parse_datatype_string(SHOP_SCHEMAS[table])


def column_names(table: str) -> list[str]:
    """Column names of a shop table, read from its DDL without a Spark session."""
    names, depth, start = [], 0, 0
    ddl = SHOP_SCHEMAS[table]
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names


def primary_key(table: str) -> str:
    """The first column of a table, its primary key."""
    return SHOP_SCHEMAS[table].split(" ", 1)[0]
