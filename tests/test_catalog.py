"""Declared tables, conforming foreign column names and types, and appends."""

from __future__ import annotations

from decimal import Decimal

from shoplens.sources.catalog import append_rows, conform_table, create_shop_tables, snake_case


def test_snake_case():
    assert snake_case("OrderID") == "order_id"
    assert snake_case("CustomerName") == "customer_name"
    assert snake_case("unit_price") == "unit_price"
    assert snake_case("Unit Price") == "unit_price"


def test_conform_and_append(spark):
    # Made-up supplier rows in another system's naming, with 1/0 flags.
    raw = spark.createDataFrame(
        [(7, "Acme", "USA", "4.5", 1, "extra"), (8, "Beta", None, None, 0, "x"), (9, "Gamma", "UK", "n/a", 1, "")],
        "SupplierID int, SupplierName string, Country string, Rating string, IsActive int, Unused string",
    )
    got = conform_table(raw, "suppliers")
    assert got.columns == ["supplier_id", "supplier_name", "country", "contact_email", "rating", "is_active"]
    rows = {r["supplier_id"]: r for r in got.collect()}
    assert rows[7]["is_active"] is True and rows[8]["is_active"] is False
    assert rows[7]["rating"] == Decimal("4.50") and rows[8]["contact_email"] is None
    assert rows[9]["rating"] is None
    create_shop_tables(spark, "test_decl_")
    append_rows(raw, "suppliers", "test_decl_")
    append_rows(raw, "suppliers", "test_decl_")
    assert spark.table("shoplens.test_decl_suppliers").count() == 6
