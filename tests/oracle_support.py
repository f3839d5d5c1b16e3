"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "customers", "suppliers", "products", "order_headers", "order_items", "inventory",
    "inventory_transactions", "product_reviews", "price_history", "query_jobs",
    "order_milestones", "review_imports",
)

SQL_DIR = Path(__file__).resolve().parent.parent / "shoplens" / "plans"


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    left, right = normalized(spark_rows), normalized(duck_rows)
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"spark-only {only_left}\nsql-only {only_right}"


def assert_same(df, sql: str, folder: str) -> int:
    names, duck_rows = run_duckdb(sql, folder)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    spark_rows = [tuple(r) for r in df.collect()]
    assert normalized(spark_rows) == normalized(duck_rows), diff(spark_rows, duck_rows)
    return len(spark_rows)
