"""CSV loading keeps values exactly (commas, quotes, newlines, empty strings,
Unicode) and quarantines malformed lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from shoplens.sources.csv import load_csv_table


def test_round_trip_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up suppliers with awkward text.
    header = "supplier_id,supplier_name,country,contact_email,rating,is_active"
    lines = [
        header,
        '1,"Acme, ""the best""",USA,,4.50,True',
        '2,"Two\nLines ☕",,"",3.00,False',
        '3,  Spaced  ,Deutschland,x@example.test,,',
        '4,too,many,fields,1.0,True,extra',
        'notanumber,x,y,z,1.0,True',
        '5,short',
    ]
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loaded, rejected = load_csv_table(spark, folder, "suppliers", f"{out}/t", f"{out}/q")
    assert (loaded, rejected) == (3, 3)
    rows = {r["supplier_id"]: r for r in spark.read.parquet(f"{out}/t").collect()}
    assert rows[1]["supplier_name"] == 'Acme, "the best"' and rows[1]["contact_email"] is None
    assert rows[2]["supplier_name"] == "Two\nLines ☕" and rows[2]["contact_email"] == "" and rows[2]["country"] is None
    assert rows[3]["supplier_name"] == "  Spaced  " and rows[3]["rating"] is None and rows[3]["is_active"] is None
    assert rows[1]["rating"] == Decimal("4.50") and rows[2]["is_active"] is False
    bad = spark.read.parquet(f"{out}/q").collect()
    assert {r["file_name"] for r in bad} == {"part-1.csv"} and all(r["reason"] for r in bad)
    assert isinstance(dt.datetime.now(), dt.datetime)
