"""Every query that has reference SQL beside its code returns exactly the SQL's
rows (as a multiset, with the same column names) on the sf0.01 tables and on
the odd tables (NULLs, repeated rows and repeated keys), and is not empty."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import oracle_support as oracle
from shoplens.plans import jobs

SQL_NAMES = sorted(p.stem for p in (Path(jobs.__file__).parent).glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    df = getattr(jobs, f"{name}_job")(spark, data)
    rows = oracle.assert_same(df, oracle.reference_sql(name), data)
    assert rows > 0
