from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: NULL, empty, blank, tied and repeated rows, and columns with clashing names."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (2, text + " end"), (3, None), (4, ""), (5, " \n "), (6, "One."), (6, "One."), (None, "no id"), (7, text)]
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, ranges int, name string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
