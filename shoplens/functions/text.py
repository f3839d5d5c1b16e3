"""Text matching: order statuses, labels and words."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def folded(col: Column) -> Column:
    """Trimmed, lower-cased text, the form in which statuses and labels compare."""
    return F.lower(F.trim(col))


def status_in(col: Column, statuses: Iterable[str]) -> Column:
    """True when the trimmed, case-ignored status is one of ``statuses``; NULL for
    a NULL status (so filters drop it)."""
    return folded(col).isin([s.lower() for s in statuses])


def words(col: Column) -> Column:
    """The words of a text column, in order (empty for NULL)."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


@F.pandas_udf(T.StringType())
def casefold(values: pd.Series) -> pd.Series:
    """Full Unicode case folding (``ß`` -> ``ss``, final sigma -> sigma)."""
    return values.map(lambda v: v.casefold() if isinstance(v, str) else None)