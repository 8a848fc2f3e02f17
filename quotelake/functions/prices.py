"""Price cleaning: a missing price is NULL or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_price(c: str | Column) -> Column:
    """True when the price is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def fill_price(c: str | Column, value: float = 0.0) -> Column:
    """Replace a NULL or NaN price with ``value`` (``coalesce`` alone misses NaN)."""
    c = _col(c)
    return F.when(is_missing_price(c), F.lit(value).cast("double")).otherwise(c)
