"""Text checks for business keys and bounded warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters at either end, no-break space included.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def normalized_key(c: str | Column) -> Column:
    """Key text with surrounding Unicode white space removed, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def too_long(c: str | Column, width: int) -> Column:
    """True when non-null text has more than ``width`` code points."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.char_length(c) > width)
