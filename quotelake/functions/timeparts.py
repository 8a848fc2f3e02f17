"""Update-time parsing without any time-zone shift of the written clock.

A quote's ``fechaActualizacion`` is ISO 8601 text.  Its instant is what the
text denotes (text without a zone counts as UTC); its date and hour are the
digits as written, so ``2024-03-01T23:30:00-03:00`` is the instant
2024-03-02 02:30 UTC but the date 2024-03-01 and hour 23.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, optional fraction, optional zone Z or +-HH:MM.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c: str | Column) -> Column:
    """Instant of ISO 8601 text, or NULL when the text is not a valid time."""
    c = _col(c)
    zoned = F.when(c.rlike(_ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def is_iso_time(c: str | Column) -> Column:
    """True when the text has the ISO 8601 shape and denotes a real time."""
    return F.coalesce(iso_instant(c).isNotNull(), F.lit(False))


def written_date(c: str | Column) -> Column:
    """Calendar date as written in the text, ignoring its zone."""
    return F.substring(_col(c), 1, 10).try_cast("date")


def written_hour(c: str | Column) -> Column:
    """Hour 0-23 as written in the text, ignoring its zone."""
    return F.substring(_col(c), 12, 2).try_cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """UTC hour 0-23 of an instant, independent of the session zone."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))
    return F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("int")
