"""Column expressions shared by the operators (all JVM-side built-ins)."""

from quotelake.functions.prices import fill_price, is_missing_price
from quotelake.functions.text import normalized_key, too_long
from quotelake.functions.timeparts import (
    ISO_TIME_PATTERN, is_iso_time, iso_instant, utc_date, utc_hour, written_date, written_hour,
)
from quotelake.functions.urls import form_encode, request_url

__all__ = [
    "ISO_TIME_PATTERN", "fill_price", "form_encode", "is_iso_time", "is_missing_price",
    "iso_instant", "normalized_key", "request_url", "too_long", "utc_date", "utc_hour",
    "written_date", "written_hour",
]
