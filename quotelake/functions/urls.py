"""Request URLs built as columns of the feeds table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(c: str | Column) -> Column:
    """Form-encode text: letters, digits and ``-._~`` stay, space is ``+``,
    every other UTF-8 byte becomes ``%XX`` in upper-case hex.

    ``url_encode`` follows the HTML form rules, which keep ``*`` and escape
    ``~``; the two replacements move it to the rule above.
    """
    c = F.col(c) if isinstance(c, str) else c
    encoded = F.url_encode(c)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def request_url(base_url: str | Column = "base_url", endpoint: str | Column = "endpoint",
                params: str | Column = "params") -> Column:
    """``base/endpoint?name=value&...`` with exactly one slash between host and path.

    ``params`` is an array of ``struct<name, value>`` in request order; a
    NULL value encodes as an empty string.
    """
    base_url = F.col(base_url) if isinstance(base_url, str) else base_url
    endpoint = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    params = F.col(params) if isinstance(params, str) else params
    host = F.regexp_replace(base_url, r"/+$", "")
    path = F.regexp_replace(F.regexp_replace(endpoint, r"^\s+|\s+$", ""), r"^/+", "")
    pairs = F.transform(params, lambda p: F.concat(
        form_encode(p["name"]), F.lit("="), form_encode(F.coalesce(p["value"], F.lit("")))))
    query = F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(pairs, "&"))).otherwise(F.lit(""))
    return F.concat(host, F.lit("/"), path, F.coalesce(query, F.lit("")))
