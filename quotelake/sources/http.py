"""Fetching feeds: one GET per feed, answers landed as response rows.

The fetch runs on the executors through ``mapInPandas`` with a pluggable
transport (a callable ``url -> (status, body, error)``), so tests and
backfills can run offline.  Transport failures become rows with a NULL
status and the error text; nothing is raised, so one feed's failure never
stops the others.  Because fetching is a side effect, land the result once
(write it) before using it twice.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.urls import request_url

Transport = Callable[[str], tuple]

FETCH_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def http_get(timeout: float = 10.0) -> Transport:
    """A transport doing a plain HTTP GET with a timeout and no retries."""
    def get(url: str) -> tuple:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as failure:
            body = failure.read().decode("utf-8", "replace") if failure.fp else None
            return failure.code, body, f"HTTP {failure.code}: {failure.reason}"
        except Exception as failure:  # every transport failure becomes a row
            return None, None, f"{type(failure).__name__}: {failure}"
    return get


def fetch(feeds: DataFrame, transport: Transport | None = None, max_parallel: int = 4) -> DataFrame:
    """One response row per feed: the GET of its request URL.

    ``max_parallel`` caps the number of concurrent fetch tasks, which caps
    the request rate against the source.
    """
    transport = transport or http_get()
    requests = feeds.select("feed", request_url().alias("url")).repartition(max_parallel)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feed, url in zip(batch["feed"], batch["url"]):
                status, body, error = transport(url)
                rows.append((feed, url, pd.Timestamp(dt.datetime.now(dt.timezone.utc)), status, body, error))
            out = pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields])
            out["status"] = out["status"].astype("Int32")
            yield out

    fetched = requests.mapInPandas(run, FETCH_SCHEMA)
    return fetched.withColumn("status", F.col("status").cast("int"))
