"""Response parsing, quarantine and landing modes against a plain-Python reading of the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from quotelake.plans import ingest
from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def _instant(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    base = text if re.search(r"(Z|[+-]\d{2}:\d{2})$", text) else text + "Z"
    base = base.replace("Z", "+00:00")
    m = re.match(r"^(.*?T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", base)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    try:
        value = dt.datetime.fromisoformat(f"{m.group(1)}.{frac}{m.group(3)}")
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def expected_parse(folder):
    """(landed rows, quarantine rows) by reading every response with the json module."""
    raw = pd.read_parquet(os.path.join(folder, "api_responses.parquet"))
    landed, bad = [], []
    for r in raw.itertuples(index=False):
        status = None if pd.isna(r.status) else int(r.status)
        if status is None:
            bad.append((r.response_id, None, r.feed, "no_response"))
            continue
        if not 200 <= status <= 299:
            bad.append((r.response_id, None, r.feed, "http_status"))
            continue
        try:
            doc = json.loads(r.body) if isinstance(r.body, str) else None
        except ValueError:
            doc = None
        if not isinstance(doc, (dict, list)):
            bad.append((r.response_id, None, r.feed, "bad_json"))
            continue
        for pos, e in enumerate(doc if isinstance(doc, list) else [doc]):
            if not isinstance(e, dict):
                bad.append((r.response_id, pos, r.feed, "bad_json"))
                continue
            ts = _instant(e.get("fechaActualizacion"))
            if ts is None:
                bad.append((r.response_id, pos, r.feed, "bad_time"))
                continue
            prices = [e.get(k) for k in ("compra", "venta")]
            if any(p is not None and not _is_number(p) for p in prices):
                bad.append((r.response_id, pos, r.feed, "bad_price"))
                continue
            text = e["fechaActualizacion"]
            strings = [e.get(k) if isinstance(e.get(k), str) else None for k in ("casa", "moneda", "nombre")]
            landed.append((r.response_id, pos, r.feed, *strings,
                           *[None if p is None else float(p) for p in prices], ts,
                           dt.datetime.strptime(text[:10], "%Y-%m-%d"), int(text[11:13])))
    return landed, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_land_and_quarantine_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    landed, bad = expected_parse(folder)
    assert_same_rows(rows_of_spark(ingest.land_bronze(spark, folder)), landed, "land_bronze")
    assert_same_rows(rows_of_spark(ingest.response_quarantine(spark, folder)), bad, "response_quarantine")


def test_flatten_and_time_parts_cover_landed_rows(spark, sf001):
    landed, bad = expected_parse(sf001)
    flat = ingest.json_flatten(spark, sf001)
    non_objects = sum(1 for b in bad if b[3] == "bad_json" and b[1] is not None)
    assert flat.count() == len(landed) + sum(1 for b in bad if b[1] is not None) - non_objects
    parts = ingest.update_time_parts(spark, sf001)
    times = {(r[0], r[1]): r[8] for r in landed}
    got = {(r[0], r[1]): r[2] for r in rows_of_spark(parts)}
    for k, v in times.items():
        assert got[k] == v


def test_duplicate_responses_match_sql(spark, sf001):
    assert_matches_sql(ingest.duplicate_responses(spark, sf001), sf001, ingest.DUPLICATE_RESPONSES_SQL)


def test_request_urls_encode_and_join(spark, sf001):
    urls = dict((r[0], r[1]) for r in rows_of_spark(ingest.request_urls(spark, sf001)))
    for url in urls.values():
        assert "//" not in url.split("://", 1)[1]
        assert " " not in url


def test_landing_modes(spark, sf001):
    landed, _ = expected_parse(sf001)
    feeds = pd.read_parquet(os.path.join(sf001, "rate_feeds.parquet"))
    raw = pd.read_parquet(os.path.join(sf001, "api_responses.parquet")).set_index("response_id")
    mode = dict(zip(feeds.feed, feeds["mode"]))
    order = {rid: (raw.loc[rid, "fetched_at"], rid) for rid in raw.index}
    # full: the last pull of each full-mode feed that landed anything
    last = {}
    for row in landed:
        if mode.get(row[2]) == "full":
            last[row[2]] = max(last.get(row[2], (pd.Timestamp.min.tz_localize("UTC"), -1)), order[row[0]])
    full = [r for r in landed if mode.get(r[2]) == "full" and order[r[0]] == last[r[2]]]
    assert_same_rows(rows_of_spark(ingest.extract_full(spark, sf001)), full, "extract_full")
    # incremental: strictly later than every earlier appended quote of the key
    inc, best = [], {}
    for r in sorted((r for r in landed if mode.get(r[2]) == "incremental"), key=lambda r: (order[r[0]], r[1])):
        key = (r[2], r[3], r[4])
        if key not in best or r[8] > best[key]:
            inc.append(r)
            best[key] = r[8]
    assert_same_rows(rows_of_spark(ingest.extract_incremental(spark, sf001)), inc, "extract_incremental")
    # overwrite by date: a quote survives when no later pull of its feed carries its date
    newest = {}
    for r in landed:
        k = (r[2], r[9])
        newest[k] = max(newest.get(k, (pd.Timestamp.min.tz_localize("UTC"), -1)), order[r[0]])
    kept = [r for r in landed if order[r[0]] == newest[(r[2], r[9])]]
    assert_same_rows(rows_of_spark(ingest.bronze_overwrite_by_date(spark, sf001)), kept, "overwrite_by_date")
    snap = ingest.extract_snapshot(spark, sf001)
    assert snap.count() == sum(1 for r in landed if mode.get(r[2]) == "snapshot")


def _good_docs(folder):
    raw = pd.read_parquet(os.path.join(folder, "api_responses.parquet"))
    for r in raw.itertuples(index=False):
        if pd.isna(r.status) or not 200 <= int(r.status) <= 299 or not isinstance(r.body, str):
            yield r, None
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            doc = None
        yield r, doc if isinstance(doc, (dict, list)) else None


def test_flatten_fields_match_plain_python(spark, odd):
    expected = []
    for r, doc in _good_docs(odd):
        if doc is None:
            continue
        for pos, e in enumerate(doc if isinstance(doc, list) else [doc]):
            if not isinstance(e, dict):
                continue
            text = [e.get(k) if isinstance(e.get(k), str) else None for k in ("casa", "moneda", "nombre")]
            nums = [float(e[k]) if _is_number(e.get(k)) else None for k in ("compra", "venta")]
            ts = e.get("fechaActualizacion") if isinstance(e.get("fechaActualizacion"), str) else None
            meta = e.get("meta") if isinstance(e.get("meta"), dict) else {}
            src = meta.get("src") if isinstance(meta.get("src"), str) else None
            rev = meta.get("rev") if isinstance(meta.get("rev"), int) and not isinstance(meta.get("rev"), bool) else None
            expected.append((r.response_id, pos, r.feed, *text, *nums, ts, src, rev))
    assert_same_rows(rows_of_spark(ingest.json_flatten(spark, odd)), expected, "json_flatten")


def _walk(obj, prefix, out):
    for k, v in obj.items():
        path = prefix + k
        kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if _is_number(v)
                else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
        out[(path, kind)] = out.get((path, kind), 0) + 1
        if isinstance(v, dict):
            _walk(v, path + ".", out)


def test_payload_inventory_matches_plain_python(spark, odd):
    counts = {}
    for _, doc in _good_docs(odd):
        if doc is None:
            continue
        for e in (doc if isinstance(doc, list) else [doc]):
            if isinstance(e, dict):
                _walk(e, "", counts)
    expected = [(p, t, n) for (p, t), n in counts.items()]
    assert_same_rows(rows_of_spark(ingest.payload_schema_inference(spark, odd)), expected, "inventory")


def test_feed_health_matches_plain_python(spark, odd):
    landed, bad = expected_parse(odd)
    raw = pd.read_parquet(os.path.join(odd, "api_responses.parquet"))
    day = {r.response_id: r.fetched_at.tz_convert("UTC").date() for r in raw.itertuples(index=False)}
    stats = {}
    for r in raw.itertuples(index=False):
        key = (r.feed, day[r.response_id])
        s = stats.setdefault(key, [0, 0, 0, 0])
        s[0] += 1
    for b in bad:
        if b[1] is None:
            stats[(b[2], day[b[0]])][1] += 1
        else:
            stats[(b[2], day[b[0]])][3] += 1
    for row in landed:
        stats[(row[2], day[row[0]])][2] += 1
    expected = [(f, dt.datetime(d.year, d.month, d.day), *v) for (f, d), v in stats.items()]
    assert_same_rows(rows_of_spark(ingest.feed_health(spark, odd)), expected, "feed_health")


def test_request_url_form_encoding(spark):
    from urllib.parse import quote_plus
    from quotelake.functions.urls import request_url
    # made-up feeds exercising slashes, blanks and reserved characters
    rows = [("a", "https://h.test/", " //v1/x ", [("q", "a&b c"), ("star", "*~é"), ("n", None)]),
            ("b", "https://h.test", "v1", None), ("c", "https://h.test//", "/v1", [])]
    df = spark.createDataFrame(rows, "feed string, base_url string, endpoint string, "
                                     "params array<struct<name:string,value:string>>")
    got = dict((r.feed, r.url) for r in df.select("feed", request_url().alias("url")).collect())

    def enc(v):
        return quote_plus(v or "", safe="-._~")
    assert got["a"] == "https://h.test/v1/x?" + "&".join(f"{enc(k)}={enc(v)}" for k, v in rows[0][3])
    assert got["b"] == "https://h.test/v1"
    assert got["c"] == "https://h.test/v1"


def test_incremental_restart_from_landed_equals_one_pass(spark, odd):
    from pyspark.sql import functions as F
    from quotelake.operators.extract import incremental_append
    from quotelake.sources import responses
    quotes = responses.valid_quotes(spark.read.parquet(os.path.join(odd, "api_responses.parquet")))
    cut = quotes.approxQuantile("response_id", [0.5], 0.0)[0]
    first = incremental_append(quotes.where(F.col("response_id") <= cut))
    rest = incremental_append(quotes.where(F.col("response_id") > cut), landed=first)
    once = incremental_append(quotes)
    assert_same_rows(rows_of_spark(first.unionByName(rest)), rows_of_spark(once), "restart")


def test_snapshot_labels_are_utc_fetch_date_and_hour(spark, odd):
    landed, _ = expected_parse(odd)
    feeds = pd.read_parquet(os.path.join(odd, "rate_feeds.parquet"))
    snapshot = set(feeds.loc[feeds["mode"] == "snapshot", "feed"])
    raw = pd.read_parquet(os.path.join(odd, "api_responses.parquet")).set_index("response_id")
    expected = []
    for row in landed:
        if row[2] in snapshot:
            fetched = raw.loc[row[0], "fetched_at"].tz_convert("UTC")
            expected.append((*row, dt.datetime(fetched.year, fetched.month, fetched.day), fetched.hour))
    assert_same_rows(rows_of_spark(ingest.extract_snapshot(spark, odd)), expected, "extract_snapshot")


def test_landing_continues_in_a_lasting_target(spark, odd, scratch):
    for job in (ingest.extract_incremental, ingest.extract_snapshot, ingest.extract_full):
        target = os.path.join(scratch, job.__name__)
        first = rows_of_spark(job(spark, odd, target))
        assert_same_rows(rows_of_spark(job(spark, odd, target)), first, job.__name__)
