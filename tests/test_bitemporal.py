"""Prices with two clocks: against reference SQL, and against replaying landings one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quotelake.operators import bitemporal
from quotelake.operators.bitemporal import bitemporal_rates
from quotelake.plans import bronze as jobs
from tests.compare import assert_matches_sql

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "casa string, moneda string, seq bigint, venta double, fechaActualizacion timestamp, landed_at timestamp"


@pytest.mark.parametrize("target_rows", [2_000_000, 25])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, target_rows):
    """Also with keys cut into small splits, as large keys are."""
    folder = request.getfixturevalue(which)
    found = bitemporal_rates(spark.read.parquet(f"{folder}/bronze_quotes.parquet"), target_rows)
    assert_matches_sql(found, folder, jobs.BITEMPORAL_RATES_SQL, "bitemporal_rates")


def _hour(n):
    return START + dt.timedelta(hours=n)


@pytest.mark.parametrize("order", ["forwards", "backwards", "shuffled", "at_once"])
def test_one_row_for_any_two_times(spark, order):
    """Made-up quotes: at any pair of times the row found is the one that the quotes known by then give."""
    draw = random.Random(7)
    times = [draw.randrange(20) for _ in range(24)]
    landed = {"forwards": sorted(range(24), key=lambda i: times[i]), "backwards": sorted(range(24), key=lambda i: -times[i]),
              "shuffled": draw.sample(range(24), 24), "at_once": [0] * 24}[order]
    place = {i: n for n, i in enumerate(landed)} if order != "at_once" else dict.fromkeys(range(24), 3)
    quotes = [(None if i % 2 else "a", "USD", i, float(i), _hour(times[i]), _hour(place[i])) for i in range(24)]
    frame = spark.createDataFrame(quotes + quotes[:5] + [("a", "USD", 99, None, _hour(1), _hour(1))], SCHEMA)
    rows = bitemporal_rates(frame, target_rows=6).selectExpr(
        "casa", "seq", *[f"unix_seconds({c}) div 3600 as {c}" for c in ("valid_from", "valid_to", "known_from", "known_to")]).collect()
    base = int(START.timestamp()) // 3600

    def covers(start, end, at):
        return start <= base + at and (end is None or base + at < end)

    for casa in ("a", None):
        for t in range(-1, 22):
            for k in range(-1, 26):
                known = [(times[i], i) for i in range(24) if quotes[i][0] == casa and place[i] <= k and times[i] <= t]
                found = [r.seq for r in rows if r.casa == casa and covers(r.valid_from, r.valid_to, t) and covers(r.known_from, r.known_to, k)]
                assert found == ([max(known)[1]] if known else []), (casa, t, k)


def test_empty_table(spark):
    assert bitemporal_rates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_pass_sorts_its_rows_for_a_join(spark, monkeypatch):
    """Joins are planned as for large tables; the made-up quotes land out of order, so there are several passes."""
    plans, write = [], bitemporal.materialize
    monkeypatch.setattr(bitemporal, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quotes = [("a", "USD", i, float(i), _hour(at), _hour(i)) for i, at in enumerate([5, 1, 3])]
        assert bitemporal_rates(spark.createDataFrame(quotes, SCHEMA)).count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) > 1 and not any("SortMergeJoin" in plan for plan in plans)
