"""Daily runs against a plain-Python run of every single day, and stops between them."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.plans import schedule
from quotelake.sources import responses
from tests.compare import assert_same_rows, rows_of_spark

ORDER = ("fechaActualizacion", "fetched_at", "response_id", "pos")


def _day_by_day(spark, folder):
    """One run after the other over plain lists, as a scheduler would start them."""
    feeds = {r.feed: r for r in spark.read.parquet(f"{folder}/rate_feeds.parquet").collect()}
    fetched = spark.read.parquet(f"{folder}/api_responses.parquet")
    quotes = [r for r in responses.valid_quotes(fetched).collect() if r.feed in feeds]
    quotes.sort(key=lambda q: (q.fetched_at, q.response_id, q.pos))
    lake, latest, versions = {name: [] for name in feeds}, {}, {}
    days = sorted({r.fetched_at.date() for r in fetched.select("fetched_at").collect()})
    for day in days:
        for quote in (q for q in quotes if q.fetched_at.date() == day):
            held, mode = lake[quote.feed], feeds[quote.feed].mode
            if mode == "full" and held and held[0].response_id != quote.response_id:
                held.clear()
            if mode == "incremental" and any((q.casa, q.moneda) == (quote.casa, quote.moneda) and q.fechaActualizacion >= quote.fechaActualizacion for q in held):
                continue
            held.append(quote)
        for feed, held in lake.items():
            newest = {}
            for q in held:
                key = (feed, q.casa, q.moneda)
                if key not in newest or tuple(q[c] for c in ORDER) > tuple(newest[key][c] for c in ORDER):
                    newest[key] = q
            for key, q in newest.items():
                if any(text is not None and len(text) > 50 for text in key[1:]):
                    continue
                compra, venta = q.compra or 0.0, q.venta or 0.0
                if feeds[feed].target == "scd1":
                    latest[key] = [(*key, compra, venta, q.fecha, None, True)]
                    continue
                known = versions.setdefault(key, [])
                if not known:
                    known.append((*key, compra, venta, q.fecha, None, True))
                elif known[-1][4] != venta:
                    known[-1] = (*known[-1][:6], day, False)
                    known.append((*key, compra, venta, day, None, True))
    rows = [row for table in (latest, versions) for found in table.values() for row in found]
    return [tuple(dt.datetime.combine(v, dt.time()) if isinstance(v, dt.date) else v for v in row) for row in rows], days


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_many_days_equal_one_run_a_day(spark, request, scratch, table):
    folder = request.getfixturevalue(table)
    expected, days = _day_by_day(spark, folder)
    assert len(days) > 10
    at_once = schedule.scheduled_feed_runs(spark, folder, f"{scratch}/once")
    assert_same_rows(rows_of_spark(at_once), expected, "all days at once")

    # Stopped after some days, then a batch that fails before its ledger line, then the rest.
    root = f"{scratch}/stopped"
    assert schedule.apply_days(spark, folder, root, through=days[len(days) // 3])
    assert not schedule.apply_days(spark, folder, root, through=days[len(days) // 3])
    before = rows_of_spark(schedule.read_dimensions(spark, root))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(schedule.daily, "load_versions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            schedule.apply_days(spark, folder, root)
    assert_same_rows(rows_of_spark(schedule.read_dimensions(spark, root)), before, "after a failed batch")
    assert_same_rows(rows_of_spark(schedule.scheduled_feed_runs(spark, folder, root)), expected, "continued")

    for name in ("lake", "quarantine", "refused"):
        columns = ["feed", "response_id", "pos"]
        rows = [rows_of_spark(schedule.read_lake(spark, f"{scratch}/{run}", name), columns) for run in ("once", "stopped")]
        assert_same_rows(*rows, name)


def test_without_responses(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/api_responses.parquet").limit(0).write.parquet(f"{scratch}/api_responses.parquet")
    assert schedule.scheduled_feed_runs(spark, scratch, f"{scratch}/out").count() == 0
