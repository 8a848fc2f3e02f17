"""Fetching and one scheduled run with an offline transport."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quotelake.operators import targets
from quotelake.plans import ingest, run

# made-up answer every feed returns: one quote of a quote type no table holds yet
ANSWER = json.dumps([{"casa": "zz_test", "moneda": "USD", "nombre": "Test", "compra": 1.5, "venta": 2,
                      "fechaActualizacion": "2030-01-02T10:00:00-03:00"}])


def fake_transport(url: str) -> tuple:
    if "brl" in url:
        return 503, "<html>busy</html>", "HTTP 503: Service Unavailable"
    return 200, ANSWER, None


def test_fetch_feeds_lands_one_answer_per_feed(spark, sf001):
    fetched = ingest.fetch_feeds(spark, sf001, fake_transport)
    rows = fetched.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/rate_feeds.parquet").count()
    assert len({r.response_id for r in rows}) == len(rows)
    assert min(r.response_id for r in rows) > spark.read.parquet(f"{sf001}/api_responses.parquet").agg(
        F.max("response_id")).first()[0]
    assert sorted({r.status for r in rows}) == [200, 503]


def test_full_run_loads_fetched_quotes(spark, sf001):
    out = {r.table: r.rows for r in run.full_feed_run(spark, sf001, fake_transport,
                                                       run_ts=dt.datetime(2030, 1, 3)).collect()}
    feeds = spark.read.parquet(f"{sf001}/rate_feeds.parquet")
    assert out["responses"] == feeds.count()
    assert out["quarantine"] == feeds.where(F.col("feed").contains("brl")).count()
    current = spark.read.parquet(f"{sf001}/dim_rates_current.parquet").count()
    history = spark.read.parquet(f"{sf001}/dim_rates_history.parquet").count()
    assert out["dim_rates_current"] > current
    assert out["dim_rates_history"] > history


def test_loads_keep_ids_and_take_the_newest_quote(spark):
    day, early, late = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 1, 11)
    quotes = spark.createDataFrame(
        [(9, "f", "a", "USD", 1.0, 2.0, early, day, 23), (5, "f", "a", "USD", 1.0, 3.0, late, day, 8),
         (6, "f", "new", "USD", 1.0, 4.0, early, day, 9), (7, "f", None, "USD", 1.0, 4.0, early, day, 9),
         (8, "f", "x" * 51, "USD", 1.0, 4.0, early, day, 9)],
        "seq long, feed string, casa string, moneda string, compra double, venta double, fechaActualizacion timestamp, fecha date, hora int")
    current = spark.createDataFrame([(1, "a", "USD"), (2, "a", "USD"), (3, "b", "USD")], "id long, casa string, moneda string").selectExpr(
        "*", "1D compra", "1D venta", "date'2024-01-01' fecha", "1 hora", "timestamp_ntz'2024-01-01 00:00:00' fecha_actualizacion_dwh")
    history = current.selectExpr("id id_scd2", "id + 10 id", "casa", "moneda", "compra", "venta", "fecha fecha_inicio",
                                 "cast(null as date) fecha_fin", "true es_actual")
    for target in ("scd1", "scd2"):
        feeds = spark.createDataFrame([("f", target)], "feed string, target string")
        staged = targets.with_new_ids(targets.newest_quotes(quotes, feeds, late), current, history)
        if target == "scd1":
            rows = {r.id: (r.casa, r.venta) for r in targets.load_current(current, staged).collect()}
            assert {1: ("a", 3.0), 2: ("a", 3.0), 3: ("b", 1.0), 15: ("new", 4.0), 16: (None, 4.0)}
        else:
            rows = {(r.id, r.venta, r.es_actual) for r in targets.load_history(history, staged).collect()}
            assert rows == {(11, 1.0, False), (12, 1.0, False), (13, 1.0, True), (12, 3.0, True), (15, 4.0, True), (16, 4.0, True)}
    assert {r.seq: r.reason for r in targets.refused_quotes(quotes).collect()} == {8: "casa_too_long"}


def test_a_quote_type_known_to_one_dimension_keeps_its_id_in_the_other(spark):
    day, now = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 9)
    names = ["only_current", "only_history", "taken", "neither", None]
    quotes = spark.createDataFrame(
        [(i, feed, name, "USD", 1.0, 4.0, now, day, 9) for i, name in enumerate(names) for feed in ("one", "two")],
        "seq long, feed string, casa string, moneda string, compra double, venta double, fechaActualizacion timestamp, fecha date, hora int")
    current = spark.createDataFrame([(5, "only_current", "USD"), (8, "other", "USD"), (9, None, "USD")], "id long, casa string, moneda string").selectExpr(
        "*", "1D compra", "1D venta", "date'2024-01-01' fecha", "1 hora", "timestamp_ntz'2024-01-01 00:00:00' fecha_actualizacion_dwh")
    # "taken" has an id in the history that the latest-value dimension uses for another type
    history = spark.createDataFrame([(1, 7, "only_history", "USD"), (2, 8, "taken", "USD")], "id_scd2 long, id long, casa string, moneda string").selectExpr(
        "*", "1D compra", "1D venta", "date'2024-01-01' fecha_inicio", "cast(null as date) fecha_fin", "true es_actual")
    feeds = spark.createDataFrame([("one", "scd1"), ("two", "scd2")], "feed string, target string")
    staged = targets.with_new_ids(targets.newest_quotes(quotes, feeds, now), current, history)
    one = {r.casa: r.id for r in targets.load_current(current, staged).collect()}
    two = {r.casa: r.id for r in targets.load_history(history, staged).collect()}
    assert one["only_current"] == two["only_current"] == 5 and one["only_history"] == two["only_history"] == 7
    assert one[None] == two[None] == 9 and one["neither"] == two["neither"] > 9
    assert two["taken"] == 8 and one["taken"] > 9 and one["other"] == 8
    assert len(set(one.values())) == len(one) == 6


def test_command_line_lists_every_job():
    from quotelake.__main__ import jobs
    found = jobs()
    for name in ["land_bronze", "scd2_history", "load_scd2_runs", "stream_scd2_load", "full_feed_run", "request_urls"]:
        assert name in found
    assert "workspace" not in found


def test_ensure_tables_declares_and_loads(spark, odd):
    from quotelake.plans import publishing
    report = {r.table: r for r in publishing.ensure_tables(spark, odd).collect()}
    assert {t: r.declared_columns for t, r in report.items()} == {"stg_rates": 7, "dim_rates_scd1": 8,
                                                                  "dim_rates_scd2": 9}
    current = spark.read.parquet(f"{odd}/dim_rates_current.parquet").count()
    history = spark.read.parquet(f"{odd}/dim_rates_history.parquet").count()
    assert report["dim_rates_scd1"].loaded_rows + report["dim_rates_scd1"].refused_rows == current
    assert report["dim_rates_scd2"].loaded_rows + report["dim_rates_scd2"].refused_rows == history
