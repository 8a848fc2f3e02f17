"""Hand-derived scenarios on small made-up inputs: parsing edge cases, per-date overwrite across runs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from quotelake.functions.prices import fill_price
from quotelake.functions.timeparts import iso_instant, utc_date, utc_hour, written_date, written_hour
from quotelake.operators import bronze as bronze_ops
from quotelake.operators.extract import overwrite_by_date
from quotelake.sources import lake, responses
from quotelake.tables import RESPONSE_SCHEMA

BASE = {"casa": "a", "moneda": "USD", "compra": 980, "venta": 1000.5, "fechaActualizacion": "2024-03-01T23:30:00.000Z"}
FETCHED = dt.datetime(2024, 3, 2, 3, 0, tzinfo=dt.timezone.utc)


def _responses(spark, bodies):
    """Made-up responses: (status, body) pairs, one response each."""
    rows = [(i + 1, "f", "https://h.test/x", FETCHED + dt.timedelta(minutes=i), status, body,
             None if status else "timeout") for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_ingestion_cases(spark):
    quote = dict(BASE)
    with_meta = dict(BASE, meta={"src": "x"})
    null_buy = [dict(BASE, casa="b"), dict(BASE, casa="c", compra=None)]
    local = dict(BASE, fechaActualizacion="2024-03-01T23:30:00-03:00")
    raw = _responses(spark, [
        (200, json.dumps(quote)),                                   # 1: one object
        (200, json.dumps([quote, dict(BASE, casa="b"), dict(BASE, casa="c")])),  # 2: array of three
        (200, json.dumps(with_meta)),                               # 3: nested object
        (200, json.dumps(null_buy)),                                # 4: null buy price
        (200, json.dumps(local)),                                   # 5: local offset
        (200, json.dumps(dict(BASE, fechaActualizacion="not-a-date"))),  # 6: bad time
        (200, json.dumps(dict(BASE, venta="abc"))),                 # 7: bad price
        (200, "[]"),                                                # 8: empty array
        (200, '{"casa": "a", "venta": 1'),                          # 9: truncated JSON
        (500, "<html>error</html>"),                                # 10: server error
        (None, None),                                               # 11: no response
        (200, json.dumps([quote, 3])),                              # 12: non-object element
    ])
    landed = {(r.response_id, r.pos): r for r in responses.land_rows(raw).collect()}
    assert sorted(landed) == [(1, 0), (2, 0), (2, 1), (2, 2), (3, 0), (4, 0), (4, 1), (5, 0), (12, 0)]
    assert (landed[1, 0].fecha, landed[1, 0].hora) == (dt.date(2024, 3, 1), 23)
    assert landed[4, 1].compra is None and landed[1, 0].compra == 980.0
    assert (landed[5, 0].fecha, landed[5, 0].hora) == (dt.date(2024, 3, 1), 23)
    five = responses.valid_quotes(raw).where("response_id = 5").select(F.unix_micros("fechaActualizacion")).first()[0]
    assert five == int(dt.datetime(2024, 3, 2, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    flat = {(r.response_id, r.pos): r for r in responses.flatten(raw).collect()}
    assert flat[3, 0].meta_src == "x"
    reasons = {(r.response_id, r.pos): r.reason for r in responses.quarantine(raw).collect()}
    assert reasons == {(6, 0): "bad_time", (7, 0): "bad_price", (9, None): "bad_json", (10, None): "http_status",
                       (11, None): "no_response", (12, 1): "bad_json"}


def test_per_date_overwrite_across_runs(spark, scratch):
    # three made-up runs: a@1 b@1 c@1, then a@1 b@1 c@2, then a@1 b@1 c@3
    runs = [[("a", 1), ("b", 1), ("c", 1)], [("a", 1), ("b", 1), ("c", 2)], [("a", 1), ("b", 1), ("c", 3)]]
    path = os.path.join(scratch, "bronze")
    all_rows = []
    for n, run in enumerate(runs):
        body = json.dumps([dict(BASE, casa=c, fechaActualizacion=f"2024-03-{d:02d}T12:00:00Z") for c, d in run])
        raw = _responses(spark, [(200, body)]).withColumn("response_id", F.lit(n + 1).cast("long")).withColumn(
            "fetched_at", F.lit(FETCHED + dt.timedelta(hours=n)))
        lake.write_bronze(responses.valid_quotes(raw), path)
        all_rows.append(raw)
    left = sorted((r.casa, r.fecha.day) for r in lake.read_landed(spark, path).collect())
    assert left == [("a", 1), ("b", 1), ("c", 2), ("c", 3)]
    discovered = lake.read_bronze(spark, path)
    assert dict(discovered.dtypes)["fecha"] == "date"
    assert sorted((r.casa, r.fecha.day) for r in discovered.collect()) == left
    batch = all_rows[0].unionByName(all_rows[1]).unionByName(all_rows[2])
    one_pass = sorted((r.casa, r.fecha.day) for r in overwrite_by_date(responses.valid_quotes(batch)).collect())
    assert one_pass == left


def test_time_parts_and_fill(spark):
    # made-up update times: zones, fractions beyond microseconds, impossible dates
    texts = ["2024-03-01T23:30:00Z", "2024-03-01T23:30:00-03:00", "2024-03-01T23:30:00", "2024-03-01T23:30:00.1234567+05:30",
             "2024-02-30T10:00:00Z", "2024-03-01 23:30:00", "not-a-date", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", F.unix_micros(iso_instant("t")).alias("us"), written_date("t").alias("d"),
                     written_hour("t").alias("h")).collect()
    got = {r.t: r for r in rows}
    utc = dt.timezone.utc
    assert got["2024-03-01T23:30:00Z"].us == int(dt.datetime(2024, 3, 1, 23, 30, tzinfo=utc).timestamp() * 1e6)
    assert got["2024-03-01T23:30:00"].us == got["2024-03-01T23:30:00Z"].us
    assert got["2024-03-01T23:30:00-03:00"].us == int(dt.datetime(2024, 3, 2, 2, 30, tzinfo=utc).timestamp() * 1e6)
    assert got["2024-03-01T23:30:00.1234567+05:30"].us % 1_000_000 == 123456
    assert got["2024-03-01T23:30:00-03:00"].h == 23
    for bad in ["2024-02-30T10:00:00Z", "2024-03-01 23:30:00", "not-a-date", None]:
        assert got[bad].us is None
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, tzinfo=utc),)], "ts timestamp")
    assert ts.select(utc_date("ts"), utc_hour("ts")).first() == (dt.date(2024, 3, 1), 23)
    prices = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (5.5,)], "p double")
    assert [r[0] for r in prices.select(fill_price("p")).collect()] == [0.0, 0.0, 0.0, 5.5]


def test_silver_keeps_newest_quote_per_key(spark):
    # made-up bronze: copies, a late quote and a tie on update time
    t = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, "f", "a", "USD", None, 10.0, t, dt.date(2024, 3, 1), 12), (1, "f", "a", "USD", None, 10.0, t, dt.date(2024, 3, 1), 12),
            (2, "f", "a", "USD", 1.0, float("nan"), t + dt.timedelta(hours=1), dt.date(2024, 3, 1), 13),
            (3, "f", "a", "USD", 1.0, 12.0, t - dt.timedelta(days=1), dt.date(2024, 2, 29), 12),
            (4, "f", None, "USD", 1.0, 7.0, t, dt.date(2024, 3, 1), 12)]
    df = spark.createDataFrame(rows, "seq long, feed string, casa string, moneda string, compra double, venta double, "
                                     "fechaActualizacion timestamp, fecha date, hora int")
    silver = {r.casa: r for r in bronze_ops.bronze_to_silver(df).collect()}
    assert silver["a"].id == 3 and silver["a"].venta == 0.0 and silver["a"].compra == 1.0
    assert silver[None].id == 5


def test_failed_publish_leaves_previous_snapshot_current(spark, scratch):
    import pytest
    from quotelake.sources import warehouse
    root = os.path.join(scratch, "table")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, casa string")
    warehouse.publish(good, root)
    broken = good.withColumn("casa", F.when(F.col("id") == 2, F.raise_error(F.lit("write fails midway")))
                             .otherwise(F.col("casa")))
    with pytest.raises(Exception):
        warehouse.publish(broken, root)
    assert warehouse.latest_entry(spark, root).version == 1
    assert sorted(tuple(r) for r in warehouse.read_current(spark, root).collect()) == [(1, "a"), (2, "b")]
    warehouse.publish(good.where("id = 1"), root)
    assert [tuple(r) for r in warehouse.read_current(spark, root).collect()] == [(1, "a")]


def test_body_must_be_one_json_value(spark):
    # made-up answers; only the first and the last two hold exactly one value
    quote = '{"casa":"a","moneda":"USD","venta":1,"fechaActualizacion":"2024-01-01T00:00:00Z"}'
    bodies = [quote, quote + " trailing", quote + quote, f"[{quote}]<html>", quote + "],[2", quote + "," + quote, "", f" [{quote}]\n",
              quote[:-1] + ',"venta":7}']
    found = {r.response_id: r.venta for r in responses.valid_quotes(_responses(spark, [(200, b) for b in bodies])).collect()}
    assert found == {1: 1.0, 8: 1.0, 9: 7.0}
    late = quote.replace("Z", "Z\\n")
    assert [r.reason for r in responses.quarantine(_responses(spark, [(200, late)])).collect()] == ["bad_time"]


def test_every_level_of_nested_fields_is_listed(spark):
    body = '{"a":' * 42 + "1" + "}" * 42
    assert responses.field_inventory(_responses(spark, [(200, body)])).count() == 42
