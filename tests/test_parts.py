"""Tables in parts: packing, readers during a sweep, month ends, and lakes of every payload field."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quotelake.operators import rates
from quotelake.plans import bronze as bronze_jobs
from quotelake.plans import ingest, snapshots
from quotelake.sources import fields
from quotelake.sources.parts import PartedTable
from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark


def _quotes(spark, folder):
    return spark.read.parquet(f"{folder}/bronze_quotes.parquet")


def test_packing_keeps_rows_and_leaves_packed_parts_alone(spark, sf001, scratch):
    """With 20 rows a file, so that dates need one or several."""
    bronze = _quotes(spark, sf001)
    table = PartedTable(spark, scratch, bronze.schema, "fecha")
    late = F.col("seq") % 7 == 0
    assert snapshots.land_and_pack(table, [bronze.where(~late), bronze.where(late & (F.col("seq") % 2 == 0))], 20) > 0
    packed = {p for p in table.parts()}
    assert table.pack("seq", 20) == 0 and {p for p in table.parts()} == packed
    snapshots.land_and_pack(table, [bronze.where(late & (F.col("seq") % 2 == 1))], 20)
    assert all(r.files == -(-r.rows // 20) for r in snapshots.lake_files(table).collect())
    assert_same_rows(rows_of_spark(table.read(), bronze.columns), rows_of_spark(bronze))


def test_open_reader_keeps_its_files(spark, scratch):
    rows = spark.range(6).withColumn("part", (F.col("id") % 2).cast("int"))
    table = PartedTable(spark, scratch, rows.schema, "part")
    table.publish(table.write(rows))
    with table.reading() as before:
        table.publish(table.write(rows.where("id < 2")))
        assert table.sweep() == 0
        assert before.count() == 6
    assert table.read().count() == 2
    assert table.sweep() == 2
    assert table.read().count() == 2
    # Written but never published, as after a stop: nothing changes for readers.
    table.write(rows)
    assert table.read().count() == 2
    # Another object deletes nothing that this one wrote.
    assert PartedTable(spark, scratch, rows.schema, "part").sweep() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(snapshots.pack_bronze(spark, folder), folder, snapshots.PACK_BRONZE_SQL, "pack_bronze")
    assert_matches_sql(snapshots.dimension_month_ends(spark, folder), folder, snapshots.DIMENSION_MONTH_ENDS_SQL, "month ends")


@pytest.mark.parametrize("target_rows", [2_000_000, 40])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_disagreement_matches_sql(spark, request, which, target_rows):
    """Also with keys cut into small splits, as large keys are."""
    folder = request.getfixturevalue(which)
    found = rates.feed_disagreement(_quotes(spark, folder), target_rows)
    assert_matches_sql(found, folder, bronze_jobs.FEED_DISAGREEMENT_SQL, "feed_disagreement")


def test_later_runs_leave_month_ends_alone(spark, sf001, scratch):
    staged = spark.read.parquet(f"{sf001}/staged_quotes.parquet")
    current = spark.read.parquet(f"{sf001}/dim_rates_current.parquet")
    schema = current.withColumn(snapshots.BUCKET, F.lit(0)).schema
    whole = PartedTable(spark, f"{scratch}/whole", schema, snapshots.BUCKET)
    snapshots.keep_month_ends(whole, staged, current, buckets=4)
    halves = PartedTable(spark, f"{scratch}/halves", schema, snapshots.BUCKET)
    snapshots.keep_month_ends(halves, staged.where("run_ts < '2024-06-15'"), current, buckets=4)
    early = rows_of_spark(halves.read_labelled().where("label < '2024-06-01'"))
    snapshots.keep_month_ends(halves, staged.where("run_ts >= '2024-06-01'"), current, buckets=4)
    found = halves.read_labelled()
    assert_same_rows(rows_of_spark(found.where("label < '2024-06-01'")), early)
    assert_same_rows(rows_of_spark(found), rows_of_spark(whole.read_labelled(), found.columns))


def _flat(value, name=""):
    if isinstance(value, dict):
        for k, v in value.items():
            yield from _flat(v, f"{name}.{k}" if name else k)
    elif value is not None:
        yield name, value


def _field_row(response_id, pos, name, v):
    if isinstance(v, str):
        return response_id, pos, name, "string", v, None
    if isinstance(v, bool) or isinstance(v, list):
        kind = "boolean" if isinstance(v, bool) else "array"
        return response_id, pos, name, kind, json.dumps(v, separators=(",", ":"), ensure_ascii=False), None
    return response_id, pos, name, "number", None, round(float(v), 9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_field_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = []
    for r in spark.read.parquet(f"{folder}/api_responses.parquet").collect():
        try:
            doc = json.loads(r.body) if r.status is not None and 200 <= r.status < 300 else None
        except (TypeError, ValueError):
            continue
        for pos, quote in enumerate(doc if isinstance(doc, list) else [doc]):
            if isinstance(quote, dict):
                expected += [_field_row(r.response_id, pos, *f) for f in _flat(quote)]
    assert_same_rows(rows_of_spark(ingest.land_every_field(spark, folder)), expected)


def test_schema_widens_and_landing_again_adds_nothing(spark, scratch):
    """Payloads made up for this test: ``venta`` turns from number to text, ``x.y`` appears, one body is cut off."""
    def batch(*rows):
        return spark.createDataFrame([(i, 200, body) for i, body in rows], "response_id long, status int, body string")
    lake = fields.field_lake(spark, scratch)
    first = batch((1, '{"venta": 1.5}'), (2, '{"venta"'))
    fields.land_fields(lake, first)
    fields.land_fields(lake, batch((3, '[{"venta": "1,5", "x": {"y": [true]}}, 7]')))
    fields.land_fields(lake, first)
    assert sorted(map(tuple, fields.read_fields(lake).collect()), key=str) == [
        (1, 0, "venta", "number", None, 1.5), (3, 0, "venta", "string", "1,5", None), (3, 0, "x.y", "array", "[true]", None)]
    assert {r.field: r.json_types for r in fields.recorded_types(lake).collect()} == {"venta": ["number", "string"], "x.y": ["array"]}
    assert sorted((r.response_id, r.pos, r.reason) for r in fields.read_quarantine(lake).collect()) == [
        (2, None, "bad_json"), (3, 1, "bad_json")]
