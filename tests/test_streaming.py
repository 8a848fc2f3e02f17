"""Streams equal their batch counterparts under any micro-batch split, and restarts add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators import bronze as bronze_ops
from quotelake.operators import scd1, scd2, staging
from quotelake.operators.extract import incremental_append
from quotelake.sources import responses, warehouse
from quotelake.streaming import dimensions, ingest as stream_ingest
from quotelake.tables import SCD1_COLUMNS, SCD1_SCHEMA, SCD2_COLUMNS, SCD2_SCHEMA
from tests.compare import assert_same_rows, rows_of_spark


def _split_files(df, folder, parts, order):
    """Write ``df`` as several files, each a slice in ``order``, for a multi-batch file stream."""
    numbered = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        numbered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return os.path.join(folder, "part*")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_bronze_ingest_equals_batch_and_survives_restart(spark, request, which, scratch):
    raw = spark.read.parquet(f"{request.getfixturevalue(which)}/api_responses.parquet")
    source = _split_files(raw, os.path.join(scratch, "src"), 3, ["response_id"])
    out = os.path.join(scratch, "out")
    stream_ingest.ingest_bronze(spark, source, out, max_files_per_trigger=1)
    stream_ingest.ingest_bronze(spark, source, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/bronze").select(*responses.LANDED_COLUMNS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(responses.land_rows(raw)), "stream vs batch")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == responses.quarantine(raw).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_incremental_extract_equals_batch(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    raw = spark.read.parquet(f"{folder}/api_responses.parquet")
    feeds = spark.read.parquet(f"{folder}/rate_feeds.parquet")
    source = _split_files(raw, os.path.join(scratch, "src"), 4, ["response_id"])
    out = os.path.join(scratch, "out")
    stream_ingest.incremental_extract(spark, source, feeds, out, max_files_per_trigger=1)
    stream_ingest.incremental_extract(spark, source, feeds, out, max_files_per_trigger=1)
    got = stream_ingest.read_incremental(spark, out)
    # batch form, taken in response_id order
    quotes = responses.valid_quotes(raw).join(feeds.where("mode = 'incremental'").select("feed"), "feed", "left_semi")
    expected = incremental_append(quotes.withColumn("fetched_at", F.timestamp_seconds(F.col("response_id"))))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected.select(*stream_ingest.INCREMENTAL_COLUMNS)))


def test_incremental_batch_stopped_between_its_two_tables(spark, sf001, scratch, monkeypatch):
    """The replayed batch keeps what it had appended and only brings the newest times up to date."""
    raw = spark.read.parquet(f"{sf001}/api_responses.parquet")
    feeds = spark.read.parquet(f"{sf001}/rate_feeds.parquet")
    source = _split_files(raw, os.path.join(scratch, "src"), 3, ["response_id"])
    publish, calls = warehouse.publish, []

    def stopping(df, root, **named):
        calls.append(root)
        if len(calls) == 4:
            raise RuntimeError("stopped")
        return publish(df, root, **named)

    monkeypatch.setattr(warehouse, "publish", stopping)
    with pytest.raises(Exception, match="stopped"):
        stream_ingest.incremental_extract(spark, source, feeds, f"{scratch}/a", max_files_per_trigger=1)
    stream_ingest.incremental_extract(spark, source, feeds, f"{scratch}/a", max_files_per_trigger=1)
    stream_ingest.incremental_extract(spark, source, feeds, f"{scratch}/b")
    assert_same_rows(*[rows_of_spark(stream_ingest.read_incremental(spark, f"{scratch}/{run}")) for run in "ab"])


def test_stream_feed_health_counts(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/api_responses.parquet")
    source = _split_files(raw, os.path.join(scratch, "src"), 3, ["response_id"])
    out = os.path.join(scratch, "out")
    stream_ingest.feed_health(spark, source, out, max_files_per_trigger=1)
    got = stream_ingest.read_feed_health(spark, out)
    totals = got.agg(F.sum("responses"), F.sum("quotes_valid")).first()
    assert totals[0] == raw.count()
    assert totals[1] == responses.land_rows(raw).count()
    stream_ingest.feed_health(spark, source, out, max_files_per_trigger=1)
    again = stream_ingest.read_feed_health(spark, out).agg(F.sum("responses")).first()[0]
    assert again == raw.count()
    batch = responses.health_counts(raw, F.window("fetched_at", "1 hour")).select(
        "feed", F.col("_period.start").alias("window_start"), "responses", "failed", "quotes_valid")
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch), "hourly windows")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_latest_rates_ignores_arrival_order(spark, request, which, scratch):
    quotes = spark.read.parquet(f"{request.getfixturevalue(which)}/bronze_quotes.parquet")
    source = _split_files(quotes, os.path.join(scratch, "src"), 3, [F.col("seq").desc()])
    out = os.path.join(scratch, "out")
    dimensions.latest_rates(spark, source, quotes.schema, out, max_files_per_trigger=1)
    got = dimensions.read_published(spark, out, "latest", None, ["casa", "moneda", "seq"])
    expected = bronze_ops.latest_per_key(quotes).select("casa", "moneda", "seq")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


@pytest.mark.parametrize("kind", ["scd1", "scd2"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_dimension_loads_equal_batch(spark, request, which, scratch, kind):
    sf001 = request.getfixturevalue(which)
    staged = spark.read.parquet(f"{sf001}/staged_quotes.parquet")
    runs = staging.runs(staged)
    ordered = staged.join(runs.select("run_id", "run_ord"), "run_id")
    folder = os.path.join(scratch, "src")
    # whole runs per file, files in run order
    last = runs.agg(F.max("run_ord")).first()[0]
    for lo in range(1, last + 1, 50):
        ordered.where(F.col("run_ord").between(lo, lo + 49)).drop("run_ord").coalesce(1).write.parquet(
            os.path.join(folder, f"part{lo:04d}"))
    out = os.path.join(scratch, "out")
    if kind == "scd1":
        start = spark.read.parquet(f"{sf001}/dim_rates_current.parquet")
        dimensions.scd1_load(spark, folder + "/part*", start, out, max_files_per_trigger=1)
        got = dimensions.read_published(spark, out, "dimension", SCD1_SCHEMA, SCD1_COLUMNS)
        expected = scd1.apply_runs(start, staging.valid_rows(staged))
        cols = SCD1_COLUMNS
    else:
        start = spark.read.parquet(f"{sf001}/dim_rates_history.parquet")
        dimensions.scd2_load(spark, folder + "/part*", start, out, max_files_per_trigger=1)
        got = dimensions.read_published(spark, out, "dimension", SCD2_SCHEMA, SCD2_COLUMNS)
        expected = scd2.apply_runs(start, staging.valid_rows(staged), runs)
        cols = [c for c in SCD2_COLUMNS if c != "id_scd2"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(expected, cols), kind)


def test_quotes_to_dimensions_replay_changes_nothing(spark, sf001, scratch):
    quotes = spark.read.parquet(f"{sf001}/bronze_quotes.parquet")
    feeds = spark.read.parquet(f"{sf001}/rate_feeds.parquet")
    current = spark.read.parquet(f"{sf001}/dim_rates_current.parquet")
    history = spark.read.parquet(f"{sf001}/dim_rates_history.parquet")
    source = _split_files(quotes, os.path.join(scratch, "src"), 3, ["seq"])
    out = os.path.join(scratch, "out")
    dimensions.quotes_to_dimensions(spark, source, quotes.schema, feeds, current, history, out, max_files_per_trigger=1)
    first = dimensions.read_published(spark, out, "dim_rates_history", SCD2_SCHEMA, SCD2_COLUMNS)
    rows = rows_of_spark(first)
    dimensions.quotes_to_dimensions(spark, source, quotes.schema, feeds, current, history, out, max_files_per_trigger=1)
    again = dimensions.read_published(spark, out, "dim_rates_history", SCD2_SCHEMA, SCD2_COLUMNS)
    assert_same_rows(rows_of_spark(again), rows)
    keys = [r.id_scd2 for r in first.collect()]
    assert len(keys) == len(set(keys))
    latest = dimensions.read_published(spark, out, "dim_rates_current", SCD1_SCHEMA, SCD1_COLUMNS)
    assert latest.count() >= current.count()


def test_keys_straddling_arrow_batches(spark, sf001, scratch):
    """Tiny Arrow batches make keys span several batches in the folds and the incremental state."""
    staged = spark.read.parquet(f"{sf001}/staged_quotes.parquet")
    history = spark.read.parquet(f"{sf001}/dim_rates_history.parquet")
    raw = spark.read.parquet(f"{sf001}/api_responses.parquet")
    feeds = spark.read.parquet(f"{sf001}/rate_feeds.parquet")
    cols = [c for c in SCD2_COLUMNS if c != "id_scd2"]
    normal = rows_of_spark(scd2.apply_runs(history, staging.valid_rows(staged), staging.runs(staged)), cols)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = rows_of_spark(scd2.apply_runs(history, staging.valid_rows(staged), staging.runs(staged)), cols)
        source = _split_files(raw, os.path.join(scratch, "src"), 1, ["response_id"])
        out = os.path.join(scratch, "out")
        stream_ingest.incremental_extract(spark, source, feeds, out)
        got = rows_of_spark(stream_ingest.read_incremental(spark, out))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert_same_rows(small, normal, "fold across batches")
    quotes = responses.valid_quotes(raw).join(feeds.where("mode = 'incremental'").select("feed"), "feed", "left_semi")
    expected = incremental_append(quotes.withColumn("fetched_at", F.timestamp_seconds(F.col("response_id"))))
    assert_same_rows(got, rows_of_spark(expected.select(*stream_ingest.INCREMENTAL_COLUMNS)), "state across batches")
