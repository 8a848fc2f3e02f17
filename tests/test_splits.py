"""Hot-key paths: force tiny splits so every key spans many, and compare with the reference SQL."""

from __future__ import annotations

import re

import pytest

from quotelake.operators import history as hist
from quotelake.operators import market, ordered
from quotelake.operators.extract import incremental_append
from quotelake.operators.numbering import dense_number
from quotelake.plans import bronze as bronze_jobs
from quotelake.plans import dimensions as dim_jobs
from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark

TINY = 7


@pytest.fixture(scope="module")
def bronze(spark, odd):
    return spark.read.parquet(f"{odd}/bronze_quotes.parquet")


def test_quote_changes_with_tiny_splits(bronze, odd):
    assert_matches_sql(market.quote_changes(bronze, target_rows=TINY), odd, bronze_jobs.QUOTE_CHANGES_SQL)


def test_late_quotes_with_tiny_splits(bronze, odd):
    assert_matches_sql(market.late_quotes(bronze, target_rows=TINY), odd, bronze_jobs.LATE_QUOTES_SQL)


def test_price_history_with_tiny_splits(bronze, odd):
    assert_matches_sql(market.price_history(bronze, target_rows=TINY), odd, bronze_jobs.SCD2_HISTORY_SQL)


def test_dense_number_with_tiny_splits(bronze, odd):
    numbered = dense_number(bronze.select("feed", "seq"), ["feed"], ["seq"], target_rows=TINY)
    assert_matches_sql(numbered.select("feed", "id", "seq"), odd, bronze_jobs.SEQUENTIAL_IDS_SQL)


def test_history_checks_with_tiny_splits(spark, odd):
    history = spark.read.parquet(f"{odd}/dim_rates_history.parquet")
    assert_matches_sql(hist.integrity(history, target_rows=2), odd, dim_jobs.HISTORY_INTEGRITY_SQL)
    assert_matches_sql(hist.repair(history, target_rows=2), odd, dim_jobs.SCD2_REPAIR_HISTORY_SQL)


def test_incremental_append_with_tiny_splits(spark, odd):
    from quotelake.sources import responses
    quotes = responses.valid_quotes(spark.read.parquet(f"{odd}/api_responses.parquet"))
    assert_same_rows(rows_of_spark(incremental_append(quotes, target_rows=TINY)),
                     rows_of_spark(incremental_append(quotes)), "splits")


def test_numbering_does_not_depend_on_input_partitioning(bronze):
    base = dense_number(bronze.select("feed", "seq"), ["feed"], ["seq"], target_rows=TINY)
    shuffled = dense_number(bronze.select("feed", "seq").repartition(11), ["feed"], ["seq"], target_rows=TINY)
    assert_same_rows(rows_of_spark(shuffled), rows_of_spark(base), "partitioning")
    ids = sorted(r.id for r in base.where("feed = 'usd_informal'").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_an_outlier_does_not_leave_a_key_in_one_split(spark):
    rows = spark.range(10_000).selectExpr("'a' AS k", "if(id = 0, -1000000000, id) AS at")
    sizes = [r["count"] for r in ordered.add_splits(rows, ["k"], "at", 1000).groupBy("_split").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1200


def test_rows_are_not_shuffled_by_their_key_alone(spark, bronze):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = market.quote_changes(bronze)._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for line, below in zip(plan, plan[1:]):
        if re.search(r"Exchange hashpartitioning\(_key#\d+, \d+\)", line):
            assert "Aggregate" in below or "Window" in below or "Project" in below and "_last" in below, below


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [market.price_history, market.quote_changes, market.late_quotes])
def test_rows_are_not_sorted_for_a_join_as_well(large_tables, bronze, job):
    """A task that sorts its rows for a join and again for the window needs twice the memory."""
    assert "SortMergeJoin" not in job(bronze)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [market.price_history, market.quote_changes, market.late_quotes])
def test_tasks_are_not_merged_by_compressed_size(spark, bronze, job):
    assert job(bronze).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_copies_of_a_late_quote_are_dropped_without_another_shuffle(spark):
    quotes = spark.range(1000).selectExpr(
        "id AS seq", "'feed' AS feed", "if(id % 2 = 0, 'blue', NULL) AS casa", "'USD' AS moneda",
        "timestamp_seconds(if(id % 10 < 2, 0, id)) AS fechaActualizacion", "timestamp_seconds(id) AS landed_at")
    late = market.late_quotes(quotes.union(quotes).union(quotes), target_rows=TINY)
    assert sorted(r.seq for r in late.collect()) == [i for i in range(10, 1000) if i % 10 < 2]
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(seq" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("job", [market.quote_changes, market.late_quotes])
def test_more_quotes_make_more_tasks_not_larger_ones(spark, job):
    quotes = spark.range(5_000_000).selectExpr(
        "id AS seq", "'feed' AS feed", "string(id % 1000) AS casa", "'USD' AS moneda", "1.0D AS venta",
        "timestamp_seconds(id) AS fechaActualizacion", "timestamp_seconds(id) AS landed_at")
    plan = job(quotes)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(_key#\d+, _split#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt == ["20"]
