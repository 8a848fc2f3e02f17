"""Staging checks and dimension loads: reference SQL, golden scenarios and properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.operators import scd1, scd2, staging
from quotelake.plans import dimensions as jobs
from quotelake.plans.loads import literal_replay, load_scd1_runs, load_scd2_runs
from quotelake.tables import SCD2_SCHEMA, STAGED_SCHEMA, SCD1_SCHEMA
from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark

CASES = [
    (jobs.conform_staging, jobs.CONFORM_STAGING_SQL),
    (jobs.key_violations, jobs.KEY_VIOLATIONS_SQL),
    (jobs.missing_price_report, jobs.MISSING_PRICE_REPORT_SQL),
    (jobs.rejected_runs, jobs.REJECTED_RUNS_SQL),
    (jobs.staging_reload, jobs.STAGING_RELOAD_SQL),
    (jobs.scd1_upsert, jobs.SCD1_UPSERT_SQL),
    (jobs.scd1_change_summary, jobs.SCD1_CHANGE_SUMMARY_SQL),
    (jobs.load_scd1_runs, jobs.LOAD_SCD1_RUNS_SQL),
    (jobs.history_as_of, jobs.HISTORY_AS_OF_SQL),
    (jobs.history_to_current, jobs.HISTORY_TO_CURRENT_SQL),
    (jobs.current_versions, jobs.CURRENT_VERSIONS_SQL),
    (jobs.dimension_reconcile, jobs.DIMENSION_RECONCILE_SQL),
    (jobs.history_integrity, jobs.HISTORY_INTEGRITY_SQL),
    (jobs.scd2_repair_history, jobs.SCD2_REPAIR_HISTORY_SQL),
    (jobs.rate_as_of_date, jobs.RATE_AS_OF_DATE_SQL),
    (jobs.match_keys, jobs.MATCH_KEYS_SQL),
    (jobs.new_keys, jobs.NEW_KEYS_SQL),
    (jobs.changed_rows, jobs.CHANGED_ROWS_SQL),
    (jobs.history_join, jobs.HISTORY_JOIN_SQL),
    (jobs.surrogate_keys, jobs.SURROGATE_KEYS_SQL),
    (jobs.scd2_close_and_seed, jobs.SCD2_CLOSE_AND_SEED_SQL),
    (jobs.scd2_literal_load, jobs.SCD2_LITERAL_LOAD_SQL),
    (jobs.scd2_merge, jobs.SCD2_MERGE_SQL),
    (jobs.scd2_history_by_id, jobs.SCD2_HISTORY_BY_ID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, job.__name__)


def D(day):
    return dt.date(2024, 3, day)


def _staged(spark, rows):
    """rows: (run_id, run day, id, casa, compra, venta, fecha day)."""
    data = [(r, dt.datetime(2024, 3, rd, 12), i, c, "USD", cp, v, D(f), 10) for r, rd, i, c, cp, v, f in rows]
    return spark.createDataFrame(data, STAGED_SCHEMA)


def _history(spark, rows=()):
    return spark.createDataFrame(list(rows), SCD2_SCHEMA)


# The worked example of the literal load: prices 1000, 1000, 1010, 1010, 1020, 1000.
TRACE = [(1, 2, 1, "a", 980.0, 1000.0, 1), (2, 3, 1, "a", 985.0, 1000.0, 2), (3, 4, 1, "a", 990.0, 1010.0, 3),
         (4, 5, 1, "a", 990.0, 1010.0, 4), (5, 6, 1, "a", 1000.0, 1020.0, 5), (6, 7, 1, "a", 980.0, 1000.0, 6)]


def test_literal_load_multiplies_open_versions(spark, scratch):
    table = _history(spark)
    counts = []
    for run in TRACE:
        table = spark.createDataFrame(scd2.literal_load(table, _staged(spark, [run])).collect(), SCD2_SCHEMA)
        counts.append((table.count(), table.where("es_actual").count()))
    assert counts == [(1, 1), (1, 1), (2, 1), (3, 2), (6, 3), (11, 5)]
    replay = literal_replay(spark, _staged(spark, TRACE), _history(spark), scratch)
    assert replay.agg(F.sum("copies")).first()[0] == 11
    assert replay.where("es_actual").agg(F.sum("copies")).first()[0] == 5


def test_merge_keeps_one_open_version_and_is_idempotent(spark):
    table = _history(spark)
    for run in TRACE:
        table = spark.createDataFrame(scd2.merge(table, _staged(spark, [run])).collect(), SCD2_SCHEMA)
    got = sorted((r.compra, r.venta, r.fecha_inicio, r.fecha_fin, r.es_actual) for r in table.collect())
    assert got == sorted([(980.0, 1000.0, D(1), D(3), False), (990.0, 1010.0, D(3), D(5), False),
                          (1000.0, 1020.0, D(5), D(6), False), (980.0, 1000.0, D(6), None, True)])
    again = scd2.merge(table, _staged(spark, [TRACE[-1]]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_apply_runs_equals_merging_run_by_run(spark):
    # made-up runs over three ids, with a late row, a repeated price and a faulty run
    rows = TRACE + [(1, 2, 2, "b", 1.0, 5.0, 1), (3, 4, 2, "b", 1.0, 6.0, 3), (5, 6, 2, "b", 1.0, 6.0, 5),
                    (6, 7, 2, "b", 1.0, 4.0, 2), (4, 5, 3, "c", None, None, 4), (6, 7, 3, "c", 2.0, None, 6),
                    (7, 8, 4, "d", 1.0, 1.0, 7), (7, 8, 4, "d", 1.0, 2.0, 7)]
    staged = _staged(spark, rows)
    start = _history(spark, [(10, 2, "b", "USD", 1.0, 5.0, D(1), None, True),
                             (11, 2, "b", "USD", 1.0, 5.5, D(1), None, True)])
    table = start
    for run_id in range(1, 8):
        run = staging.valid_rows(staged.where(F.col("run_id") == run_id))
        table = spark.createDataFrame(scd2.merge(table, run).collect(), SCD2_SCHEMA)
    one_pass = scd2.apply_runs(start, staging.valid_rows(staged), staging.runs(staged))
    strip = ["id", "casa", "moneda", "compra", "venta", "fecha_inicio", "fecha_fin", "es_actual"]
    assert_same_rows(rows_of_spark(one_pass, strip), rows_of_spark(table, strip), "apply_runs")
    keys = [r.id_scd2 for r in one_pass.collect()]
    assert len(keys) == len(set(keys))


def test_scd1_upsert_golden(spark):
    t0, t1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2, 12)
    current = spark.createDataFrame([(1, "a", "USD", 1.0, 1000.0, D(1), 1, t0), (2, "b", "USD", 1.0, 1200.0, D(1), 1, t0),
                                     (3, "c", "USD", 1.0, 1300.0, D(1), 1, t0)], SCD1_SCHEMA)
    run = _staged(spark, [(9, 2, 1, "a", 1.0, 1010.0, 1), (9, 2, 2, "b", 1.0, 1200.0, 1), (9, 2, 4, "d", 1.0, 1400.0, 1)])
    got = {r.id: (r.venta, r.fecha_actualizacion_dwh) for r in scd1.upsert(current, run).collect()}
    assert got == {1: (1010.0, t1), 2: (1200.0, t1), 3: (1300.0, t0), 4: (1400.0, t1)}
    bad = _staged(spark, [(9, 2, 1, "a", 1.0, 1.0, 1), (9, 2, 1, "a", 1.0, 2.0, 1)])
    assert staging.valid_rows(bad).count() == 0


def test_restart_continues_after_last_published_run(spark, sf001, scratch):
    staged = spark.read.parquet(f"{sf001}/staged_quotes.parquet")
    history = spark.read.parquet(f"{sf001}/dim_rates_history.parquet")
    chunked = load_scd2_runs(spark, staged, history, scratch, runs_per_publish=60)
    again = load_scd2_runs(spark, staged, history, scratch, runs_per_publish=60)
    strip = ["id", "casa", "moneda", "compra", "venta", "fecha_inicio", "fecha_fin", "es_actual"]
    assert_same_rows(rows_of_spark(again, strip), rows_of_spark(chunked, strip))
    whole = load_scd2_runs(spark, staged, history, scratch + "-whole")
    assert_same_rows(rows_of_spark(whole, strip), rows_of_spark(chunked, strip), "chunked vs one pass")
    current = spark.read.parquet(f"{sf001}/dim_rates_current.parquet")
    a = load_scd1_runs(spark, staged, current, scratch + "-s1", runs_per_publish=50)
    b = load_scd1_runs(spark, staged, current, scratch + "-s1b")
    assert_same_rows(rows_of_spark(a), rows_of_spark(b), "scd1 chunked vs one pass")


def test_restart_applies_what_the_published_table_lacks(spark, scratch):
    # made-up runs; run 1 is removed from staging after its load, run 3 is new and run 2 arrives late
    t = dt.datetime(2024, 2, 1)
    start = spark.createDataFrame([(1, "a", "USD", 1.0, 1.0, D(1), 1, t), (2, "b", "USD", 1.0, 1.0, D(1), 1, t)], SCD1_SCHEMA)

    def load(rows):
        return {r.id: r.venta for r in load_scd1_runs(spark, _staged(spark, rows), start, scratch, runs_per_publish=1).collect()}

    assert load([(1, 1, 1, "a", 1.0, 10.0, 1)]) == {1: 10.0, 2: 1.0}
    assert load([(3, 3, 1, "a", 1.0, 30.0, 3)]) == {1: 30.0, 2: 1.0}
    assert load([(2, 2, 1, "a", 1.0, 20.0, 2), (2, 2, 2, "b", 1.0, 20.0, 2)]) == {1: 30.0, 2: 20.0}
    assert load([(3, 3, 1, "a", 1.0, 99.0, 3)]) == {1: 30.0, 2: 20.0}


def test_apply_runs_keeps_values_it_does_not_change(spark):
    large = 2 ** 53 + 1
    start = _history(spark, [(large, 1, "a", "USD", float("nan"), 5.0, D(1), None, True)])
    table = scd2.apply_runs(start, _staged(spark, rows := [(1, 2, 1, "a", 1.0, 6.0, 2)]), staging.runs(_staged(spark, rows)))
    got = {r.id_scd2: r for r in table.collect()}
    assert set(got) == {large, large + 1}
    assert got[large].compra != got[large].compra and got[large].fecha_fin == D(2)


def test_business_key_merge_is_idempotent(spark, odd):
    staged = spark.read.parquet(f"{odd}/staged_quotes.parquet")
    history = spark.read.parquet(f"{odd}/dim_rates_history.parquet")
    keys = ["casa", "moneda"]
    run = staging.valid_rows(staging.select_run(staged), keys=keys)
    once = spark.createDataFrame(scd2.merge(history, run, keys=keys).collect(), SCD2_SCHEMA)
    twice = scd2.merge(once, run, keys=keys)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once), "idempotent")


def test_scd1_upsert_is_idempotent_with_a_fixed_clock(spark, odd):
    staged = spark.read.parquet(f"{odd}/staged_quotes.parquet")
    current = spark.read.parquet(f"{odd}/dim_rates_current.parquet")
    run = staging.valid_rows(staging.select_run(staged))
    once = spark.createDataFrame(scd1.upsert(current, run).collect(), SCD1_SCHEMA)
    twice = scd1.upsert(once, run)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once), "idempotent")
