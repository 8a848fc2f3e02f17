"""Bronze jobs against reference SQL, on generated tables and on the odd-rows copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelake.operators import rates
from quotelake.plans import bronze as jobs
from tests.compare import assert_matches_sql

CASES = [
    (jobs.bronze_dedupe, jobs.BRONZE_DEDUPE_SQL),
    (jobs.bronze_row_counts, jobs.BRONZE_ROW_COUNTS_SQL),
    (jobs.select_and_fill, jobs.SELECT_AND_FILL_SQL),
    (jobs.sequential_ids, jobs.SEQUENTIAL_IDS_SQL),
    (jobs.tail_rows, jobs.TAIL_ROWS_SQL),
    (jobs.latest_per_key, jobs.LATEST_PER_KEY_SQL),
    (jobs.bronze_to_silver, jobs.BRONZE_TO_SILVER_SQL),
    (jobs.daily_close_rates, jobs.DAILY_CLOSE_RATES_SQL),
    (jobs.quote_changes, jobs.QUOTE_CHANGES_SQL),
    (jobs.late_quotes, jobs.LATE_QUOTES_SQL),
    (jobs.busiest_keys, jobs.BUSIEST_KEYS_SQL),
    (jobs.scd2_history, jobs.SCD2_HISTORY_SQL),
    (jobs.official_rate_gap, jobs.OFFICIAL_RATE_GAP_SQL),
    (jobs.close_restatements, jobs.CLOSE_RESTATEMENTS_SQL),
    (jobs.refused_quotes, jobs.REFUSED_QUOTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, job.__name__)


def _bronze_frame(folder):
    import pandas as pd
    return pd.read_parquet(f"{folder}/bronze_quotes.parquet")


def _key(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_keys_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    frame = _bronze_frame(folder)
    exact = {}
    for (feed, fecha), g in frame.groupby(["feed", "fecha"], dropna=False):
        pairs = {(c, m) for c, m in zip(g["casa"], g["moneda"]) if _key(c) is not None and _key(m) is not None}
        exact[(feed, fecha)] = len(pairs)
    got = {(r.feed, r.fecha): r.keys for r in jobs.approx_distinct_keys(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= round(0.05 * n), (k, got[k], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_rank_condition(spark, request, which):
    import math
    folder = request.getfixturevalue(which)
    frame = _bronze_frame(folder).drop_duplicates("seq")
    frame = frame[frame["venta"].notna()]
    values = {}
    for c, m, v in zip(frame["casa"], frame["moneda"], frame["venta"]):
        values.setdefault((_key(c), _key(m)), []).append(v)
    rows = jobs.approx_venta_quantiles(spark, folder).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = sorted(values[(r.casa, r.moneda)])
        n = len(vs)
        assert r.quotes == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            low = vs.index(got) + 1
            high = n - vs[::-1].index(got)
            assert low - 0.01 * n <= target <= high + 0.01 * n, (r.casa, q, got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_key_text_variants_match_plain_python(spark, request, which):
    import unicodedata
    folder = request.getfixturevalue(which)
    frame = _bronze_frame(folder)
    space = "".join(chr(i) for i in range(0x110000) if chr(i).isspace() and unicodedata.category(chr(i)) != "Cc"
                    or chr(i) in "\t\n\x0b\x0c\r\x85")
    rows, groups = {}, {}
    for c in frame["casa"]:
        if _key(c) is None:
            continue
        rows[c] = rows.get(c, 0) + 1
    for c in rows:
        groups.setdefault(c.strip(space).lower(), set()).add(c)
    expected = [(n, c, rows[c]) for n, cs in groups.items() if len(cs) >= 2 for c in cs]
    got = [(r.normalized, r.casa, r.rows) for r in jobs.key_text_variants(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("target_rows", [2_000_000, 40])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monthly_averages_match_sql(spark, request, which, target_rows):
    """Also with keys cut into small splits, as large keys are."""
    folder = request.getfixturevalue(which)
    found = rates.monthly_average_rates(spark.read.parquet(f"{folder}/bronze_quotes.parquet"), target_rows)
    rounded = found.withColumn("avg_venta", F.round("avg_venta", 6))
    assert_matches_sql(rounded, folder, jobs.MONTHLY_AVERAGE_RATES_SQL, "monthly_average_rates")
