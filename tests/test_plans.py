"""Plan checks: JVM-only jobs stay JVM-only, no row-level work funnels into one partition, scans are pruned.

A single-partition exchange is accepted only above a scalar aggregate or a
per-split summary (one row per split of a key), never above rows.
"""

from __future__ import annotations

import re

import pytest

from quotelake.plans import bronze, dimensions, ingest

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")

JOBS = [
    ingest.json_flatten, ingest.update_time_parts, ingest.response_quarantine, ingest.feed_health,
    ingest.duplicate_responses, bronze.bronze_row_counts, bronze.sequential_ids, bronze.latest_per_key,
    bronze.daily_close_rates, bronze.quote_changes, bronze.late_quotes, bronze.approx_distinct_keys,
    bronze.approx_venta_quantiles, bronze.key_text_variants, bronze.scd2_history, dimensions.rate_as_of_date,
    dimensions.history_integrity, dimensions.dimension_reconcile, dimensions.current_versions,
    dimensions.key_violations, dimensions.rejected_runs, dimensions.match_keys, dimensions.surrogate_keys,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not PYTHON_NODES.search(plan), "Python evaluation in a JVM-only job"
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            scalar = re.search(r"Aggregate\(keys?=\[\]", below)
            keys = re.search(r"Aggregate\(keys?=\[(.*?)\], functions", below)
            per_split = keys and "_split" in keys.group(1)
            assert scalar or per_split, f"row-level data in one partition: {below.strip()}"
        window = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if window:
            assert window.group(1).strip(), f"unpartitioned window: {line.strip()[:120]}"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(bronze.sequential_ids(spark, sf001))
    assert set(re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)) == {"struct<seq:bigint,feed:string>", "struct<feed:string>"}
    plan = _plan(dimensions.key_violations(spark, sf001))
    assert "ReadSchema: struct<run_id:bigint,id:bigint>" in plan


@pytest.mark.parametrize("job", [ingest.json_flatten, ingest.update_time_parts, ingest.feed_health], ids=lambda j: j.__name__)
def test_bodies_are_parsed_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
