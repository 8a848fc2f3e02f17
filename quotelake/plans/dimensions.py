"""Jobs over staged load runs and the two rate dimensions.

Single-run jobs take one run of ``staged_quotes``: by default the last run
in (run_ts, run_id) order.  Loads validate the run first; a refused run
leaves the dimension as it was.  Loads publish their result as a new
snapshot (see :mod:`quotelake.sources.warehouse`) and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import history as hist
from quotelake.operators import scd1, scd2, staging
from quotelake.plans import loads
from quotelake.plans.workspace import workspace
from quotelake.sources import warehouse
from quotelake.tables import (
    DIM_RATES_CURRENT, DIM_RATES_HISTORY, SCD1_COLUMNS, SCD1_SCHEMA, SCD2_COLUMNS, SCD2_SCHEMA,
    STAGED_QUOTES, STAGING_COLUMNS, read_table,
)

# Day of the point-in-time history snapshot.
AS_OF_DAY = "2023-10-01"


def _staged(spark, folder):
    return read_table(spark, folder, STAGED_QUOTES)


def _current(spark, folder):
    return read_table(spark, folder, DIM_RATES_CURRENT)


def _history(spark, folder):
    return read_table(spark, folder, DIM_RATES_HISTORY)


def _run(spark, folder, run_id=None):
    return staging.select_run(_staged(spark, folder), run_id)


def _published(df: DataFrame, name: str, schema, columns) -> DataFrame:
    spark = df.sparkSession
    root = workspace(spark, name)
    warehouse.publish(df.select(*columns), root)
    return warehouse.read_current(spark, root, schema).select(*columns)


# --- staging -------------------------------------------------------------

def conform_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose texts exceed the warehouse width, per broken rule."""
    return staging.conform(_staged(spark, folder))


CONFORM_STAGING_SQL = """
SELECT run_id, id, 'casa_too_long' AS rule, CAST(length(casa) AS INTEGER) AS length
FROM staged_quotes WHERE length(casa) > 50
UNION ALL
SELECT run_id, id, 'moneda_too_long', CAST(length(moneda) AS INTEGER) FROM staged_quotes WHERE length(moneda) > 50
"""


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated ids per run."""
    return staging.key_violations(_staged(spark, folder))


KEY_VIOLATIONS_SQL = """
SELECT run_id, id, count(*) AS rows FROM staged_quotes GROUP BY run_id, id
HAVING id IS NULL OR count(*) > 1
"""


def missing_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null and zero prices per run."""
    return staging.missing_price_report(_staged(spark, folder))


MISSING_PRICE_REPORT_SQL = """
SELECT run_id, max(run_ts) AS run_ts, count(*) AS rows,
       count(*) FILTER (WHERE compra IS NULL OR isnan(compra)) AS null_compra,
       count(*) FILTER (WHERE compra = 0.0) AS zero_compra,
       count(*) FILTER (WHERE venta IS NULL OR isnan(venta)) AS null_venta,
       count(*) FILTER (WHERE venta = 0.0) AS zero_venta
FROM staged_quotes GROUP BY run_id
"""

# The last run in (run_ts, run_id) order and whether it passes validation.
_LAST_RUN_SQL = """
WITH last_run AS (SELECT run_id, run_ts FROM staged_quotes ORDER BY run_ts DESC, run_id DESC LIMIT 1),
run AS (SELECT s.* FROM staged_quotes s JOIN last_run USING (run_id)),
run_ok AS (SELECT count(*) FILTER (WHERE id IS NULL) = 0
                  AND count(id) = count(DISTINCT id)
                  AND coalesce(max(length(casa)), 0) <= 50
                  AND coalesce(max(length(moneda)), 0) <= 50 AS ok FROM run),
good_run AS (SELECT run.* FROM run, run_ok WHERE run_ok.ok)
"""


def staging_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Staging emptied and reloaded with the last run, if that run is valid."""
    rows = staging.staging_rows(_run(spark, folder))
    return _published(rows, "staging", None, STAGING_COLUMNS)


STAGING_RELOAD_SQL = _LAST_RUN_SQL + """
SELECT id, casa, moneda, compra, venta, fecha, hora FROM good_run
"""


# --- latest-value dimension ---------------------------------------------

def scd1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the last run into the latest-value dimension and publish it."""
    run = staging.valid_rows(_run(spark, folder))
    return _published(scd1.upsert(_current(spark, folder), run), "scd1", SCD1_SCHEMA, SCD1_COLUMNS)


SCD1_UPSERT_SQL = _LAST_RUN_SQL + """
SELECT * FROM dim_rates_current WHERE id NOT IN (SELECT id FROM good_run)
UNION ALL
SELECT id, casa, moneda, compra, venta, fecha, hora, run_ts AS fecha_actualizacion_dwh FROM good_run
"""


def scd1_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, update or same for each row of the last run."""
    return scd1.change_summary(_current(spark, folder), _run(spark, folder))


SCD1_CHANGE_SUMMARY_SQL = _LAST_RUN_SQL + """
SELECT r.id,
       CASE WHEN c.id IS NULL THEN 'insert'
            WHEN r.casa IS NOT DISTINCT FROM c.casa AND r.moneda IS NOT DISTINCT FROM c.moneda
             AND r.compra IS NOT DISTINCT FROM c.compra AND r.venta IS NOT DISTINCT FROM c.venta
             AND r.fecha IS NOT DISTINCT FROM c.fecha AND r.hora IS NOT DISTINCT FROM c.hora THEN 'same'
            ELSE 'update' END AS action,
       c.venta AS old_venta, r.venta AS new_venta
FROM run r LEFT JOIN dim_rates_current c ON r.id = c.id
WHERE r.id IS NOT NULL
"""


def load_scd1_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every staged run applied in run order to the latest-value dimension."""
    return loads.load_scd1_runs(spark, _staged(spark, folder), _current(spark, folder), workspace(spark, "scd1-runs", target))


LOAD_SCD1_RUNS_SQL = """
WITH ok AS (SELECT run_id FROM staged_quotes GROUP BY run_id
            HAVING count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id)
               AND coalesce(max(length(casa)), 0) <= 50 AND coalesce(max(length(moneda)), 0) <= 50),
rows AS (SELECT s.*, row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, run_id DESC) AS rn
         FROM staged_quotes s JOIN ok USING (run_id)),
last AS (SELECT id, casa, moneda, compra, venta, fecha, hora, run_ts AS fecha_actualizacion_dwh FROM rows WHERE rn = 1)
SELECT * FROM dim_rates_current WHERE id NOT IN (SELECT id FROM last)
UNION ALL SELECT * FROM last
"""


# --- history dimension: reads and checks --------------------------------

def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The history version of every id valid on the snapshot day."""
    return hist.as_of(_history(spark, folder), AS_OF_DAY)


HISTORY_AS_OF_SQL = f"""
SELECT id, id_scd2, casa, moneda, compra, venta, fecha_inicio, fecha_fin FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fecha_inicio DESC, id_scd2 DESC) AS rn
  FROM dim_rates_history
  WHERE fecha_inicio <= DATE '{AS_OF_DAY}' AND (fecha_fin IS NULL OR DATE '{AS_OF_DAY}' < fecha_fin))
WHERE rn = 1
"""


def history_to_current(spark: SparkSession, folder: str) -> DataFrame:
    """Newest open version of every id."""
    return hist.to_current(_history(spark, folder))


HISTORY_TO_CURRENT_SQL = """
SELECT id, id_scd2, casa, moneda, compra, venta, fecha_inicio FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fecha_inicio DESC, id_scd2 DESC) AS rn
  FROM dim_rates_history WHERE es_actual)
WHERE rn = 1
"""


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Open and closed version counts per id and its newest open version."""
    return hist.version_counts(_history(spark, folder))


CURRENT_VERSIONS_SQL = """
SELECT id, count(*) FILTER (WHERE es_actual) AS open_versions,
       count(*) FILTER (WHERE NOT es_actual) AS closed_versions,
       arg_max(id_scd2, (fecha_inicio, id_scd2)) FILTER (WHERE es_actual) AS newest_open_id_scd2
FROM dim_rates_history GROUP BY id
"""


def dimension_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where the latest-value dimension and the open history disagree."""
    return hist.reconcile(_current(spark, folder), _history(spark, folder))


DIMENSION_RECONCILE_SQL = """
WITH h AS (SELECT id, count(*) FILTER (WHERE es_actual) AS open_versions,
                  arg_max(venta, (fecha_inicio, id_scd2)) FILTER (WHERE es_actual) AS history_venta
           FROM dim_rates_history GROUP BY id),
j AS (SELECT coalesce(c.id, h.id) AS id, c.id IS NOT NULL AS in_current, h.id IS NOT NULL AS in_history,
             coalesce(h.open_versions, 0) AS open_versions, c.venta AS current_venta, h.history_venta
      FROM dim_rates_current c FULL OUTER JOIN h ON c.id = h.id)
SELECT * FROM j
WHERE NOT in_current OR NOT in_history OR open_versions <> 1 OR current_venta IS DISTINCT FROM history_venta
"""


def history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Broken versions of the history dimension, one row per problem."""
    return hist.integrity(_history(spark, folder))


HISTORY_INTEGRITY_SQL = """
WITH o AS (SELECT *,
             lag(venta) OVER w AS prev_venta, lag(id_scd2) OVER w AS prev_key,
             lead(fecha_inicio) OVER w AS next_start, lead(id_scd2) OVER w AS next_key,
             row_number() OVER (PARTITION BY id, es_actual ORDER BY fecha_inicio DESC, id_scd2 DESC) AS open_rank
           FROM dim_rates_history WINDOW w AS (PARTITION BY id ORDER BY fecha_inicio, id_scd2))
SELECT id, id_scd2, 'extra_open' AS problem FROM o WHERE es_actual AND open_rank > 1
UNION ALL SELECT id, id_scd2, 'open_with_end' FROM o WHERE es_actual AND fecha_fin IS NOT NULL
UNION ALL SELECT id, id_scd2, 'closed_without_end' FROM o WHERE NOT es_actual AND fecha_fin IS NULL
UNION ALL SELECT id, id_scd2, 'inverted' FROM o WHERE fecha_fin < fecha_inicio
UNION ALL SELECT id, id_scd2, 'not_abutting' FROM o
          WHERE fecha_fin IS NOT NULL AND next_key IS NOT NULL AND next_start <> fecha_fin
UNION ALL SELECT id, id_scd2, 'repeat_price' FROM o
          WHERE prev_key IS NOT NULL AND prev_venta IS NOT DISTINCT FROM venta
"""


def scd2_repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """History rewritten to abutting versions, real changes only, one open version per id."""
    return _published(hist.repair(_history(spark, folder)), "scd2-repair", SCD2_SCHEMA, SCD2_COLUMNS)


SCD2_REPAIR_HISTORY_SQL = """
WITH o AS (SELECT *, lag(venta) OVER (PARTITION BY id ORDER BY fecha_inicio, id_scd2) AS pv,
                  row_number() OVER (PARTITION BY id ORDER BY fecha_inicio, id_scd2) AS rn
           FROM dim_rates_history),
k AS (SELECT * FROM o WHERE rn = 1 OR pv IS DISTINCT FROM venta),
n AS (SELECT *, lead(fecha_inicio) OVER (PARTITION BY id ORDER BY fecha_inicio, id_scd2) AS nf,
             lead(id_scd2) OVER (PARTITION BY id ORDER BY fecha_inicio, id_scd2) AS nk FROM k)
SELECT id_scd2, id, casa, moneda, compra, venta, fecha_inicio, nf AS fecha_fin, nk IS NULL AS es_actual FROM n
"""


def rate_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """For every staged row, the history version valid on its date."""
    return hist.rate_as_of_date(_staged(spark, folder), _history(spark, folder))


RATE_AS_OF_DATE_SQL = """
WITH v AS (SELECT s.run_id, s.id, s.fecha, s.venta AS staged_venta, h.id_scd2, h.venta AS version_venta,
                  row_number() OVER (PARTITION BY s.rowid ORDER BY h.fecha_inicio DESC, h.id_scd2 DESC) AS rn
           FROM (SELECT *, row_number() OVER () AS rowid FROM staged_quotes WHERE id IS NOT NULL) s
           LEFT JOIN dim_rates_history h
             ON s.id = h.id AND h.fecha_inicio <= s.fecha AND (h.fecha_fin IS NULL OR s.fecha < h.fecha_fin))
SELECT run_id, id, fecha, staged_venta, id_scd2, version_venta FROM v WHERE rn = 1
"""


# --- history dimension: one run -----------------------------------------

def match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the last run paired with every version of their id."""
    return hist.match_keys(_run(spark, folder), _history(spark, folder))


MATCH_KEYS_SQL = _LAST_RUN_SQL + """
SELECT r.id, h.id_scd2, r.venta AS staged_venta, h.venta AS version_venta, h.es_actual
FROM run r JOIN dim_rates_history h ON r.id = h.id
"""


def new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the last run with no history version."""
    return hist.new_keys(_run(spark, folder), _history(spark, folder))


NEW_KEYS_SQL = _LAST_RUN_SQL + """
SELECT id, count(*) AS rows FROM run WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM dim_rates_history)
GROUP BY id
"""


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the last run paired with open versions whose sell price differs."""
    return hist.changed_rows(_run(spark, folder), _history(spark, folder))


CHANGED_ROWS_SQL = _LAST_RUN_SQL + """
SELECT r.id, h.id_scd2, r.venta AS staged_venta, h.venta AS version_venta
FROM run r JOIN dim_rates_history h ON r.id = h.id
WHERE h.es_actual AND r.venta <> h.venta
"""


def history_join(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the last run paired with closed versions whose sell price differs."""
    return hist.history_join(_run(spark, folder), _history(spark, folder))


HISTORY_JOIN_SQL = _LAST_RUN_SQL + """
SELECT r.id, h.id_scd2, r.venta AS staged_venta, h.venta AS closed_venta
FROM run r JOIN dim_rates_history h ON r.id = h.id
WHERE NOT h.es_actual AND r.venta <> h.venta
"""


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New surrogate keys for the last run's unseen ids."""
    return scd2.surrogate_keys(_history(spark, folder), _run(spark, folder))


SURROGATE_KEYS_SQL = _LAST_RUN_SQL + """
, unseen AS (SELECT DISTINCT id FROM run WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM dim_rates_history))
SELECT id, (SELECT coalesce(max(id_scd2), 0) FROM dim_rates_history) + row_number() OVER (ORDER BY id) AS id_scd2
FROM unseen
"""


def scd2_close_and_seed(spark: SparkSession, folder: str) -> DataFrame:
    """First literal step for the last run: close changed open versions, seed unseen ids."""
    run = staging.valid_rows(_run(spark, folder))
    return scd2.close_and_seed(_history(spark, folder), run).select(*SCD2_COLUMNS)


def scd2_literal_load(spark: SparkSession, folder: str) -> DataFrame:
    """Both literal steps for the last run, published as one load."""
    run = staging.valid_rows(_run(spark, folder))
    loaded = scd2.literal_load(_history(spark, folder), run)
    return _published(loaded, "scd2-literal", SCD2_SCHEMA, SCD2_COLUMNS)


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Correct history merge of the last run, published atomically."""
    run = staging.valid_rows(_run(spark, folder))
    return _published(scd2.merge(_history(spark, folder), run), "scd2-merge", SCD2_SCHEMA, SCD2_COLUMNS)


def scd2_merge_by_business_key(spark: SparkSession, folder: str) -> DataFrame:
    """Correct history merge of the last run matched on (casa, moneda)."""
    keys = ["casa", "moneda"]
    run = staging.valid_rows(_run(spark, folder), keys=keys)
    merged = scd2.merge(_history(spark, folder), run, keys=keys)
    return _published(merged, "scd2-merge-bk", SCD2_SCHEMA, SCD2_COLUMNS)


def load_scd2_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every staged run applied in run order to the history with the correct merge."""
    return loads.load_scd2_runs(spark, _staged(spark, folder), _history(spark, folder), workspace(spark, "scd2-runs", target))


def scd2_literal_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The literal two-step load applied run after run, as repeated scheduled runs would."""
    return loads.literal_replay(spark, _staged(spark, folder), _history(spark, folder), workspace(spark, "scd2-replay"))


def rejected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load log of the staged runs that validation refuses, with their violations."""
    return staging.rejected_runs(_staged(spark, folder))


REJECTED_RUNS_SQL = """
WITH k AS (SELECT run_id, id, count(*) AS n, max(length(casa)) AS cl, max(length(moneda)) AS ml
           FROM staged_quotes GROUP BY run_id, id),
c AS (SELECT run_id, coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS null_keys,
             count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS repeated_keys,
             coalesce(max(cl), 0) AS max_casa_length, coalesce(max(ml), 0) AS max_moneda_length
      FROM k GROUP BY run_id)
SELECT run_id, null_keys, repeated_keys, max_casa_length, max_moneda_length,
       concat_ws(',', CASE WHEN null_keys > 0 THEN 'null_key' END, CASE WHEN repeated_keys > 0 THEN 'repeated_key' END,
                 CASE WHEN max_casa_length > 50 THEN 'casa_too_long' END,
                 CASE WHEN max_moneda_length > 50 THEN 'moneda_too_long' END) AS violations
FROM c WHERE null_keys > 0 OR repeated_keys > 0 OR max_casa_length > 50 OR max_moneda_length > 50
"""


# Reference SQL for the single-run history loads.  New surrogate keys are
# numbered above the largest existing key in id order (then by the closed
# version they reopen), one valid choice of the order the loads leave open.
_NEXT_KEY_SQL = "(SELECT coalesce(max(id_scd2), 0) FROM dim_rates_history)"

SCD2_CLOSE_AND_SEED_SQL = _LAST_RUN_SQL + f"""
, closed AS (
  SELECT h.id_scd2, h.id, h.casa, h.moneda, h.compra, h.venta, h.fecha_inicio,
         CASE WHEN h.es_actual AND r.venta <> h.venta THEN CAST(r.run_ts AS DATE) ELSE h.fecha_fin END AS fecha_fin,
         CASE WHEN h.es_actual AND r.venta <> h.venta THEN false ELSE h.es_actual END AS es_actual
  FROM dim_rates_history h LEFT JOIN good_run r ON h.id = r.id),
seeded AS (
  SELECT {_NEXT_KEY_SQL} + row_number() OVER (ORDER BY r.id) AS id_scd2, r.id, r.casa, r.moneda, r.compra, r.venta,
         r.fecha AS fecha_inicio, CAST(NULL AS DATE) AS fecha_fin, true AS es_actual
  FROM good_run r WHERE r.id NOT IN (SELECT id FROM dim_rates_history))
SELECT * FROM closed UNION ALL SELECT * FROM seeded
"""

SCD2_LITERAL_LOAD_SQL = SCD2_CLOSE_AND_SEED_SQL.replace(
    "SELECT * FROM closed UNION ALL SELECT * FROM seeded",
    """, step_one AS (SELECT * FROM closed UNION ALL SELECT * FROM seeded),
reopened AS (
  SELECT (SELECT max(id_scd2) FROM step_one) + row_number() OVER (ORDER BY r.id, c.id_scd2) AS id_scd2,
         r.id, r.casa, r.moneda, r.compra, r.venta, CAST(r.run_ts AS DATE) AS fecha_inicio,
         CAST(NULL AS DATE) AS fecha_fin, true AS es_actual
  FROM good_run r JOIN step_one c ON r.id = c.id
  WHERE NOT c.es_actual AND r.venta <> c.venta)
SELECT * FROM step_one UNION ALL SELECT * FROM reopened""")

SCD2_MERGE_SQL = _LAST_RUN_SQL + f"""
, newest AS (
  SELECT id, fecha_inicio AS v_start, venta AS v_venta FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fecha_inicio DESC, id_scd2 DESC) AS rn
    FROM dim_rates_history WHERE es_actual) WHERE rn = 1),
decided AS (
  SELECT r.*, CASE WHEN n.id IS NULL THEN 'open'
                   WHEN r.fecha < n.v_start THEN 'ignore'
                   WHEN r.venta IS DISTINCT FROM n.v_venta THEN 'change' ELSE 'same' END AS action
  FROM good_run r LEFT JOIN newest n ON r.id = n.id),
updated AS (
  SELECT h.id_scd2, h.id, h.casa, h.moneda, h.compra, h.venta, h.fecha_inicio,
         CASE WHEN h.es_actual AND d.id IS NOT NULL THEN d.fecha ELSE h.fecha_fin END AS fecha_fin,
         CASE WHEN d.id IS NOT NULL THEN false ELSE h.es_actual END AS es_actual
  FROM dim_rates_history h LEFT JOIN (SELECT * FROM decided WHERE action = 'change') d ON h.id = d.id),
opened AS (
  SELECT {_NEXT_KEY_SQL} + row_number() OVER (ORDER BY id) AS id_scd2, id, casa, moneda, compra, venta,
         fecha AS fecha_inicio, CAST(NULL AS DATE) AS fecha_fin, true AS es_actual
  FROM decided WHERE action IN ('open', 'change'))
SELECT * FROM updated UNION ALL SELECT * FROM opened
"""


def scd2_history_by_id(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every id's price history from stored versions and all staged runs, in order of source date.

    Refused runs are left out whole and listed with their violations in ``rejected`` under the target.
    """
    staged = _staged(spark, folder)
    staging.rejected_runs(staged).write.mode("overwrite").parquet(f"{workspace(spark, 'history-by-id', target)}/rejected")
    return scd2.rebuild_by_id(_history(spark, folder), staging.valid_rows(staged))


SCD2_HISTORY_BY_ID_SQL = """
WITH refused AS (SELECT run_id FROM staged_quotes GROUP BY run_id
                 HAVING count(*) <> count(DISTINCT id) OR max(length(casa)) > 50 OR max(length(moneda)) > 50),
seen AS (SELECT id, casa, moneda, compra, venta, fecha_inicio, 0 AS staged, id_scd2, NULL AS hora, NULL AS run_ts, NULL AS run_id
         FROM dim_rates_history
         UNION ALL
         SELECT id, casa, moneda, compra, venta, fecha, 1, NULL, hora, run_ts, run_id FROM staged_quotes
         WHERE run_id NOT IN (SELECT run_id FROM refused)),
ranked AS (SELECT *, row_number() OVER w AS place, lag(venta) OVER w AS before FROM seen
           WINDOW w AS (PARTITION BY id ORDER BY fecha_inicio, staged, id_scd2, hora, run_ts, run_id)),
starts AS (SELECT *, row_number() OVER w AS version, lead(fecha_inicio) OVER w AS fecha_fin FROM ranked
           WHERE place = 1 OR venta IS DISTINCT FROM before WINDOW w AS (PARTITION BY id ORDER BY place))
SELECT id, CAST(version AS INTEGER) AS version, casa, moneda, compra, venta, fecha_inicio, fecha_fin, fecha_fin IS NULL AS es_actual
FROM starts
"""
