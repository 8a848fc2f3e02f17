"""Jobs over the bronze quote log: copies, numbering, silver, market views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import bronze as ops
from quotelake.operators import bitemporal, market, rates, targets
from quotelake.plans.workspace import workspace
from quotelake.sources import lake
from quotelake.tables import BRONZE_QUOTES, RATE_FEEDS, read_table


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE_QUOTES)


def bronze_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze without landed copies: one row per ``seq``."""
    return ops.dedupe(_bronze(spark, folder))


BRONZE_DEDUPE_SQL = """
SELECT DISTINCT ON (seq) * FROM bronze_quotes ORDER BY seq
"""


def bronze_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct quotes per feed and source date."""
    return ops.row_counts(_bronze(spark, folder))


BRONZE_ROW_COUNTS_SQL = """
SELECT feed, fecha, count(*) AS row_count, count(DISTINCT seq) AS quote_count
FROM bronze_quotes GROUP BY feed, fecha
"""


def select_and_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Silver columns of every bronze row with missing prices filled with 0.0."""
    return ops.select_and_fill(_bronze(spark, folder))


SELECT_AND_FILL_SQL = """
SELECT seq, feed, casa, moneda,
       CASE WHEN compra IS NULL OR isnan(compra) THEN 0.0 ELSE compra END AS compra,
       CASE WHEN venta IS NULL OR isnan(venta) THEN 0.0 ELSE venta END AS venta,
       fecha, hora
FROM bronze_quotes
"""


def sequential_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 1..N numbering of each feed's bronze rows in landing order."""
    return ops.sequential_ids(_bronze(spark, folder))


SEQUENTIAL_IDS_SQL = """
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY seq) AS id, seq FROM bronze_quotes
"""


def tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each configured feed's last ``tail_rows`` bronze rows with their numbers."""
    return ops.tail_rows(_bronze(spark, folder), read_table(spark, folder, RATE_FEEDS))


TAIL_ROWS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY seq) AS id,
         count(*) OVER (PARTITION BY feed) AS n
  FROM bronze_quotes)
SELECT b.feed, b.id, b.seq, b.casa, b.moneda,
       CASE WHEN b.compra IS NULL OR isnan(b.compra) THEN 0.0 ELSE b.compra END AS compra,
       CASE WHEN b.venta IS NULL OR isnan(b.venta) THEN 0.0 ELSE b.venta END AS venta,
       CAST(b.fecha AS TIMESTAMP) AS fecha, b.hora
FROM numbered b JOIN rate_feeds f ON b.feed = f.feed
WHERE b.id > b.n - f.tail_rows
"""


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest landed quote of every (casa, moneda) across feeds."""
    return ops.latest_per_key(_bronze(spark, folder))


LATEST_PER_KEY_SQL = """
SELECT casa, moneda, seq, feed, compra, venta, fechaActualizacion, fecha, hora FROM (
  SELECT *, row_number() OVER (PARTITION BY casa, moneda ORDER BY fechaActualizacion DESC, seq DESC) AS rn
  FROM bronze_quotes) WHERE rn = 1
"""


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver: newest quote per feed and key with its row number, written per feed and read back."""
    silver = ops.bronze_to_silver(lake.read_bronze(spark, lake.bronze_location(folder)))
    out = workspace(spark, "silver")
    lake.write_silver(silver, out)
    return lake.read_silver(spark, out)


BRONZE_TO_SILVER_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY seq) AS id FROM bronze_quotes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, casa, moneda
                               ORDER BY fechaActualizacion DESC, seq DESC, id DESC) AS rn
  FROM numbered)
SELECT feed, id, casa, moneda,
       CASE WHEN compra IS NULL OR isnan(compra) THEN 0.0 ELSE compra END AS compra,
       CASE WHEN venta IS NULL OR isnan(venta) THEN 0.0 ELSE venta END AS venta,
       CAST(fecha AS TIMESTAMP) AS fecha, hora
FROM ranked WHERE rn = 1
"""


def daily_close_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low and close sell price per quote type and currency."""
    return market.daily_close_rates(_bronze(spark, folder))


DAILY_CLOSE_RATES_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) * FROM bronze_quotes ORDER BY seq),
p AS (SELECT *, venta IS NOT NULL AND NOT isnan(venta) AS priced FROM q)
SELECT casa, moneda, fecha,
       arg_min(venta, (fechaActualizacion, seq)) FILTER (WHERE priced) AS open_venta,
       max(venta) FILTER (WHERE priced) AS high_venta,
       min(venta) FILTER (WHERE priced) AS low_venta,
       arg_max(venta, (fechaActualizacion, seq)) FILTER (WHERE priced) AS close_venta,
       count(*) AS quotes
FROM p GROUP BY casa, moneda, fecha
"""


def quote_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes whose filled sell price differs from the previous quote of their key."""
    return market.quote_changes(_bronze(spark, folder))


QUOTE_CHANGES_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) seq, casa, moneda, fechaActualizacion,
                  CASE WHEN venta IS NULL OR isnan(venta) THEN 0.0 ELSE venta END AS venta
           FROM bronze_quotes ORDER BY seq),
l AS (SELECT *, lag(venta) OVER (PARTITION BY casa, moneda ORDER BY fechaActualizacion, seq) AS prev_venta,
             row_number() OVER (PARTITION BY casa, moneda ORDER BY fechaActualizacion, seq) AS rn
      FROM q)
SELECT seq, casa, moneda, fechaActualizacion, venta, prev_venta FROM l
WHERE rn = 1 OR venta <> prev_venta
"""


def late_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes that landed after a newer quote of their key."""
    return market.late_quotes(_bronze(spark, folder))


LATE_QUOTES_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) * FROM bronze_quotes ORDER BY seq),
m AS (SELECT *, max(fechaActualizacion) OVER (PARTITION BY casa, moneda ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM q)
SELECT seq, feed, casa, moneda, fechaActualizacion, landed_at, newest_before FROM m
WHERE newest_before > fechaActualizacion
"""


def busiest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty (casa, moneda) keys with the most landed quotes."""
    return market.busiest_keys(_bronze(spark, folder))


BUSIEST_KEYS_SQL = """
WITH c AS (SELECT casa, moneda, count(DISTINCT seq) AS quotes FROM bronze_quotes GROUP BY casa, moneda)
SELECT CAST(row_number() OVER (ORDER BY quotes DESC, casa ASC NULLS LAST, moneda ASC NULLS LAST) AS INTEGER) AS rank,
       casa, moneda, quotes
FROM c ORDER BY rank LIMIT 20
"""


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct (casa, moneda) keys per feed and day."""
    return market.approx_distinct_keys(_bronze(spark, folder))


def approx_venta_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p90 sell price per key."""
    return market.approx_venta_quantiles(_bronze(spark, folder))


def key_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Quote-type names that differ only in case or surrounding blanks."""
    return market.key_text_variants(_bronze(spark, folder))


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-price history of every key rebuilt in one pass from bronze."""
    return market.price_history(_bronze(spark, folder))


SCD2_HISTORY_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) seq, casa, moneda, fechaActualizacion, fecha,
                  CASE WHEN compra IS NULL OR isnan(compra) THEN 0.0 ELSE compra END AS compra,
                  CASE WHEN venta IS NULL OR isnan(venta) THEN 0.0 ELSE venta END AS venta
           FROM bronze_quotes ORDER BY seq),
l AS (SELECT *, lag(venta) OVER (PARTITION BY casa, moneda ORDER BY fechaActualizacion, seq) AS pv FROM q),
s AS (SELECT * FROM l WHERE pv IS NULL OR pv <> venta),
v AS (SELECT *, row_number() OVER (PARTITION BY casa, moneda ORDER BY fechaActualizacion, seq) AS version,
             lead(fecha) OVER (PARTITION BY casa, moneda ORDER BY fechaActualizacion, seq) AS fecha_fin
      FROM s)
SELECT casa, moneda, CAST(version AS INTEGER) AS version, compra, venta, fecha AS fecha_inicio, fecha_fin,
       fecha_fin IS NULL AS es_actual
FROM v
"""


def monthly_average_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted average and closing price per quote type, currency and month."""
    return rates.monthly_average_rates(_bronze(spark, folder))


# Priced quotes, copies once, with the quote type in place of the name as written.
_TYPED_QUOTES_SQL = """
typed AS (SELECT DISTINCT ON (seq) seq, feed, moneda, fecha, fechaActualizacion, venta,
                 lower(regexp_replace(casa, '^[\\s\\x0B\\x{85}\\p{Z}]+|[\\s\\x0B\\x{85}\\p{Z}]+$', '', 'g')) AS casa
          FROM bronze_quotes WHERE venta IS NOT NULL AND NOT isnan(venta) ORDER BY seq)
"""

MONTHLY_AVERAGE_RATES_SQL = f"""
WITH {_TYPED_QUOTES_SQL},
held AS (SELECT *, fechaActualizacion AS a, coalesce(lead(fechaActualizacion) OVER (
                PARTITION BY casa, moneda ORDER BY fechaActualizacion, seq),
                (SELECT max(fechaActualizacion) FROM bronze_quotes)) AS b FROM typed),
months AS (SELECT *, unnest(generate_series(date_trunc('month', a AT TIME ZONE 'UTC'), b AT TIME ZONE 'UTC', INTERVAL 1 MONTH)) AS m
           FROM held),
parts AS (SELECT *, epoch_us(least(b AT TIME ZONE 'UTC', m + INTERVAL 1 MONTH)) - epoch_us(greatest(a AT TIME ZONE 'UTC', m)) AS held_us
          FROM months)
SELECT casa, moneda, CAST(m AS DATE) AS month, round(sum(venta * held_us) / sum(held_us), 6) AS avg_venta,
       sum(held_us) / 3.6e9 AS hours_held, last(venta ORDER BY a, seq) FILTER (WHERE held_us > 0) AS close_venta,
       count(*) FILTER (WHERE a AT TIME ZONE 'UTC' >= m) AS quotes
FROM parts GROUP BY casa, moneda, m HAVING sum(held_us) > 0
"""


def official_rate_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gap between each quote type's price and the official one."""
    return rates.official_rate_gap(_bronze(spark, folder))


OFFICIAL_RATE_GAP_SQL = f"""
WITH {_TYPED_QUOTES_SQL},
daily AS (SELECT casa, moneda, fecha, last(venta ORDER BY fechaActualizacion, seq) AS venta FROM typed GROUP BY ALL)
SELECT d.casa, d.moneda, d.fecha, d.venta, o.venta AS official_venta, o.fecha AS official_fecha,
       CASE WHEN o.venta <> 0 THEN (d.venta / o.venta - 1) * 100 END AS gap_pct
FROM daily d ASOF LEFT JOIN (SELECT * FROM daily WHERE casa = 'official') o ON d.moneda = o.moneda AND d.fecha >= o.fecha
WHERE d.casa IS DISTINCT FROM 'official'
"""


def close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closing prices that changed after noon of the next day, because quotes landed late."""
    return rates.close_restatements(_bronze(spark, folder))


CLOSE_RESTATEMENTS_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) *, landed_at AT TIME ZONE 'UTC' < fecha + INTERVAL 36 HOUR AS in_time
           FROM bronze_quotes WHERE venta IS NOT NULL AND NOT isnan(venta) ORDER BY seq)
SELECT casa, moneda, fecha, last(venta ORDER BY fechaActualizacion, seq) FILTER (WHERE in_time) AS published_venta,
       last(venta ORDER BY fechaActualizacion, seq) AS final_venta, count(*) FILTER (WHERE NOT in_time) AS late_quotes,
       last(landed_at ORDER BY fechaActualizacion, seq) AS settled_at
FROM q GROUP BY casa, moneda, fecha HAVING published_venta IS DISTINCT FROM final_venta
"""


def bitemporal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Which sell price was valid at any time, as known at any other time."""
    return bitemporal.bitemporal_rates(_bronze(spark, folder))


BITEMPORAL_RATES_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) casa, moneda, seq, venta, fechaActualizacion AS t, landed_at AS k
           FROM bronze_quotes WHERE venta IS NOT NULL AND NOT isnan(venta) ORDER BY seq),
ends AS (SELECT casa, moneda, seq, venta, t, k, NULL AS e FROM q
         UNION ALL
         SELECT a.casa, a.moneda, a.seq, a.venta, a.t, greatest(a.k, b.k), b.t
         FROM q a JOIN q b ON a.casa IS NOT DISTINCT FROM b.casa AND a.moneda IS NOT DISTINCT FROM b.moneda
              AND (b.t > a.t OR (b.t = a.t AND b.seq > a.seq))),
known AS (SELECT casa, moneda, seq, venta, t, k, min(e) OVER (PARTITION BY seq ORDER BY k) AS e FROM ends),
spans AS (SELECT casa, moneda, seq, venta, t, e, min(k) AS k FROM known GROUP BY ALL),
closed AS (SELECT *, lead(k) OVER (PARTITION BY seq ORDER BY k) AS until FROM spans)
SELECT casa, moneda, seq, venta, t AS valid_from, e AS valid_to, k AS known_from, until AS known_to
FROM closed WHERE e IS NULL OR e > t
"""


def feed_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """How long and by how much the sell prices of two feeds differed for the same quote type and currency."""
    return rates.feed_disagreement(_bronze(spark, folder))


FEED_DISAGREEMENT_SQL = f"""
WITH {_TYPED_QUOTES_SQL},
held AS (SELECT *, epoch_us(fechaActualizacion) AS a, epoch_us(coalesce(lead(fechaActualizacion) OVER (
                PARTITION BY casa, moneda, feed ORDER BY fechaActualizacion, seq),
                (SELECT max(fechaActualizacion) FROM bronze_quotes))) AS b FROM typed),
shared AS (SELECT x.casa, x.moneda, x.feed AS feed_a, y.feed AS feed_b, least(x.b, y.b) - greatest(x.a, y.a) AS us,
                x.venta <> y.venta AS differ, abs(x.venta - y.venta) AS gap
         FROM held x JOIN held y ON x.casa IS NOT DISTINCT FROM y.casa AND x.moneda IS NOT DISTINCT FROM y.moneda
              AND x.feed < y.feed AND x.a < y.b AND y.a < x.b AND x.a < x.b AND y.a < y.b)
SELECT casa, moneda, feed_a, feed_b, sum(us) / 3.6e9 AS hours_both, coalesce(sum(us) FILTER (WHERE differ), 0) / 3.6e9 AS hours_differ,
       max(gap) AS max_gap
FROM shared GROUP BY ALL
"""


def refused_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed quotes whose text no dimension can hold, with the reason."""
    return targets.refused_quotes(_bronze(spark, folder))


REFUSED_QUOTES_SQL = """
SELECT DISTINCT ON (seq) seq, feed, casa, moneda, compra, venta, fechaActualizacion,
       CASE WHEN length(casa) > 50 THEN 'casa_too_long' ELSE 'moneda_too_long' END AS reason
FROM bronze_quotes WHERE length(casa) > 50 OR length(moneda) > 50 ORDER BY seq
"""
