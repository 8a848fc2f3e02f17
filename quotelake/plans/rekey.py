"""Moving the warehouse to lasting ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import rekey
from quotelake.plans.workspace import workspace
from quotelake.sources import warehouse
from quotelake.tables import DIM_RATES_CURRENT, DIM_RATES_HISTORY, read_table


def rekey_warehouse(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Give each quote type and currency one lasting id in both dimensions, and one history; returns all rows of both.

    The map from old ids and names to new ids is published first, then each
    dimension.  A further run on the same ``target`` takes the ids from the map,
    also when the one before stopped halfway.
    """
    root = workspace(spark, "rekeyed", target)
    maps, currents, histories = (os.path.join(root, name) for name in ("id_map", DIM_RATES_CURRENT, DIM_RATES_HISTORY))
    current, history = read_table(spark, folder, DIM_RATES_CURRENT), read_table(spark, folder, DIM_RATES_HISTORY)
    known = warehouse.read_current(spark, maps)
    if known is None:
        known = spark.createDataFrame([], rekey.ID_MAP)
    warehouse.publish(rekey.extend_id_map(known, current, history), maps)
    id_map = warehouse.read_current(spark, maps)
    warehouse.publish(rekey.rekey_current(current, id_map), currents)
    warehouse.publish(rekey.rekey_history(history, id_map), histories)
    newest = warehouse.read_current(spark, currents).select(
        F.lit("current").alias("dimension"), "id", "casa", "moneda", F.lit(1).alias("version"), "compra", "venta",
        F.col("fecha").alias("fecha_inicio"), F.lit(None).cast("date").alias("fecha_fin"), F.lit(True).alias("es_actual"))
    versions = warehouse.read_current(spark, histories).withColumn("dimension", F.lit("history"))
    return newest.unionByName(versions.select(*newest.columns))


# All columns but the new id, whose value is free.
REKEYED_ROWS_SQL = """
WITH names AS (SELECT DISTINCT casa AS old_casa,
                      lower(regexp_replace(casa, '^[\\s\\x0B\\x{85}\\p{Z}]+|[\\s\\x0B\\x{85}\\p{Z}]+$', '', 'g')) AS name
               FROM (SELECT casa FROM dim_rates_current UNION SELECT casa FROM dim_rates_history)),
latest AS (SELECT DISTINCT ON (name, moneda) name, c.* FROM dim_rates_current c JOIN names ON casa IS NOT DISTINCT FROM old_casa
           ORDER BY fecha_actualizacion_dwh DESC, id DESC),
rows AS (SELECT name, h.*, row_number() OVER o AS n, lag(venta) OVER o AS before
         FROM dim_rates_history h JOIN names ON casa IS NOT DISTINCT FROM old_casa
         WINDOW o AS (PARTITION BY name, moneda ORDER BY fecha_inicio, id_scd2)),
starts AS (SELECT *, row_number() OVER o AS version, lead(fecha_inicio) OVER o AS until
           FROM rows WHERE n = 1 OR venta IS DISTINCT FROM before
           WINDOW o AS (PARTITION BY name, moneda ORDER BY fecha_inicio, id_scd2))
SELECT 'current' AS dimension, name AS casa, moneda, 1 AS version, compra, venta, fecha AS fecha_inicio,
       CAST(NULL AS DATE) AS fecha_fin, true AS es_actual FROM latest
UNION ALL
SELECT 'history', name, moneda, version, compra, venta, fecha_inicio, until, until IS NULL FROM starts
"""
