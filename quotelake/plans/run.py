"""One scheduled run of the whole pipeline, one plan per layer.

Fetch every feed (landed once), land the valid quotes in bronze beside the
quotes landed before, build silver (newest quote per feed and key), stage
the newest quote per key of each target dimension, and load the latest-value
and history dimensions.  Dimensions are matched on the business key (casa,
moneda) and keep their ids.  Quotes that the warehouse would refuse are listed
in a table of their own.  Returns one row per written table with its row count.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bronze as bronze_ops
from quotelake.operators import targets
from quotelake.operators.numbering import dense_number
from quotelake.plans.ingest import fetch_feeds
from quotelake.plans.workspace import workspace
from quotelake.session import materialize
from quotelake.sources import http, lake, responses, warehouse
from quotelake.tables import (
    BRONZE_QUOTES, DIM_RATES_CURRENT, DIM_RATES_HISTORY, RATE_FEEDS, RESPONSE_SCHEMA, SCD1_COLUMNS,
    SCD2_COLUMNS, read_table,
)

def full_feed_run(spark: SparkSession, folder: str, transport: http.Transport | None = None,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Run fetch, bronze, silver and both dimension loads once."""
    out = workspace(spark, "run")
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    feeds = read_table(spark, folder, RATE_FEEDS)

    # fetch_feeds lands the answers once, so reading them twice fetches nothing again
    answers = fetch_feeds(spark, folder, transport)
    answers = answers.select(*[f.name for f in RESPONSE_SCHEMA.fields])
    lake.write_quarantine(responses.quarantine(answers), os.path.join(out, "quarantine"))
    lake.write_bronze(responses.valid_quotes(answers), os.path.join(out, "bronze"))

    earlier = read_table(spark, folder, BRONZE_QUOTES)
    next_seq = earlier.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_n"))
    fresh = dense_number(lake.read_landed(spark, os.path.join(out, "bronze")), [], ["response_id", "pos"], out="_k")
    landed = (fresh.crossJoin(F.broadcast(next_seq)).withColumn("seq", F.col("_n") + F.col("_k"))
              .select("seq", "feed", "casa", "moneda", "nombre", "compra", "venta", "fechaActualizacion", "fecha",
                      "hora"))
    bronze = earlier.select(*landed.columns).unionByName(landed)

    silver = bronze_ops.bronze_to_silver(bronze)
    lake.write_silver(silver, os.path.join(out, "silver"))
    silver = lake.read_silver(spark, os.path.join(out, "silver"))

    before, history = read_table(spark, folder, DIM_RATES_CURRENT), read_table(spark, folder, DIM_RATES_HISTORY)
    targets.refused_quotes(bronze).write.parquet(os.path.join(out, "refused"))
    staged = materialize(targets.with_new_ids(targets.newest_quotes(bronze, feeds, run_ts), before, history))
    warehouse.publish(targets.load_current(before, staged).select(*SCD1_COLUMNS), os.path.join(out, "dim_rates_current"))
    warehouse.publish(targets.load_history(history, staged).select(*SCD2_COLUMNS), os.path.join(out, "dim_rates_history"))

    written = {
        "responses": answers,
        "quarantine": lake.read_quarantine(spark, os.path.join(out, "quarantine")),
        "silver": silver,
        "refused": spark.read.parquet(os.path.join(out, "refused")),
        "dim_rates_current": warehouse.read_current(spark, os.path.join(out, "dim_rates_current")),
        "dim_rates_history": warehouse.read_current(spark, os.path.join(out, "dim_rates_history")),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in written.items()]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result
