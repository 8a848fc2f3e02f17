"""What daily runs over a quote lake leave in two dimensions, for many days in one pass.

Every UTC day of fetches is one run.  A run loads the newest quote of each key
(feed, quote type, currency) that its feed's landing mode leaves in the lake: of
the feed's latest pull (full), of what ever advanced the key's update time
(incremental), or of everything fetched so far (snapshot).  A run that finds the
same newest quote as the one before changes nothing, so only the days on which it
changes are looked at: at most one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import fill_price
from quotelake.functions.text import too_long
from quotelake.functions.timeparts import utc_date
from quotelake.operators import extract
from quotelake.operators.ordered import KEY, key_struct
from quotelake.tables import TEXT_WIDTH

RUN_KEY = ["feed", "casa", "moneda"]
DIMENSION = "feed string, casa string, moneda string, compra double, venta double, fecha_inicio date, fecha_fin date, es_actual boolean"
DIMENSION_COLUMNS = ["feed", "casa", "moneda", "compra", "venta", "fecha_inicio", "fecha_fin", "es_actual"]
QUOTE = ["fechaActualizacion", "fetched_at", "response_id", "pos", "compra", "venta", "fecha"]


def landed_quotes(quotes: DataFrame, newest: DataFrame) -> DataFrame:
    """The quotes that enter the lake, by the ``mode`` of their feed.

    ``newest`` holds the newest landed quote of every key of earlier runs, from
    which incremental feeds continue.  Of a full feed's pulls the last one of
    each day lands.
    """
    def of(mode: str) -> DataFrame:
        return quotes.where(F.col("mode") == mode)

    full = of("full")
    last = full.groupBy("feed", "run_date").agg(F.max(F.struct(*extract.PULL_ORDER)).alias("_last"))
    last = last.select("feed", "run_date", F.col("_last.response_id").alias("response_id"))
    return (full.join(last, ["feed", "run_date", "response_id"], "left_semi").select(*quotes.columns)
            .unionByName(extract.incremental_append(of("incremental"), newest)).unionByName(of("snapshot")))


def daily_newest(landed: DataFrame, newest: DataFrame) -> DataFrame:
    """Per key and run the quote that the run loads, where it is another one than before."""
    days = (landed.groupBy(*RUN_KEY, "mode", "target", "run_date").agg(F.max(F.struct(*QUOTE)).alias("quote"))
            .withColumn(KEY, key_struct(RUN_KEY)))
    before = newest.select(key_struct(RUN_KEY).alias(KEY), F.struct(*QUOTE).alias("_landed"))
    earlier = Window.partitionBy(KEY).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.join(before, KEY, "left").withColumn("_before", F.greatest(F.max("quote").over(earlier), F.col("_landed")))
    advances = (F.col("mode") == "full") | F.col("_before").isNull() | (F.col("quote") > F.col("_before"))
    return known.where(advances).drop(KEY, "_landed", "_before")


def newest_landed(newest: DataFrame, days: DataFrame) -> DataFrame:
    """The newest quote of every key after the runs of ``days``."""
    fresh = days.select(*RUN_KEY, *[F.col(f"quote.{c}").alias(c) for c in QUOTE])
    merged = newest.unionByName(fresh).groupBy(*RUN_KEY).agg(F.max(F.struct(*QUOTE)).alias("quote"))
    return merged.select(*RUN_KEY, *[F.col(f"quote.{c}").alias(c) for c in QUOTE])


def refusal() -> Column:
    """Why the dimensions refuse a quote, or null."""
    return F.when(too_long("casa", TEXT_WIDTH), F.lit("casa_too_long")).when(too_long("moneda", TEXT_WIDTH), F.lit("moneda_too_long"))


def _loads(days: DataFrame, target: str) -> DataFrame:
    return days.where((F.col("target") == target) & refusal().isNull()).select(
        *RUN_KEY, "run_date", fill_price("quote.compra").alias("compra"), fill_price("quote.venta").alias("venta"), F.col("quote.fecha").alias("fecha"))


def load_latest(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """One row per key, as the last run that found a new quote wrote it."""
    last = _loads(days, "scd1").groupBy(*RUN_KEY).agg(F.max(F.struct("run_date", "compra", "venta", "fecha")).alias("_l"))
    loaded = last.select(*RUN_KEY, "_l.compra", "_l.venta", F.col("_l.fecha").alias("fecha_inicio"),
                         F.lit(None).cast("date").alias("fecha_fin"), F.lit(True).alias("es_actual"))
    keyed = dimension.withColumn(KEY, key_struct(RUN_KEY))
    kept = keyed.join(loaded.select(key_struct(RUN_KEY).alias(KEY)), KEY, "left_anti").drop(KEY)
    return kept.select(*DIMENSION_COLUMNS).unionByName(loaded)


def load_versions(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """A version for every sell price that a run found to differ from the one before.

    A key's first version starts at its quote's own date, later ones at the date
    of the run that opens them.
    """
    opened = dimension.where("es_actual").select(*RUN_KEY, F.lit(None).cast("date").alias("run_date"), "compra", "venta",
                                                 F.col("fecha_inicio").alias("fecha"))
    in_order = Window.partitionBy(*RUN_KEY).orderBy(F.col("run_date").asc_nulls_first())
    seen = opened.unionByName(_loads(days, "scd2")).withColumn("_before", F.lag("venta").over(in_order))
    starts = seen.where("_before is null or _before <> venta").withColumn("fecha_fin", F.lead("run_date").over(in_order))
    start = F.when(F.col("_before").isNull(), F.col("fecha")).otherwise(F.col("run_date"))
    versions = starts.select(*RUN_KEY, "compra", "venta", start.alias("fecha_inicio"), "fecha_fin", F.col("fecha_fin").isNull().alias("es_actual"))
    return dimension.where("not es_actual").select(*DIMENSION_COLUMNS).unionByName(versions)


def with_run_date(responses: DataFrame) -> DataFrame:
    return responses.withColumn("run_date", utc_date("fetched_at"))
