"""Bronze-layer operators: copies, counts, numbering, tails and silver.

Bronze rows carry ``seq`` (landing order); rows with equal ``seq`` are
copies of one landed quote.  Quote order is (``fechaActualizacion``,
``seq``): the source update instant, ties broken by landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import fill_price
from quotelake.operators.numbering import dense_number

QUOTE_KEY = ["casa", "moneda"]
SILVER_COLUMNS = ["feed", "id", "casa", "moneda", "compra", "venta", "fecha", "hora"]


def dedupe(bronze: DataFrame) -> DataFrame:
    """One row per landed quote (distinct ``seq``); equal quotes under other seqs stay."""
    return bronze.dropDuplicates(["seq"])


def row_counts(bronze: DataFrame) -> DataFrame:
    """Rows (copies included) and distinct quotes per feed and source date."""
    return bronze.groupBy("feed", "fecha").agg(F.count(F.lit(1)).alias("row_count"),
                                              F.countDistinct("seq").alias("quote_count"))


def select_and_fill(bronze: DataFrame, fill: float = 0.0) -> DataFrame:
    """Silver projection: missing buy and sell prices become ``fill``; other nulls stay."""
    return bronze.select("seq", "feed", "casa", "moneda",
                         fill_price("compra", fill).alias("compra"),
                         fill_price("venta", fill).alias("venta"), "fecha", "hora")


def sequential_ids(bronze: DataFrame) -> DataFrame:
    """Number each feed's rows 1..N in ``seq`` order; copies get consecutive numbers."""
    return dense_number(bronze.select("feed", "seq"), ["feed"], ["seq"]).select("feed", "id", "seq")


def tail_rows(bronze: DataFrame, feeds: DataFrame, fill: float = 0.0) -> DataFrame:
    """The last ``tail_rows`` rows of each configured feed in ``seq`` order, with their numbers.

    Only the tails are ranked: a per-feed top-k (planned with a partial
    group limit before the shuffle) plus the feed's row count, so the cost
    does not depend on numbering all of bronze.  ``feeds`` is the feed
    configuration table, one row per feed.
    """
    config = feeds.select("feed", "tail_rows")
    max_tail = config.agg(F.max("tail_rows")).first()[0] or 0
    sizes = bronze.groupBy("feed").agg(F.count(F.lit(1)).alias("_n"))
    newest_first = Window.partitionBy("feed").orderBy(F.col("seq").desc())
    ranked = (bronze.withColumn("_rn", F.row_number().over(newest_first))
              .where(F.col("_rn") <= F.lit(max_tail)))
    picked = (ranked.join(F.broadcast(config), "feed").join(sizes, "feed")
              .where(F.col("_rn") <= F.col("tail_rows")))
    return picked.select(
        "feed", (F.col("_n") - F.col("_rn") + 1).cast("long").alias("id"), "seq", "casa", "moneda",
        fill_price("compra", fill).alias("compra"), fill_price("venta", fill).alias("venta"),
        F.col("fecha").cast("timestamp_ntz").alias("fecha"), "hora")


def latest_per_key(bronze: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Newest quote of every key, values as stored.

    A max over a struct led by the ordering columns is a partial
    (map-side) aggregate, so a hot key costs no more than a cold one.
    """
    keys = keys or QUOTE_KEY
    newest = F.max(F.struct("fechaActualizacion", "seq", "feed", "compra", "venta", "fecha", "hora"))
    agg = bronze.groupBy(*keys).agg(newest.alias("q"))
    return agg.select(*keys, "q.seq", "q.feed", "q.compra", "q.venta", "q.fechaActualizacion",
                      "q.fecha", "q.hora")


def bronze_to_silver(bronze: DataFrame, fill: float = 0.0) -> DataFrame:
    """Newest quote per (feed, casa, moneda) with its bronze row number and filled prices.

    Rows are numbered per feed in ``seq`` order (copies included); the id
    of a quote is the largest number among its copies.  ``fecha`` becomes
    midnight of the source date as a local timestamp.
    """
    numbered = dense_number(bronze, ["feed"], ["seq"])
    newest = F.max(F.struct("fechaActualizacion", "seq", "id", "compra", "venta", "fecha", "hora"))
    agg = numbered.groupBy("feed", *QUOTE_KEY).agg(newest.alias("q"))
    return agg.select(
        "feed", F.col("q.id").alias("id"), "casa", "moneda",
        fill_price("q.compra", fill).alias("compra"), fill_price("q.venta", fill).alias("venta"),
        F.col("q.fecha").cast("timestamp_ntz").alias("fecha"), F.col("q.hora").alias("hora"))
