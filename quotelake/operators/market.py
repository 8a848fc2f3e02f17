"""Market analytics over landed quotes: daily bars, changes, lateness, skew.

Keys are (``casa``, ``moneda``) compared exactly as stored; NULL is a key
value of its own.  Rows with equal ``seq`` are copies of one quote and
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import fill_price, is_missing_price
from quotelake.functions.text import normalized_key
from quotelake.operators.numbering import as_versions
from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, add_splits, with_neighbours, with_running_max

QUOTE_KEY = ["casa", "moneda"]
QUOTE_ORDER = ["fechaActualizacion", "seq"]


def daily_close_rates(bronze: DataFrame) -> DataFrame:
    """Open, high, low and close sell price per key and source date."""
    priced = ~is_missing_price("venta")
    point = F.when(priced, F.struct("fechaActualizacion", "seq", "venta"))
    price = F.when(priced, F.col("venta"))
    return (bronze.groupBy(*QUOTE_KEY, "fecha")
            .agg(F.min(point).alias("_open"), F.max(price).alias("high_venta"),
                 F.min(price).alias("low_venta"), F.max(point).alias("_close"),
                 F.countDistinct("seq").alias("quotes"))
            .select(*QUOTE_KEY, "fecha", F.col("_open.venta").alias("open_venta"), "high_venta",
                    "low_venta", F.col("_close.venta").alias("close_venta"), "quotes"))


def quote_changes(bronze: DataFrame, fill: float = 0.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Quotes whose filled sell price differs from the key's previous quote, plus each key's first."""
    rows = bronze.select("seq", *QUOTE_KEY, "fechaActualizacion", fill_price("venta", fill).alias("venta"))
    split = add_splits(rows, QUOTE_KEY, "fechaActualizacion", target_rows)
    scanned = with_neighbours(split, QUOTE_ORDER, ["venta"])
    prev = F.col("_prev")
    copy = prev.isNotNull() & (prev["seq"] == F.col("seq"))
    change = prev.isNull() | (prev["venta"] != F.col("venta"))
    return (scanned.where(change & ~copy)
            .select("seq", *QUOTE_KEY, "fechaActualizacion", "venta", prev["venta"].alias("prev_venta")))


def late_quotes(bronze: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Quotes landed after a newer quote of the same key had already landed."""
    rows = bronze.select("seq", "feed", *QUOTE_KEY, "fechaActualizacion", "landed_at")
    split = add_splits(rows, QUOTE_KEY, "seq", target_rows)
    scanned = with_running_max(split, ["seq"], "fechaActualizacion", out="newest_before", copy="_copy")
    late = scanned.where((F.col("newest_before") > F.col("fechaActualizacion")) & ~F.col("_copy"))
    return late.select("seq", "feed", *QUOTE_KEY, "fechaActualizacion", "landed_at", "newest_before")


def busiest_keys(bronze: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys by distinct quotes, ranked; ties by casa then moneda, nulls last."""
    counts = bronze.groupBy(*QUOTE_KEY).agg(F.countDistinct("seq").alias("quotes"))
    order = [F.col("quotes").desc(), F.col("casa").asc_nulls_last(), F.col("moneda").asc_nulls_last()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *QUOTE_KEY, "quotes")


def approx_distinct_keys(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (casa, moneda) pairs per feed and source date (HyperLogLog++)."""
    pair = F.when(F.col("casa").isNotNull() & F.col("moneda").isNotNull(), F.struct(*QUOTE_KEY))
    return bronze.groupBy("feed", "fecha").agg(F.approx_count_distinct(pair, rsd).alias("keys"))


def approx_venta_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile sell price per key, over priced distinct quotes."""
    priced = bronze.where(~is_missing_price("venta")).select("seq", *QUOTE_KEY, "venta").dropDuplicates(["seq"])
    q = F.percentile_approx("venta", [0.5, 0.9], accuracy)
    return (priced.groupBy(*QUOTE_KEY).agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q"))
            .select(*QUOTE_KEY, "quotes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def key_text_variants(bronze: DataFrame) -> DataFrame:
    """Raw quote-type names that share a normalised form with another raw name."""
    per_name = (bronze.where(F.col("casa").isNotNull()).groupBy("casa").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("normalized", normalized_key("casa")))
    spread = Window.partitionBy("normalized")
    return (per_name.withColumn("_names", F.count(F.lit(1)).over(spread))
            .where(F.col("_names") >= 2).select("normalized", "casa", "rows"))


def price_history(bronze: DataFrame, keys: list[str] | None = None, tracked: str = "venta",
                  fill: float = 0.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Type 2 history rebuilt in one pass from a quote log.

    A version starts at a key's first quote and at every quote whose filled
    ``tracked`` price differs from the previous quote's; it ends where the
    next version starts.  Equivalent to loading every quote in time order,
    without one merge per quote.
    """
    keys = keys or QUOTE_KEY
    rows = bronze.select("seq", *keys, "fechaActualizacion", "fecha",
                         fill_price("compra", fill).alias("compra"),
                         fill_price(tracked, fill).alias("_tracked"),
                         *([fill_price("venta", fill).alias("venta")] if tracked != "venta" else []))
    split = add_splits(rows, keys, "fechaActualizacion", target_rows)
    scanned = with_neighbours(split, QUOTE_ORDER, ["_tracked"])
    prev = F.col("_prev")
    copy = prev.isNotNull() & (prev["seq"] == F.col("seq"))
    starts = scanned.where((prev.isNull() | (prev["_tracked"] != F.col("_tracked"))) & ~copy)
    if tracked == "venta":
        starts = starts.withColumn("venta", F.col("_tracked"))
    versions = as_versions(starts.select(*keys, "fechaActualizacion", "seq", "compra", "venta", F.col("fecha").alias("fecha_inicio")),
                           keys, QUOTE_ORDER)
    return versions.select(*keys, "version", "compra", "venta", "fecha_inicio", "fecha_fin", "es_actual")
