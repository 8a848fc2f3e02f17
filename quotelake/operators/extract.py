"""Landing modes for feeds: full replace, incremental append, snapshots,
and per-date partition replacement.

Each works on *valid quotes* (see :mod:`quotelake.sources.responses`) that
carry ``response_id``, ``pos`` and ``fetched_at``.  A pull (response) is
ordered by (``fetched_at``, ``response_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timeparts import utc_date, utc_hour
from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, KEY, add_splits, key_struct, with_running_max

PULL_ORDER = ["fetched_at", "response_id"]
INCREMENTAL_KEY = ["feed", "casa", "moneda"]


def feeds_in_mode(quotes: DataFrame, feeds: DataFrame, mode: str) -> DataFrame:
    """Quotes of the feeds configured with landing ``mode`` (feeds is the small config table)."""
    chosen = feeds.where(F.col("mode") == mode).select("feed")
    return quotes.join(F.broadcast(chosen), "feed", "left_semi")


def latest_pull(quotes: DataFrame) -> DataFrame:
    """Full mode: the quotes of each feed's last pull that carried any valid quote.

    Failed, empty or fully invalid pulls never replace the dataset because
    they contribute no valid quote here.
    """
    last = quotes.groupBy("feed").agg(F.max(F.struct(*PULL_ORDER)).alias("_last"))
    last = last.select("feed", F.col("_last.response_id").alias("response_id"))
    return quotes.join(last, ["feed", "response_id"], "left_semi")


def incremental_append(quotes: DataFrame, landed: DataFrame | None = None,
                       keys: list[str] | None = None, target_rows: int = DEFAULT_TARGET_ROWS,
                       order: list[str] | None = None) -> DataFrame:
    """Incremental mode: keep a quote only when its update instant is later
    than every earlier kept quote of its key.

    Taken in ``order``, by default (``fetched_at``, ``response_id``, ``pos``).  A quote is
    kept exactly when it is later than *all* earlier quotes of its key (the
    running maximum of kept and skipped quotes is the same), so this is a
    running maximum per key.  ``landed`` is what earlier runs appended:
    its maximum per key is the starting point, so a restart continues from
    the landed data.
    """
    keys = keys or INCREMENTAL_KEY
    order = order or PULL_ORDER + ["pos"]
    split = add_splits(quotes, keys, order[0], target_rows)
    scanned = with_running_max(split, order, "fechaActualizacion", out="_prior")
    if landed is not None:
        start = (landed.withColumn(KEY, key_struct(keys)).groupBy(KEY)
                 .agg(F.max("fechaActualizacion").alias("_landed_max")))
        scanned = scanned.join(start, KEY, "left")
        prior = F.greatest(F.col("_prior"), F.col("_landed_max"))
    else:
        prior = F.col("_prior")
    keep = prior.isNull() | (F.col("fechaActualizacion") > prior)
    return scanned.where(keep).select(*quotes.columns)


def with_run_labels(quotes: DataFrame) -> DataFrame:
    """Snapshot mode: label each quote with its pull's UTC date and hour."""
    return (quotes.withColumn("run_date", utc_date("fetched_at"))
            .withColumn("run_hour", utc_hour("fetched_at")))


def overwrite_by_date(quotes: DataFrame) -> DataFrame:
    """What per-run dynamic partition overwrite leaves, in one pass.

    Each pull replaces, in its feed's dataset, every source date it
    carries.  So for each (feed, fecha) the quotes of the last pull that
    carried that date survive.
    """
    last = (quotes.groupBy("feed", "fecha").agg(F.max(F.struct(*PULL_ORDER)).alias("_last"))
            .select("feed", "fecha", F.col("_last.response_id").alias("response_id")))
    return quotes.join(last, ["feed", "fecha", "response_id"], "left_semi")
