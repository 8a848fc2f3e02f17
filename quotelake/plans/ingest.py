"""Jobs from feed configuration and fetched responses to landed bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.timeparts import utc_date
from quotelake.functions.urls import request_url
from quotelake.operators import extract
from quotelake.operators.numbering import dense_number
from quotelake.plans.workspace import workspace
from quotelake.session import materialize, spread_small_input
from quotelake.sources import fields, http, lake, responses
from quotelake.tables import API_RESPONSES, RATE_FEEDS, RESPONSE_SCHEMA, read_table

LANDED = responses.LANDED_COLUMNS


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_input(read_table(spark, folder, API_RESPONSES))


def _feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATE_FEEDS)


def request_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Request URL of every configured feed."""
    return _feeds(spark, folder).select("feed", request_url().alias("url"))


def fetch_feeds(spark: SparkSession, folder: str, transport: http.Transport | None = None) -> DataFrame:
    """GET every configured feed once and land the answers as response rows.

    The answers are written before they are returned, so the side effect
    happens once however often the result is read.  Response ids continue
    after the largest id already in ``api_responses``.
    """
    fetched = http.fetch(_feeds(spark, folder), transport)
    out = workspace(spark, "responses")
    fetched.write.mode("errorifexists").parquet(out)
    landed = spark.read.schema(http.FETCH_SCHEMA).parquet(out)
    start = _responses(spark, folder).agg(F.coalesce(F.max("response_id"), F.lit(0)).alias("_start"))
    numbered = dense_number(landed, [], ["fetched_at", "feed"], out="_n").crossJoin(F.broadcast(start))
    return numbered.select((F.col("_start") + F.col("_n")).alias("response_id"),
                           *[f.name for f in RESPONSE_SCHEMA.fields if f.name != "response_id"])


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object element of every good response, fields flattened."""
    return responses.flatten(_responses(spark, folder))


def update_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Instant, written date and written hour of each quote's update time."""
    return responses.time_parts(_responses(spark, folder))


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Failed fetches and unusable elements with their reasons."""
    return responses.quarantine(_responses(spark, folder))


def land_bronze(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land every valid quote in bronze partitioned by feed and date; quarantine the rest.

    The batch replaces only the (feed, date) partitions it carries.  Returns
    the landed rows as read back from the lake.
    """
    out = workspace(spark, "land", target)
    valid, rejected = responses.split_batch(_responses(spark, folder))
    lake.write_quarantine(rejected, f"{out}/quarantine")
    lake.write_bronze(valid, f"{out}/bronze")
    return lake.read_landed(spark, f"{out}/bronze").select(*LANDED)


def bronze_overwrite_by_date(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The lake left by landing each response as its own run with per-date replacement."""
    survivors = extract.overwrite_by_date(materialize(responses.valid_quotes(_responses(spark, folder))))
    out = workspace(spark, "overwrite-by-date", target)
    lake.write_bronze(survivors, out)
    return lake.read_landed(spark, out).select(*LANDED)


def _mode_quotes(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    """Valid quotes of the feeds in ``mode``, parsed once: the landing modes read them in several branches."""
    fetched = extract.feeds_in_mode(_responses(spark, folder), _feeds(spark, folder), mode)
    return materialize(responses.valid_quotes(fetched))


def extract_full(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full-mode feeds: the dataset holds only the latest pull that landed anything."""
    latest = extract.latest_pull(_mode_quotes(spark, folder, "full"))
    out = workspace(spark, "full", target)
    lake.write_partitioned(latest, out, ["feed"])
    return spark.read.schema(latest.schema).parquet(out).select(*LANDED)


def extract_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Incremental-mode feeds: append a quote only when its update time advances for its key.

    With a ``target`` that earlier runs filled, the landed quotes are where each key continues.
    """
    out = workspace(spark, "incremental", target)
    appended = extract.incremental_append(_mode_quotes(spark, folder, "incremental"),
                                          lake.read_if_written(spark, out, lake.LANDED_SCHEMA))
    lake.write_partitioned(appended.select(*LANDED), out, ["feed"], mode="append")
    return spark.read.schema(appended.schema).parquet(out).select(*LANDED)


def extract_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Snapshot-mode feeds: every pull appended, once, under its UTC run date and hour."""
    out = workspace(spark, "snapshot", target)
    labelled = extract.with_run_labels(_mode_quotes(spark, folder, "snapshot"))
    landed = lake.read_if_written(spark, out, labelled.schema)
    if landed is not None:
        labelled = labelled.join(landed.select("response_id").distinct(), "response_id", "left_anti")
    lake.write_partitioned(labelled.select(*LANDED, "run_date", "run_hour"), out,
                           ["feed", "run_date", "run_hour"], mode="append")
    return spark.read.schema(labelled.schema).parquet(out).select(*LANDED, "run_date", "run_hour")


def duplicate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies fetched more than once for the same feed."""
    return responses.duplicate_bodies(_responses(spark, folder))


DUPLICATE_RESPONSES_SQL = """
SELECT feed, body, count(*) AS copies, min(response_id) AS first_response_id,
       max(response_id) AS last_response_id, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM api_responses
WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
GROUP BY feed, body HAVING count(*) >= 2
"""


def payload_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Field paths and JSON types seen in quote objects."""
    return responses.field_inventory(_responses(spark, folder))


def land_every_field(spark: SparkSession, folder: str, landings: int = 3, target: str | None = None) -> DataFrame:
    """Every field of every quote object, landed in several runs in one lake whose recorded schema widens."""
    fetched = _responses(spark, folder)
    borders = fetched.approxQuantile("response_id", [i / landings for i in range(1, landings)], 0.01)
    run = sum((F.when(F.col("response_id") > b, 1).otherwise(0) for b in borders), F.lit(0))
    field_lake = fields.field_lake(spark, workspace(spark, "fields", target))
    for i in range(landings):
        fields.land_fields(field_lake, fetched.where(run == i))
    return fields.read_fields(field_lake)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-feed fetches, failures, valid and quarantined quotes."""
    counts = responses.health_counts(_responses(spark, folder), utc_date("fetched_at"))
    return counts.select("feed", F.col("_period").alias("day"), "responses", "failed", "quotes_valid", "quotes_bad")
