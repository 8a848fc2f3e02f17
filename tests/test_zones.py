"""Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.plans import bronze, dimensions, ingest
from tests.compare import assert_same_rows, rows_of_spark


def _stable(df):
    """Timestamps as epoch microseconds, so collecting does not shift them."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return rows_of_spark(df.select(*cols))


def test_jobs_ignore_session_zone(spark, sf001):
    jobs = [ingest.update_time_parts, ingest.feed_health, bronze.daily_close_rates, bronze.scd2_history,
            dimensions.rate_as_of_date, dimensions.scd1_upsert]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = [_stable(job(spark, sf001)) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
        elsewhere = [_stable(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for job, a, b in zip(jobs, in_utc, elsewhere):
        assert_same_rows(b, a, job.__name__)
