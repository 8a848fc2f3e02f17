"""A lasting lake of every payload field, for feeds whose quotes gain fields or change their types.

A quote is kept as one row per field, with the value's own JSON type, so a new
field or another type needs no change to what landed before.  Each landing adds
one snapshot with four contents that become visible together: the ``field``
rows, the ``type`` each field was first seen with, the ``response`` ids that
have landed, and the ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import materialize
from quotelake.sources import responses as parsing
from quotelake.sources.parts import PartedTable

FIELD_COLUMNS = ["response_id", "pos", "field", "json_type", "text", "number"]
SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("json_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("content", T.StringType()),
])


def field_lake(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, SCHEMA, "content")


def _contents(lake: PartedTable, content: str) -> DataFrame:
    return lake.read(p for p in lake.parts() if p.part == content)


def read_fields(lake: PartedTable) -> DataFrame:
    """One row per landed quote and field with a value."""
    return _contents(lake, "field").select(*FIELD_COLUMNS)


def recorded_types(lake: PartedTable) -> DataFrame:
    """The recorded schema: each field with the JSON types it has held."""
    return _contents(lake, "type").groupBy("field").agg(F.array_sort(F.collect_set("json_type")).alias("json_types"))


def read_quarantine(lake: PartedTable) -> DataFrame:
    """Failed responses and elements that are no objects, with the reason."""
    return _contents(lake, "quarantine").select("response_id", "pos", "reason")


def land_fields(lake: PartedTable, responses: DataFrame) -> None:
    """Land all fields of the responses that have not landed yet."""
    landed = _contents(lake, "response").select("response_id")
    new = responses.join(landed, "response_id", "left_anti")
    objects, rejected = parsing.object_batch(new)
    value, kind = F.col("value"), parsing.json_type(F.col("kind"))
    fields = materialize(
        parsing.walk_fields(objects, ["response_id", "pos"]).where(~F.col("kind").isin("VOID", "OBJECT")).select(
            "response_id", "pos", F.col("path").alias("field"), kind.alias("json_type"),
            F.when(kind == "string", F.variant_get(value, "$", "string")).when(kind != "number", F.to_json(value)).alias("text"),
            F.when(kind == "number", F.try_variant_get(value, "$", "double")).alias("number")))
    types = fields.select("field", "json_type").distinct().join(
        _contents(lake, "type").select("field", "json_type"), ["field", "json_type"], "left_anti")
    batch = None
    for content, rows in (("field", fields), ("type", types), ("response", new.select("response_id").distinct()), ("quarantine", rejected)):
        rows = rows.withColumn("content", F.lit(content))
        batch = rows if batch is None else batch.unionByName(rows, allowMissingColumns=True)
    lake.publish(lake.parts() + lake.write(batch))
