"""Parsing fetched feed responses into quote rows, with a quarantine.

A response body is parsed once into Spark's VARIANT type, which keeps each
JSON value's own type.  That lets the rules below tell a JSON number from a
string that looks like one, and an absent field from an explicit null,
which ``from_json`` with a fixed schema would silently turn into NULL.

* A response is *good* when its status is 2xx and its body is a JSON object
  (one quote, position 0) or array (one quote per element).
* A quote is *valid* when it is an object whose ``fechaActualizacion`` is
  ISO 8601 text and whose ``compra`` and ``venta`` are each absent, null or
  a JSON number.

Everything else lands in the quarantine with a reason, so good data loads
without it and one failing feed never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timeparts import iso_instant, written_date, written_hour
from quotelake.session import materialize

# Reasons recorded in the quarantine.
NO_RESPONSE = "no_response"
HTTP_STATUS = "http_status"
BAD_JSON = "bad_json"
BAD_TIME = "bad_time"
BAD_PRICE = "bad_price"

# Written behind a body to see where its JSON ends.
END_MARK = "end-of-body-7c1f0a52e9"

# Text fields of a quote object and its numeric price fields.
TEXT_FIELDS = ["casa", "moneda", "nombre", "fechaActualizacion"]
PRICE_FIELDS = ["compra", "venta"]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]

LANDED_COLUMNS = ["response_id", "pos", "feed", "casa", "moneda", "nombre", "compra", "venta",
                  "fechaActualizacion", "fecha", "hora"]


def json_kind(v: Column) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, VOID (null), ..."""
    return F.substring_index(F.schema_of_variant(v), "<", 1)


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def is_2xx(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``good`` and the response-level ``reason``."""
    # The JSON parser ignores what follows the first value. The end mark is read as the second element of a list only
    # if the body is exactly one value. Of repeated keys in an object the last one counts, as in most parsers.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_MARK}"]'))
    marked = F.when(is_2xx(F.col("status")), F.try_parse_json(body))
    # Through a generator, so that what reads the document later doesn't parse the body again (see rows_where).
    once = responses.select("*", F.inline(F.array(F.struct(marked.alias("_marked")))))
    ends = F.try_variant_get("_marked", "$[1]", "string") == END_MARK
    parsed = once.withColumn("doc", F.when(ends, F.variant_get("_marked", "$[0]", "variant"))).drop("_marked")
    kind = json_kind(F.col("doc"))
    shaped = F.coalesce(kind.isin("OBJECT", "ARRAY"), F.lit(False))
    reason = (F.when(F.col("status").isNull(), F.lit(NO_RESPONSE))
              .when(~is_2xx(F.col("status")), F.lit(HTTP_STATUS))
              .when(~shaped, F.lit(BAD_JSON)))
    return (parsed.withColumn("doc_kind", kind)
            .withColumn("good", shaped)
            .withColumn("reason", reason))


def _elements() -> Column:
    """The elements of a good response's document; null for a failed response."""
    return (F.when(F.col("doc_kind") == "ARRAY", F.try_variant_get(F.col("doc"), "$", "array<variant>"))
            .when(F.col("good"), F.array(F.col("doc"))))


def response_elements(classified: DataFrame) -> DataFrame:
    """One row per element of every good response: ``pos`` and ``elem`` (variant)."""
    keep = [c for c in classified.columns if c not in ("doc", "doc_kind", "good", "reason", "body")]
    return (classified.where(F.col("good"))
            .select(*keep, F.posexplode(_elements()).alias("pos", "elem")))


def _field(elem: Column, name: str) -> Column:
    return F.variant_get(elem, f"$.{name}", "variant")


def quote_fields(elements: DataFrame) -> DataFrame:
    """Typed fields and the element-level ``reason`` of every element.

    Text fields are the JSON strings as written (NULL when absent, null or
    not a string); prices are JSON numbers as doubles (NULL when absent,
    null or not a number).
    """
    elem = F.col("elem")
    kinds = {f: json_kind(_field(elem, f)) for f in TEXT_FIELDS + PRICE_FIELDS}
    base = elements.select(
        *[c for c in elements.columns if c != "elem"],
        json_kind(elem).alias("elem_kind"),
        *[F.when(kinds[f] == "STRING", F.variant_get(elem, f"$.{f}", "string")).alias(f)
          for f in TEXT_FIELDS],
        *[F.when(is_number_kind(kinds[f]), F.try_variant_get(elem, f"$.{f}", "double")).alias(f)
          for f in PRICE_FIELDS],
        *[F.coalesce(kinds[f].isNull() | (kinds[f] == "VOID") | is_number_kind(kinds[f]), F.lit(False))
          .alias(f"{f}_ok") for f in PRICE_FIELDS],
        F.when(json_kind(_field(elem, "meta.src")) == "STRING",
               F.variant_get(elem, "$.meta.src", "string")).alias("meta_src"),
        F.when(json_kind(_field(elem, "meta.rev")).isin(*_INTEGER_TYPES),
               F.variant_get(elem, "$.meta.rev", "bigint")).alias("meta_rev"),
    )
    ts_text = F.col("fechaActualizacion")
    instant = iso_instant(ts_text)
    reason = (F.when(F.coalesce(F.col("elem_kind") != "OBJECT", F.lit(True)), F.lit(BAD_JSON))
              .when(instant.isNull(), F.lit(BAD_TIME))
              .when(~(F.col("compra_ok") & F.col("venta_ok")), F.lit(BAD_PRICE)))
    return (base.withColumn("ts", instant)
            .withColumn("fecha", written_date(ts_text))
            .withColumn("hora", written_hour(ts_text))
            .withColumn("reason", reason)
            .drop("compra_ok", "venta_ok"))


def _valid_columns() -> list:
    return ["response_id", F.col("pos").cast("int").alias("pos"), "feed", "casa", "moneda", "nombre", "compra",
            "venta", F.col("ts").alias("fechaActualizacion"), "fecha", "hora", "fetched_at", "meta_src", "meta_rev"]


def rows_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, with ``columns``, each parsed field evaluated once.

    A plain filter on parsed columns is pushed below the projection that
    computes them, so every variant lookup would run twice (once to test,
    once to output).  Emitting the kept row through a generator keeps a
    single evaluation.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Every element of every good response with typed fields and its reason (NULL when valid)."""
    return quote_fields(response_elements(classify_responses(responses)))


def valid_quotes(responses: DataFrame) -> DataFrame:
    """Bronze rows: one per valid quote, prices not filled, time as an instant.

    Carries ``fetched_at`` and the ``meta_*`` fields beside the landed columns.
    """
    return rows_where(parse_quotes(responses), F.col("reason").isNull(), _valid_columns())


def split_batch(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid quotes, quarantine rows) from one parse of a batch.

    Only typed fields and reasons are written to the shared checkpoint folder
    for both outputs to read, neither bodies nor parsed documents.
    """
    classified = classify_responses(responses).withColumnRenamed("reason", "_failure")
    exploded = classified.select("response_id", "feed", "fetched_at", "good", "_failure",
                                 F.posexplode_outer(_elements()).alias("pos", "elem"))
    # A good response without elements has neither quotes nor faults.
    parsed = quote_fields(exploded.where(~F.col("good") | F.col("pos").isNotNull()))
    reason = F.when(F.col("good"), F.col("reason")).otherwise(F.col("_failure"))
    rows = materialize(parsed.select(*_valid_columns(), reason.alias("reason")))
    return (rows.where("reason is null").drop("reason"),
            rows.where("reason is not null").select("response_id", "pos", "feed", "reason"))


def land_rows(responses: DataFrame) -> DataFrame:
    """Valid quotes with exactly the landed bronze columns."""
    return valid_quotes(responses).select(*LANDED_COLUMNS)


def quarantine(responses: DataFrame) -> DataFrame:
    """Failed responses (``pos`` NULL) and bad elements of good ones, with a reason."""
    classified = classify_responses(responses)
    failed = (classified.where(~F.col("good"))
              .select("response_id", F.lit(None).cast("int").alias("pos"), "feed", "reason"))
    bad = rows_where(quote_fields(response_elements(classified)), F.col("reason").isNotNull(),
                     ["response_id", F.col("pos").cast("int").alias("pos"), "feed", "reason"])
    return failed.unionByName(bad)


def flatten(responses: DataFrame) -> DataFrame:
    """One row per object element of every good response, valid or not."""
    parsed = parse_quotes(responses).where(F.col("elem_kind") == "OBJECT")
    return parsed.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "feed", "casa", "moneda", "nombre",
        "compra", "venta", "fechaActualizacion", "meta_src", "meta_rev")


def time_parts(responses: DataFrame) -> DataFrame:
    """Instant, written date and written hour of every object element with a valid time."""
    parsed = parse_quotes(responses)
    return rows_where(parsed, (F.col("elem_kind") == "OBJECT") & F.col("ts").isNotNull(),
                      ["response_id", F.col("pos").cast("int").alias("pos"), "ts", "fecha", "hora"])


def json_type(kind: Column) -> Column:
    return (F.when(kind == "STRING", F.lit("string"))
            .when(is_number_kind(kind), F.lit("number"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind == "OBJECT", F.lit("object"))
            .when(kind == "ARRAY", F.lit("array"))
            .otherwise(F.lower(kind)))


def walk_fields(objects: DataFrame, ids: list[str]) -> DataFrame:
    """Every field in the quote objects ``elem``, at any depth: ``ids``, dotted ``path``, ``kind`` and ``value`` (variant).

    Nested objects are walked level by level; array contents are not walked.
    Walking stops when a level has no nested object left.
    """
    frontier = objects.select(*ids, F.lit("").alias("_prefix"), F.col("elem").alias("_obj"))
    levels = []
    while True:
        fields = frontier.select(
            *ids, "_prefix", F.explode(F.try_variant_get(F.col("_obj"), "$", "map<string,variant>")).alias("_name", "value"))
        fields = fields.select(*ids, F.concat("_prefix", "_name").alias("path"), json_kind(F.col("value")).alias("kind"), "value")
        levels.append(fields)
        # Written out, so that a level is not derived again from all levels above it.
        frontier = materialize(fields.where(F.col("kind") == "OBJECT").select(
            *ids, F.concat("path", F.lit(".")).alias("_prefix"), F.col("value").alias("_obj")))
        if frontier.isEmpty():
            break
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def field_inventory(responses: DataFrame) -> DataFrame:
    """Count, per dotted field path and JSON type, the quote objects holding it."""
    elements = response_elements(classify_responses(responses))
    # Parsed once: every level of the walk reads the stored objects instead of re-parsing bodies.
    objects = materialize(elements.where(json_kind(F.col("elem")) == "OBJECT").select("elem"))
    fields = walk_fields(objects, []).select("path", json_type(F.col("kind")).alias("json_type"))
    return fields.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("quotes"))


def object_batch(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quote objects, quarantine rows) of a batch, whatever fields the objects have; parsed once."""
    classified = classify_responses(responses).withColumnRenamed("reason", "_failure")
    exploded = classified.select("response_id", "good", "_failure", F.posexplode_outer(_elements()).alias("pos", "elem"))
    rows = materialize(exploded.where(~F.col("good") | F.col("pos").isNotNull()))
    is_object = F.coalesce(json_kind(F.col("elem")) == "OBJECT", F.lit(False))
    return (rows.where(F.col("good") & is_object).select("response_id", "pos", "elem"),
            rows.where(~(F.col("good") & is_object)).select(
                "response_id", "pos", F.coalesce("_failure", F.lit(BAD_JSON)).alias("reason")))


def duplicate_bodies(responses: DataFrame) -> DataFrame:
    """Bodies of successful responses fetched two or more times for the same feed."""
    ok = responses.where(is_2xx(F.col("status")) & F.col("body").isNotNull())
    return (ok.groupBy("feed", "body")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("response_id").alias("first_response_id"),
                 F.max("response_id").alias("last_response_id"), F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("copies") >= 2))


def health_counts(responses: DataFrame, period: Column) -> DataFrame:
    """Fetches, failures, valid and bad quotes per feed and ``period`` of ``fetched_at``.

    One pass: each response contributes one row for itself (its first
    element, or a single row when it has none) and one per element.
    """
    classified = classify_responses(responses).withColumn("_period", period)
    exploded = classified.select("feed", "_period", "good", "status",
                                 F.posexplode_outer(_elements()).alias("pos", "elem"))
    with_reason = quote_fields(exploded.withColumn("_has_elem", F.col("elem").isNotNull()))
    head = F.col("pos").isNull() | (F.col("pos") == 0)
    has_elem = F.col("_has_elem")
    return (with_reason.groupBy("feed", "_period").agg(
        F.count(F.when(head, 1)).alias("responses"),
        F.count(F.when(head & ~F.col("good"), 1)).alias("failed"),
        F.count(F.when(has_elem & F.col("reason").isNull(), 1)).alias("quotes_valid"),
        F.count(F.when(has_elem & F.col("reason").isNotNull(), 1)).alias("quotes_bad")))
