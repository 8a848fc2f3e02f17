"""Find credentials in texts and tell live-looking ones from widely copied examples.

Three kinds have fixed patterns: assignments to names such as ``password``,
access keys, and long hexadecimal runs.  They are always reported.  Other
opaque strings are reported only if the whole corpus shows that few owners hold
them: a string that many owners share is an example from a manual, not
somebody's secret.  Only hashes of the strings leave the texts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns
from quotelake.session import materialize

# Owners that must hold a string before it counts as a copied example.
EXAMPLE_OWNERS = 3

KINDS = ["assign", "access", "hex", "opaque"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

FOUND = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()),
                                  T.StructField("end", T.LongType()), T.StructField("secret", T.LongType())]))
_ARROW_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("secret", pa.int64())]))


def _digest(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _looks_random(value: str) -> bool:
    """Letters and digits well mixed: both present, changing over at least five times."""
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "" for c in value]
    return {"d"} < set(classes) - {""} and sum(a != b for a, b in zip(classes, classes[1:])) >= 5


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret) of every credential-like string, in order; positions count characters."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((a, b) for a, _, b, _ in found)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    for m in OPAQUE.finditer(text):
        # Of the spans that start before this one ends, none may reach into it.
        if _looks_random(m[0]) and reach[bisect_left(starts, m.end())] <= m.start():
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(texts):
    rows = []
    for text in texts:
        found = find_candidates(text.decode("utf-8", "replace")) if text else []
        rows.append([{"start": a, "kind": k, "end": b, "secret": _digest(s)} for a, k, b, s in found])
    return [pa.array(rows, _ARROW_FOUND)]


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(doc_id, spans) of every document, ``spans`` in order of position.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind``,
    the number of ``repositories`` and ``owners`` that hold its string, and
    ``live``: false for strings that ``example_owners`` owners or more share.
    Spans of the fixed kinds are always there, opaque ones only if live.  Null
    and empty texts have no spans; rows without an owner count for none;
    repeated rows are scanned each on its own and counted once.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(repository).cast("string").alias("repository"),
                        F.col(owner).cast("string").alias("owner"), F.col(text).alias("text"))
    scanned = materialize(add_text_columns(plain, ["text"], [T.StructField("found", FOUND)], _scan).drop("text")
                          .withColumn("row", F.monotonically_increasing_id()))
    spans = scanned.select("row", "repository", "owner", F.explode("found").alias("span"))
    # Distinct holders are aggregated on (secret, holder) before they are counted, so a secret held everywhere spreads out.
    holders = [spans.select(F.col("span.secret").alias("secret"), who).distinct().groupBy("secret").agg(F.count(who).alias(into))
               for who, into in (("repository", "repositories"), ("owner", "owners"))]
    held = materialize(holders[0].join(holders[1], "secret"))
    judged = (spans.select("row", "span", F.col("span.secret").alias("secret")).join(held, "secret")
              .withColumn("live", F.col("owners") < example_owners)
              .where((F.col("span.kind") < KINDS.index("opaque")) | F.col("live")))
    kind = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("span.kind") + 1)
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", F.col("span.kind").alias("rank"), "span.end", kind.alias("kind"), "repositories", "owners", "live"))).alias("spans"))
    nothing = F.array().cast(listed.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(listed, "row", "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))
