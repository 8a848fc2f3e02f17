"""Judge URLs by lists of allowed and blocked places, kept in Bloom filter cascades.

A rule names a host and the beginning of a path.  It fits that host and all its
subdomains.  The listed places are encoded in a cascade of Bloom filters: the
first holds the listed keys, the second those keys of the corpus that the first
takes for listed by mistake, the third the listed keys that the second catches
by mistake, and so on until no mistake is left.  Over the keys of the corpus the
cascade is therefore exact, and every page is judged where it lies, without a
join.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import materialize

BITS_PER_KEY = 10
HASHES = 7
# Keys that a filter may hold: it then takes about a megabyte. Where one would hold more, rules are joined.
CASCADE_RULES = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _places(shapes: Column) -> Column:
    """Every place a rule could name for a (host, path), as (length, host length, key); longest last in order."""
    labels = F.split("host", r"\.")

    def place(shape: Column) -> Column:
        host = F.array_join(F.slice(labels, F.size(labels) - shape["labels"] + 1, shape["labels"]), ".")
        fits = (F.size(labels) >= shape["labels"]) & (F.length("path") >= shape["letters"])
        return F.when(fits, F.struct((F.length(host) + shape["letters"]).alias("length"), F.length(host).alias("host_length"),
                                     F.concat(host, F.substr(F.col("path"), F.lit(1), shape["letters"])).alias("key")))

    possible = F.filter(shapes, lambda s: (F.size(labels) >= s["labels"]) & (F.length("path") >= s["letters"]))
    return F.transform(possible, place)


def _positions(key: Column, level: int, bits: int) -> Column:
    first, step = F.pmod(F.xxhash64(F.lit(level), key), F.lit(bits)), F.pmod(F.xxhash64(key, F.lit(level)), F.lit(bits))
    return F.array(*[(first + i * step) % bits for i in range(HASHES)])


def _filter_bits(count: int, others: int, most: int) -> int:
    """Bits for a filter of ``count`` keys that takes about as many of the ``others`` by mistake, or fewer.

    No filter is larger than one of ``most`` keys, though.
    """
    mistakes = min(0.01, count / max(1, others))
    per_key = max(BITS_PER_KEY, -HASHES / math.log1p(-mistakes ** (1 / HASHES)))
    # A key's positions follow from two remainders by the size, so in a small filter they often coincide.
    bits = max(math.ceil(count * per_key), math.isqrt(32 * others))
    return -(-max(64, min(bits, most * BITS_PER_KEY)) // 64) * 64


def _bloom(keys: DataFrame, bits: int, level: int) -> Callable[[Column], Column]:
    """A test that holds for all ``keys`` and for few others."""
    set_bits = keys.select(F.explode(_positions(F.col("key"), level, bits)).alias("at"))
    rows = set_bits.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("value")).collect()
    words = [0] * (bits // 64)
    for row in rows:
        words[row["word"]] = row["value"]
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def test(key: Column) -> Column:
        return F.forall(_positions(key, level, bits), lambda at: F.getbit(F.get(table, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1)

    return test


def membership(listed: DataFrame, corpus: DataFrame, corpus_keys: int | None = None,
               most: int = CASCADE_RULES) -> Callable[[Column], Column] | None:
    """A test for membership of ``listed``, exact for every key in ``corpus``; both hold distinct values of ``key``.

    ``corpus_keys`` is the number of keys in ``corpus``, counted if not given.
    None if a filter would hold more than ``most`` keys.
    """
    tests: list[Callable[[Column], Column]] = []
    inside, outside = materialize(listed), None
    others = corpus.count() if corpus_keys is None else corpus_keys
    while count := inside.count():
        if count > most:
            return None
        test = _bloom(inside, _filter_bits(count, others, most), len(tests))
        tests.append(test)
        others = count
        caught = corpus.where(test(F.col("key"))).join(listed, "key", "left_anti") if outside is None else outside.where(test(F.col("key")))
        inside, outside = materialize(caught), inside

    def listed_key(key: Column) -> Column:
        out = F.lit(False)
        for test in reversed(tests):
            out = test(key) & ~out
        return out

    return listed_key


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               cascade_rules: int = CASCADE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  The longest fitting rule decides; of rules equally long the
    one with the longer host, and a place both allowed and blocked is blocked.
    Pages that no rule fits get no rule and the ``default`` verdict.  A null
    URL, or one without ``://``, has an empty host and path.
    """
    named = materialize(rules.where("host is not null and path is not null and verdict is not null")
                        .groupBy(F.concat("host", "path").alias("key"), "host", "path").agg(F.max("verdict").alias("verdict")))
    shapes = named.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters")).distinct().collect()
    addressed = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not shapes:
        return addressed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    places = _places(F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.letters).alias("letters")) for s in shapes]))
    listed = {}
    if named.count() <= cascade_rules:
        corpus = addressed.select("host", "path").select(F.explode(places).alias("place")).select("place.key").distinct()
        corpus_keys = corpus.count()
        for verdict in ("allow", "block"):
            listed[verdict] = membership(named.where(F.col("verdict") == verdict).select("key").distinct(), corpus, corpus_keys, cascade_rules)
    if not listed or None in listed.values():
        found = (addressed.select("host", "path").distinct().withColumn("place", F.explode(places))
                 .join(named.select(F.col("key").alias("_key"), "verdict"), F.col("place.key") == F.col("_key"))
                 .groupBy("host", "path").agg(F.max(F.struct("place", "verdict")).alias("_best")))
        judged = addressed.drop("rule", "verdict").join(found, ["host", "path"], "left")
        return judged.withColumns({"rule": F.col("_best.place.key"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best")
    fitting = F.filter(F.transform(places, lambda p: F.struct(
        p["length"], p["host_length"], p["key"],
        F.when(listed["block"](p["key"]), "block").when(listed["allow"](p["key"]), "allow").alias("verdict"))),
        lambda p: p["verdict"].isNotNull())
    return (addressed.withColumn("_best", F.array_max(fitting))
            .withColumns({"rule": F.col("_best.key"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best"))
