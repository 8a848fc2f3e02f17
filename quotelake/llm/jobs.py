"""The corpus operators applied to the tables of a folder.

Every function takes (spark, folder) and returns a DataFrame over the whole
table it works on: ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url) or
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import decontamination, languages, lengths, licenses, manifest, nearest, pieces, pseudonyms, secrets, simhash, spelling, toxicity, url_rules
from quotelake.tables import read_table

# Session setting that holds the secret behind pseudonyms.
PSEUDONYM_SETTING = "spark.quotelake.pseudonymSecret"

# Places that crawled pages may or may not come from.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _held_out(parts: int, rest: int) -> Column:
    """Documents that models never learn from, told by their id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == rest


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key from the session's secret; without one a new key, under which only this run's pseudonyms agree."""
    secret = spark.conf.get(PSEUDONYM_SETTING, None)
    return hashlib.sha256(secret.encode()).digest() if secret else os.urandom(32)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark test strings, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_benchmark_words(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
                         F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         decontamination.is_contaminated().alias("contaminated"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The network fitted on labelled documents outside the held-out fifth."""
    return toxicity.train_toxicity(docs.where(~_held_out(5, 0)), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.add_toxicity(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the longest rule that fits its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with counts by kind and what their spread over the corpus says."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "opaque")

    def count(condition) -> Column:
        return F.size(F.filter("spans", condition)).cast("long")

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", count(lambda s: s["kind"] == "assign").alias("n_assign"),
                        count(lambda s: s["kind"] == "access").alias("n_access"), count(lambda s: s["kind"] == "hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_examples"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    model = pieces.load_model(pieces.default_model_file())
    encoded = pieces.add_piece_ids(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.add_decoded_text(encoded.drop("text"), model)


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit."""
    docs = read_table(spark, folder, "documents").select("text")
    return lengths.length_histogram(lengths.add_token_counts(docs, lengths.read_ranks(lengths.default_rank_file())).drop("text"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.replace_personal_data(read_table(spark, folder, "documents"), pseudonym_key(spark))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.train_languages(docs.where(~_held_out(4, 2)))
    return languages.add_language(docs.drop("lang"), model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document, and how surely it is under a licence."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda f: f["base"])

    def labels(findings) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")

    starts = F.transform(base, lambda f: f["start"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda f: f["sure"])), F.lit(0.0)).alias("score"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents, and its check after a fifth of them was tampered with.

    The tampering lower-cases the letters A-Z of a text, so texts without any still fit.
    """
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", licenses.UPPER, licenses.LOWER)
    tampered = F.when(_held_out(5, 0), manifest.leaf_digest([lowered if c == "text" else F.col(c) for c in columns]))
    return manifest.build_manifest(docs, manifest.leaf_digest([F.col(c) for c in columns]), tampered)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with the usual form of each and the number of words one letter away."""
    return spelling.group_spellings(spelling.count_words(read_table(spark, folder, "documents")))
