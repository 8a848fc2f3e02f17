"""Exact token counts of a corpus for every context limit.

Documents are encoded once and counted by length.  Sums over all longer lengths
then answer any question about totals, quantiles and truncation exactly.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns
from quotelake.session import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern knows it.  Of a run, all but the last character before a word are split off as one piece;
# for runs this long the pattern's look-ahead would exhaust the stack, so they are split off here.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
# Neighbouring lengths summed in one task.
RANGE = 1024


def read_ranks(path: str) -> bytes:
    """The contents of a vocabulary file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class TokenCounter:
    """Counts the tokens of texts under a byte-level vocabulary."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.texts, self.blanks = (tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens={})
                                   for pattern in (SPLIT_PATTERN, r"\s+"))

    def count(self, text: str) -> int:
        total, at = 0, 0
        for blank in LONG_BLANK.finditer(text):
            end = blank.end() - (blank.end() < len(text))
            total += len(self.texts.encode_ordinary(text[at:blank.start()])) + len(self.blanks.encode_ordinary(text[blank.start():end]))
            at = end
        return total + len(self.texts.encode_ordinary(text[at:]))


def add_token_counts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text; null and empty texts have none."""
    counters: list[TokenCounter] = []

    def compute(texts):
        if not counters:
            counters.append(TokenCounter(ranks))
        return [pa.array([counters[0].count(t.decode("utf-8", "replace")) if t else 0 for t in texts], pa.int64())]

    return add_text_columns(docs, [text], [T.StructField(into, T.LongType())], compute)


def length_histogram(counted: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """One row per distinct length, with what a context limit of that length would mean.

    ``docs`` have exactly ``length`` tokens; ``docs_at_least`` and
    ``tokens_at_least`` cover the documents that are as long or longer;
    ``truncated_total`` is the number of tokens left if every document is cut at
    ``length``; ``rank_from`` to ``rank_to`` are the places of these documents
    in order of length, so the row that holds place ceil(q * n) has quantile q.
    An empty table gives no rows; null lengths are left out.
    """
    counts = materialize(counted.where(F.col(tokens).isNotNull()).groupBy(F.col(tokens).alias("length"))
                         .agg(F.count("*").alias("docs")))
    counts = counts.withColumn("range", F.expr(f"length div {RANGE}")).withColumn("tokens", F.col("length") * F.col("docs"))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    ranges = ranges.select("range", F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
                           F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"))
    total = counts.agg(F.sum("docs").alias("all_docs"), F.sum("tokens").alias("all_tokens"))
    within = Window.partitionBy("range").orderBy(F.desc("length"))
    summed = (counts.join(ranges, "range").crossJoin(F.broadcast(total))
              .withColumn("docs_at_least", F.sum("docs").over(within) + F.col("later_docs"))
              .withColumn("tokens_at_least", F.sum("tokens").over(within) + F.col("later_tokens")))
    return summed.select("length", "docs", "docs_at_least", "tokens_at_least",
                         (F.col("all_tokens") - F.col("tokens_at_least") + F.col("length") * F.col("docs_at_least")).alias("truncated_total"),
                         (F.col("all_docs") - F.col("docs_at_least") + 1).alias("rank_from"),
                         (F.col("all_docs") - F.col("docs_at_least") + F.col("docs")).alias("rank_to"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``, for any limit."""
    shorter = F.when(F.col("length") < limit, F.col("length")).otherwise(F.lit(limit))
    return histogram.agg(F.sum(shorter * F.col("docs"))).first()[0] or 0


def quantile(histogram: DataFrame, q: float) -> int | None:
    """The smallest length that at least the share ``q`` of all documents does not exceed; null for an empty corpus."""
    total = histogram.agg(F.max("rank_to")).first()[0]
    if not total:
        return None
    place = F.greatest(F.lit(1), F.ceil(F.lit(q) * F.lit(total)))
    return histogram.where(F.col("rank_to") >= place).agg(F.min("length")).first()[0]


def default_rank_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
