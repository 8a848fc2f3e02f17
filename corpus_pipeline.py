"""Clean a document corpus for language-model training, one stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is
written as Parquet under ``spark.checkpoint.dir`` and read again as the next
stage's documents, so a lost executor never repeats an earlier stage.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import decontamination, pieces, pseudonyms, simhash, toxicity
from quotelake.llm.jobs import pseudonym_key, toxicity_model
from quotelake.session import fresh_path, shared_root
from quotelake.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside one column with all others, so that what an operator adds replaces none of them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("text", "_others.*").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity lies below the threshold of their language."""
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return _unpacked(toxicity.add_toxicity(_packed(docs), model).where("score < 0.5"), docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.keep_one_per_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of which less than a twentieth of the words lies in benchmark test strings."""
    marked = decontamination.mark_benchmark_words(_packed(docs), read_table(spark, folder, "benchmark"))
    return _unpacked(marked.where(~decontamination.is_contaminated()), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms; ``n_chars`` follows the new text."""
    out = _unpacked(pseudonyms.replace_personal_data(_packed(docs), pseudonym_key(spark)), docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids that a model is trained on."""
    return pieces.add_piece_ids(docs, pieces.load_model(pieces.default_model_file()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", hide_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(shared_root(spark), f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
