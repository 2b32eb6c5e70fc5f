"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to shared storage and read back, so losing an executor recomputes at
most part of one stage. All stages but the last return the ``documents`` schema. Every stage reads
text without truncation, ignores extra columns, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.batches import configure_arrow_batch_size
from starwright.llm.jaccard_join import drop_near_duplicates
from starwright.llm.language_id import has_letter, keep_languages, train_language_model
from starwright.llm.queries import packing_plan, read_corpus_table
from starwright.llm.secret_scan import redact_secrets
from starwright.session import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Configure the Arrow batch size for long texts and select only the document columns."""
    configure_arrow_batch_size(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_recognised_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and filter out unrecognised languages.

    Texts that are null, empty or have no letters are dropped. Unlabelled documents are classified
    like any other, and duplicate rows get the same result. If no document has a label, there are
    no languages to match against, so every text containing a letter is kept.
    """
    docs = _prepare_documents(spark, docs)
    model = train_language_model(docs)
    return (
        keep_languages(docs, model)
        if model.languages
        else docs.filter(has_letter("text"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Clusters use a Jaccard similarity threshold of 0.8 over five-word shingles. Exact duplicate
    rows are kept once. Documents without an id or without words are always kept.
    """
    return drop_near_duplicates(_prepare_documents(spark, docs))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted rows.

    No rows are dropped. Clean, empty and null texts are left unchanged.
    """
    redacted = redact_secrets(
        _prepare_documents(spark, docs).withColumn("original", F.col("text"))
    )
    is_changed = F.col("text") != F.col("original")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop("original")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences; a null or empty text counts as one end token."""
    return packing_plan(_prepare_documents(spark, docs))


STAGES = [
    ("language_id", keep_recognised_languages),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new ``<output>/<stage>`` directory."""
    output = output or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
