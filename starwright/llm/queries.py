"""Queries that run the corpus operators with production settings on the tables in ``data_dir``."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.approximate_search import build_index, nearest_neighbours
from starwright.llm.batches import configure_arrow_batch_size
from starwright.llm.chat import ChatTemplate, format_conversations, extract_masked_texts
from starwright.llm.exact_search import exact_top_k, quantise_vectors
from starwright.llm.jaccard_join import jaccard_classes
from starwright.llm.language_id import identify_languages, train_language_model
from starwright.llm.ngram_model import score_texts, train_ngram_model
from starwright.llm.packing import chunk_documents, pack_pieces
from starwright.llm.secret_scan import BASE_RULES, scan_secrets
from starwright.llm.sentence_pieces import encode_pieces
from starwright.llm.warc import register_warc
from starwright.llm.web_archive import archive_pages, read_pages
from starwright.session import new_scratch_path

END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the one fold out of ``num_folds`` that is held out from training."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that it round-trips through decoding."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text extracted from the output.

    Partial SHA-256 digests cannot be combined, so unlike formatting, hashing needs the whole
    conversation in one row. Only multi-part conversations incur the extra shuffle.
    """
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed = format_conversations(turns, template).withColumn(
        "turns", template.parse(formatted)
    )
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    parts = parsed.select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(
            extract_masked_texts(formatted, F.col("loss_mask"), template), ""
        ).alias("loss"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss")))
    multipart_groups = parts.filter("n_parts > 1").groupBy("conv_id")
    merged = multipart_groups.agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("lines", "loss")
        ),
    )
    conversations = (
        parts.filter("n_parts = 1").drop("part", "n_parts").unionByName(merged)
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(lines, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    classes = jaccard_classes(read_corpus_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by quantised inner product."""
    vectors = quantise_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model, holding out a seventh of them from training."""
    configure_arrow_batch_size(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(7)
    model = train_ngram_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document chunk in 4096-token sequences, without token ids."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return pack_pieces(chunk_documents(docs, path, END_OF_DOCUMENT, keep_ids=False))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences; see ``packing_plan``."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetched_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Write all pages to WARC archives in ``output_dir`` and read them back."""
    register_warc(spark)
    output_dir = output_dir or new_scratch_path(spark)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), output_dir, fetched_at)
    return read_pages(spark, output_dir).drop("url", "html")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return its 5 approximate nearest neighbours, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )
