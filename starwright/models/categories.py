"""Predict product categories from text with complement naive Bayes (Rennie et al., 2003).

The model is a table of word counts per label, so there is no limit on labels or vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import normalize_text
from starwright.operators.joins import lookup, measured
from starwright.operators.numbering import with_consecutive_keys
from starwright.schema import PRODUCT_SNAPSHOTS
from starwright.session import materialize
from starwright.sources.tables import read_table


def _split_train_test(snapshots: DataFrame) -> DataFrame:
    """Return each product's latest ``text`` and ``label``, holding out 20% of labelled rows."""
    latest = (
        snapshots.filter("id IS NOT NULL")
        .groupBy(F.expr("id AS product_id"))
        .agg(F.expr("max(struct(load_ts, category, title, description)) AS record"))
    )
    labelled = latest.select(
        "product_id",
        F.nullif(normalize_text("record.category"), F.lit("")).alias("label"),
        F.expr("concat_ws(' ', record.title, record.description) AS text"),
    )
    hash_order = [F.isnull("label"), F.xxhash64("product_id"), "product_id"]
    return with_consecutive_keys(labelled, "turn", hash_order).selectExpr(
        "* EXCEPT (turn)",
        """CASE WHEN label IS NULL THEN 'unlabelled' WHEN turn % 5 = 0 THEN 'test' ELSE 'train'
           END AS split""",
    )


def _predict_labels(words: DataFrame) -> DataFrame:
    """Predict the label with the lowest complement likelihood for each product.

    Only labels that share a word with the product are considered.
    """
    counts = materialize(
        words.filter("split = 'train'").groupBy("word", "label").count()
    )
    total, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(DISTINCT word)"
    ).first()
    word_totals = counts.groupBy("word").agg(F.expr("sum(count) AS word_total"))
    label_totals = counts.groupBy("label").agg(F.expr("sum(count) AS label_total"))
    weights = lookup(
        lookup(counts, word_totals, "word"), label_totals, "label"
    ).selectExpr(
        "word",
        "label",
        "ln((word_total + 1) / (word_total - count + 1)) AS evidence",
        f"ln({total + vocab_size} - label_total) AS per_word",
    )
    # Sum as decimals so the score does not depend on aggregation order.
    score = (
        "sum(cast(evidence AS decimal(18, 9))) + max(word_count * per_word) AS score"
    )
    matches = lookup(words.drop("label"), measured(weights), "word", required=True)
    scores = matches.groupBy("product_id", "label").agg(F.expr(score))
    return scores.groupBy("product_id").agg(
        F.expr("max(struct(score, label)).label AS predicted")
    )


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, including those dropped at load for lacking one.

    The model is fit on the 'train' split only, so the 'test' split can be used to evaluate it.
    """
    products = _split_train_test(read_table(spark, data_dir, PRODUCT_SNAPSHOTS))
    tokenize_expr = (
        r"array_distinct(regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0)) AS words"
    )
    words = products.selectExpr("*", tokenize_expr).selectExpr(
        "product_id",
        "label",
        "split",
        "size(words) AS word_count",
        "explode(words) AS word",
    )
    label_counts = products.filter("split = 'train'").groupBy("label").count()
    majority_label = label_counts.agg(
        F.expr("max(struct(count, label)).label")
    ).first()[0]
    predicted = F.coalesce("predicted", F.lit(majority_label)).alias("predicted")
    predictions = products.join(_predict_labels(words), "product_id", "left")
    return predictions.select("product_id", "label", "split", predicted)
