"""Test the language identification network's gradients and its accuracy on unseen texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from starwright.llm.language_id import (
    identify_languages,
    keep_languages,
    label_language_spans,
    train_language_model,
)
from starwright.llm.queries import document_languages, read_corpus_table
from starwright.llm.recurrent import PADDING, Network
from tests.llm.samples import SYLLABLES, make_documents_df, generate_text
from tests.support import get_physical_plan, read_rows, collect_sorted_values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (None, generate_text(0, 9), "aa"),
        (1, "unlabelled", None),
        (2, None, "xx"),
        (3, "12", "yy"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return train_language_model(docs_df, steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weight.astype(float) for weight in Network.untrained(3, 4, rng))
    )
    windows = rng.integers(4, size=(7, 5))
    labels = np.array([0, 1, 2, 0, 1])
    windows[4:, 0] = PADDING

    def compute_loss(perturbed_network: Network) -> float:
        label_probs = perturbed_network.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(label_probs[windows != PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        weight, delta = getattr(network, name), rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weight + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5, abs=0
        )


def test_predictions_handle_edge_case_texts(spark, model):
    mixed_text = generate_text(1, 2000, "aa") + " " + generate_text(2, 30_000, "cc")
    texts = [
        None,
        "",
        "12 + 34 😀",
        generate_text(99, 6, "bb"),
        generate_text(99, 6, "bb"),
        mixed_text,
    ]
    predictions_df = identify_languages(make_documents_df(spark, texts), model)
    _, languages, scores = zip(
        *collect_sorted_values(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert model.languages == ("aa", "bb", "cc")
    assert languages == ("und", "und", "und", "bb", "bb", "cc")
    assert scores[:3] == (0, 0, 0) and all(0.8 < score <= 1 for score in scores[3:])
    assert get_physical_plan(predictions_df).count(
        "language_of("
    ) == 1 and "Exchange" not in get_physical_plan(predictions_df)


def test_filter_keeps_matching_rows_unchanged(spark, model):
    docs_df = make_documents_df(
        spark, [None, "42", generate_text(50, 20, "aa"), generate_text(50, 20, "bb")]
    )
    assert collect_sorted_values(keep_languages(docs_df, model), "doc_id", "score") == [
        (2, "mine"),
        (3, "mine"),
    ]
    assert collect_sorted_values(keep_languages(docs_df, model, ["bb"]), "doc_id") == [
        3
    ]


def test_spans_mark_language_boundaries(spark, model):
    first_text = generate_text(70, 60, "bb")
    second_text = generate_text(71, 60, "cc")
    labelled_df = label_language_spans(
        make_documents_df(spark, [None, f"{first_text} {second_text}", ""]), model
    )
    null_spans, spans, empty_spans = (
        doc_spans
        for _, doc_spans in collect_sorted_values(
            labelled_df, "doc_id", "language_spans"
        )
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    expected = ["bb"] * len(first_text) + ["cc"] * (len(second_text) + 1)
    assert (
        null_spans == empty_spans == [] and (np.array(labels) == expected).mean() > 0.9
    )


def test_predicts_undetermined_without_training_rows(spark):
    docs_df = make_documents_df(spark, ["some text"]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    model = train_language_model(docs_df)
    assert collect_sorted_values(
        identify_languages(docs_df, model), "lang_pred", "score"
    ) == [("und", 0)]
    assert keep_languages(docs_df, model).count() == 0
    assert identify_languages(docs_df.limit(0), model).count() == 0


def test_filter_is_robust_to_label_noise(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    mislabelled_ids = collect_sorted_values(
        docs_df.filter("lang = 'en' AND n_chars > 1000"), "doc_id"
    )[:3]
    noisy_df = docs_df.selectExpr(
        "*", f"if(doc_id IN {tuple(mislabelled_ids)}, 'en' || doc_id, lang) AS tag"
    )
    model = train_language_model(noisy_df, label_column="tag")
    predictions_df = identify_languages(keep_languages(docs_df, model), model)
    assert predictions_df.filter("lang_pred = lang").count() > 0.99 * docs_df.count()


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(small_dir, "documents")
    }
    rows = document_languages(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
