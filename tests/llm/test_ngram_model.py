"""Test base scores against exact counts and the Bloom filter n-gram model against an exact one."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import chain, pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import bloom, ngram_model
from starwright.llm.bloom import LogFrequencyFilter, build_shard, expected_counts
from starwright.llm.ngram_model import score_texts, train_ngram_model
from starwright.llm.queries import document_likelihoods
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import read_rows, collect_sorted_values

END = None
RESULT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def tokens_of(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def compute_expected_base_metrics(
    text: str | None, counts: Counter, denominator: int
) -> tuple:
    token_counts = [counts[token] for token in tokens_of(text)]
    score = sum(log10((count + 1) / denominator) for count in token_counts)
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        pytest.approx(score, rel=1e-10),
    )


def test_filter_never_undercounts_and_has_few_false_positives():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 20_000), dtype=np.uint64)
    counts = rng.zipf(1.5, len(keys))
    blocks = build_shard(keys, counts)
    bloom_filter = LogFrequencyFilter(blocks, np.array([0, len(blocks)]))
    ratios = expected_counts(bloom_filter.levels(keys)) / counts
    assert ratios.min() > 0.8 and (ratios < 1.26).mean() > 0.97
    assert (bloom_filter.levels(absent_keys) > 0).mean() < 0.03


def test_levels_are_independent_of_known_levels_and_probe_batch_size(monkeypatch):
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=20_000, dtype=np.uint64)
    counts = rng.zipf(1.5, len(keys)) - 1
    blocks = build_shard(keys, counts)
    bloom_filter = LogFrequencyFilter(blocks, np.array([0, len(blocks)]))
    probed_levels = bloom_filter.levels(keys)
    inserted_levels = bloom.quantise_counts(counts)
    assert (probed_levels > inserted_levels).any()
    monkeypatch.setattr(bloom, "_PROBED_AT_ONCE", 999)
    for known_levels in (None, inserted_levels // 2, inserted_levels):
        assert (bloom_filter.levels(keys, known_levels) == probed_levels).all()
    assert len(bloom_filter.levels(keys[:0])) == 0


def test_frequent_words_are_not_probed_at_every_level(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(200))
    model = train_ngram_model(make_documents_df(spark, [text] * 500), order=1)
    scorer = ngram_model._make_scorer(model, 0.4)
    bloom_filter = ngram_model._collect_filter(model)
    probe_counts = []
    original_entries = bloom._entries
    monkeypatch.setattr(
        bloom,
        "_entries",
        lambda keys, *args: probe_counts.append(len(keys))
        or original_entries(keys, *args),
    )
    scorer(pa.record_batch({"doc_id": [1], "text": [text]}), bloom_filter.levels)
    assert model.distinct_tokens <= sum(probe_counts) < 2 * model.distinct_tokens


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize(
    "texts", [[""], [" ", "", "\t\n"], ["a A  b", "", " b a", "a A  b"]]
)
def test_distinct_keys_handle_empty_duplicate_and_mixed_case_texts(texts, order):
    ngrams = ngram_model._Ngrams.of(pa.array(texts), order)
    distinct_keys, inverse_indices = ngrams.distinct()
    assert distinct_keys.tolist() == np.unique(ngrams.keys).tolist()
    assert distinct_keys[inverse_indices].tolist() == ngrams.keys.tolist()


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_scores_agree_and_match_exact_counts(
    spark, monkeypatch, order
):
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_SHARD", 2000)
    monkeypatch.setattr(ngram_model, "MAX_COMMON_WORDS", 300)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, 80) for seed in range(30)),
    ]
    texts = [
        *train_texts,
        generate_text(40, 50, "bb"),
        generate_text(41, 400_000),
        train_texts[-1].upper(),
    ]
    model = train_ngram_model(make_documents_df(spark, train_texts), order)
    counts = Counter(chain.from_iterable(map(tokens_of, train_texts)))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    results = []
    for broadcast_limit in (model.filter_bytes, model.filter_bytes - 1):
        monkeypatch.setattr(ngram_model, "MAX_BROADCAST_BYTES", broadcast_limit)
        results.append(
            collect_sorted_values(
                score_texts(make_documents_df(spark, texts), model), *RESULT_COLUMNS
            )
        )
    expected = [
        compute_expected_base_metrics(text, counts, counts.total() + len(counts) + 1)
        for text in texts
    ]
    assert (
        [row[1:4] for row in results[0]] == expected == [row[1:4] for row in results[1]]
    )
    assert [row[4] for row in results[0]] == [row[4] for row in results[1]]


def test_scores_approximate_exact_bigram_model_and_reward_word_order(spark):
    train_texts = [generate_text(seed % 40, 100) for seed in range(60)]
    shuffled_text = " ".join(random.Random(0).sample(train_texts[0].split(), 100))
    texts = [
        train_texts[0],
        shuffled_text,
        generate_text(99, 200),
        generate_text(99, 200, "cc"),
    ]
    unigram_counts = Counter(chain.from_iterable(map(tokens_of, train_texts)))
    bigram_counts = Counter(
        bigram for text in train_texts for bigram in pairwise([END, *tokens_of(text)])
    )

    def compute_probability(prev_word, word) -> float:
        unigram_prob = (unigram_counts[word] + 1) / (
            unigram_counts.total() + len(unigram_counts) + 1
        )
        return (
            0.4 * bigram_counts[prev_word, word] / unigram_counts[prev_word]
            + 0.6 * unigram_prob
            if unigram_counts[prev_word]
            else unigram_prob
        )

    exact_scores = [
        sum(
            log10(compute_probability(*bigram))
            for bigram in pairwise([END, *tokens_of(t)])
        )
        for t in texts
    ]
    scored_df = score_texts(
        make_documents_df(spark, texts),
        train_ngram_model(make_documents_df(spark, train_texts)),
    )
    scores = [score for _, score in collect_sorted_values(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(exact_scores, rel=0.04)
    assert scores[0] > scores[1] and scores[2] > scores[3]


def test_handles_empty_tables_and_duplicate_or_null_ids(spark):
    docs_df = make_documents_df(spark, ["a b", "a b", None], ids=[1, 1, None])
    model = train_ngram_model(docs_df.limit(0))
    actual = collect_sorted_values(score_texts(docs_df, model), *RESULT_COLUMNS)
    assert actual == [(None, 1, 0, 0, 0), (1, 3, 0, 0, 0), (1, 3, 0, 0, 0)]
    assert score_texts(docs_df.limit(0), model).count() == 0


def test_query_excludes_held_out_documents_from_training(spark, tiny_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(tiny_dir, "documents")}
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens_of(texts[doc_id])
    )
    rows = document_likelihoods(spark, tiny_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = compute_expected_base_metrics(
            texts[row.doc_id], counts, counts.total() + len(counts) + 1
        )
        assert (row.n_tokens, row.n_known, row.base_score) == expected
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
