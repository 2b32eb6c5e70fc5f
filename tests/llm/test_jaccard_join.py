"""Test the Chosen Path similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

from starwright.llm import jaccard_join
from starwright.llm.chosen_path import runs_for_recall
from starwright.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from starwright.llm.queries import near_duplicate_classes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate,
    generate_text,
)
from tests.support import read_rows, collect_sorted_values


def brute_force_jaccard_join(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, class_id, n_links)`` for each document by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        if words := (text or "").lower().encode().split():
            shingles[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
            }
    classes, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = classes[left] | classes[right]
            classes |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in sorted(texts)
    ]


def test_higher_recall_and_lower_thresholds_require_more_runs():
    assert (
        runs_for_recall(0.8, 0.9)
        < runs_for_recall(0.8, 0.999)
        < runs_for_recall(0.6, 0.999)
    )


def test_pairs_exactly_at_threshold_reach_target_recall(spark):
    word_lists = [[f"{pair_id}x{i}" for i in range(54)] for pair_id in range(3000)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (54, 44)]
    assert (
        jaccard_classes(make_documents_df(spark, texts)).filter("n_links = 1").count()
        >= 0.998 * 6000
    )


def test_finds_all_links_with_deep_recursion_tiling_and_cores(cluster, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 25)
    base_text = generate_text(1, 300)
    shared_prefix = generate_text(2, 60)
    edit_chain = [generate_text(3, 200)]
    for step in range(12):
        edit_chain.append(make_near_duplicate(edit_chain[-1], 3, step))
    texts = [make_near_duplicate(base_text, seed % 9, seed) for seed in range(150)]
    texts += [f"{shared_prefix} {generate_text(100 + seed, 70)}" for seed in range(120)]
    texts += [
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text.upper(),
        "a b",
        "A  b",
        "a b c",
    ]
    # Jaccard similarities of exactly 4/5 and 3/4 to the eight-word text.
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "2 3 4 5 6 7 8"]
    result_df = jaccard_classes(make_documents_df(cluster, texts), small_bucket=24)
    assert collect_sorted_values(
        result_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(dict(enumerate(texts)))


def test_classes_are_unchanged_without_link_counting(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10)
    near_duplicates = [
        make_near_duplicate(generate_text(1, 200), seed % 7, seed) for seed in range(40)
    ]
    texts = [
        *near_duplicates,
        *(make_near_duplicate(text, 2, 99) for text in near_duplicates),
    ]
    result_df = jaccard_classes(make_documents_df(spark, texts), count_links=False)
    expected = [row[:2] for row in brute_force_jaccard_join(dict(enumerate(texts)))]
    assert collect_sorted_values(result_df, "doc_id", "class_id") == expected


def test_deduplication_keeps_one_row_per_class_and_all_columns(spark):
    long_text = generate_text(1, 450_000)
    short_text = generate_text(2, 50)
    texts = [
        make_near_duplicate(long_text, 500, 0),
        long_text,
        long_text[:5000],
        short_text,
        short_text,
        short_text,
        None,
        "",
        short_text,
    ]
    docs_df = make_documents_df(spark, texts, ids=[1, 2, 3, 4, 4, 5, 6, 7, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in (None, 1, 3, 4, 6, 7)
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(tiny_dir, "documents")}
    actual = collect_sorted_values(
        near_duplicate_classes(spark, tiny_dir), "doc_id", "class_id", "n_links"
    )
    assert actual == brute_force_jaccard_join(texts)
    assert any(n_links for _, _, n_links in actual)
