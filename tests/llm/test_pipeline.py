"""Test that each pipeline stage feeds the next. The documents and the credential are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    make_near_duplicate,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_values


def run_pipeline(spark, data_dir, rows):
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    docs_df = docs_df.selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    with_clashing_columns(docs_df).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    ]
    clean_rows += [(24, generate_text(24, 40_000), None)]
    credential_row = (30, generate_text(30, 50) + " password=hunter2222", "aa")
    invalid_rows = [(40, None, "aa"), (41, "", None), (42, "1 2 3", "bb")]
    duplicate_rows = [
        clean_rows[0],
        (50, clean_rows[1][1], "bb"),
        (51, make_near_duplicate(clean_rows[2][1], 1, 0), "cc"),
    ]
    packed_df = run_pipeline(
        spark, tmp_path, [*clean_rows, credential_row, *invalid_rows, *duplicate_rows]
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS) for df in stage_dfs[:-1]
    )
    assert collect_sorted_values(stage_dfs[0], "doc_id") == [0, *range(25), 30, 50, 51]
    assert collect_sorted_values(stage_dfs[1], "doc_id", "text", "lang") == [
        *clean_rows,
        credential_row,
    ]
    redacted_row = (30, generate_text(30, 50) + " [REDACTED]", "aa")
    assert collect_sorted_values(stage_dfs[2], "doc_id", "text", "lang") == [
        *clean_rows,
        redacted_row,
    ]
    assert stage_dfs[2].filter("n_chars != length(text)").count() == 0
    assert collect_sorted_values(packed_df.filter("start = 0"), "doc_id") == [
        *range(25),
        30,
    ]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = make_documents_df(
        spark, [None, "", "1 2 3", generate_text(0, 20)]
    ).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    assert collect_sorted_values(
        corpus_pipeline.keep_recognised_languages(spark, docs_df, ""), "doc_id"
    ) == [3]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
