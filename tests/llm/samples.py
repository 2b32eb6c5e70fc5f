"""Synthetic texts and vectors for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on ing an st ed wh ly".split(),
    "bb": "eau è oi ment que é ier ç aux".split(),
    "cc": "sch ung ei ö keit ver pf tz ü".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "  Two  spaces,\ttabs\x0b and\r\nlines ",
    "ΣΑΣ İ e\u0301 \u0301x\u00a0y\u2003z \x00 \x1c 😀🦜 漢字かな 𝔘",
    "it's 12345 <|endoftext|> <s> </s>",
    "Stems. With, marks?! . a.b ,c <|ENDOFTEXT|>",
    "a" * 3000,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a copy of ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with operator-internal names."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    return with_clashing_columns(df)


def make_embeddings_df(
    spark: SparkSession, vectors: list, ids: list | None = None
) -> DataFrame:
    rows = list(zip(range(len(vectors)) if ids is None else ids, vectors))
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
        2
    )
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    column_names = "id ids row score count start length vector version secrets part digest shard".split()
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in column_names))
