"""Identify languages with a recurrent network that labels every byte of a text.

The network is trained on a bounded sample, and its roughly 27,000 weights are serialised with each
task. A document's probabilities are averaged over all its bytes. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
    sanitize_text,
)
from starwright.llm.recurrent import PADDING, WINDOW_SIZE, Network

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_STEP = 48
_WINDOW_BATCH_SIZE = 1024


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract fixed-size byte windows at ``starts``, padding positions at or beyond ``ends``."""
    indices = starts + np.arange(WINDOW_SIZE)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), PADDING)


class LanguageModel(NamedTuple):
    """A trained network and its language labels."""

    languages: tuple[str, ...]
    network: Network | None

    def byte_probabilities(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the source row indices and per-byte probabilities for each batch of windows."""
        if self.network is None:
            return
        data, offsets = flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_SIZE)
        rows = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[rows] + WINDOW_SIZE * positions_within_runs(window_counts)
        for batch_start in range(0, len(rows), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(data, starts[batch], offsets[rows[batch] + 1])
            yield rows[batch], self.network.probabilities(windows)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its mean-pooled probability."""
        sums = np.zeros((len(texts), 1 + len(self.languages)))
        for rows, probabilities in self.byte_probabilities(texts):
            np.add.at(sums[:, 1:], rows, probabilities.sum(axis=0).T)
        sums *= np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))[:, None]
        labels = pa.array([UNDETERMINED, *self.languages]).take(sums.argmax(axis=1))
        scores = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def has_letter(text_column: str) -> Column:
    """Return whether the text contains a Unicode letter. The result is never null."""
    return sanitize_text(text_column).rlike(_LETTER_PATTERN)


def _sample_training_data(
    labelled: DataFrame, counts: dict[str, int], max_rows: int, excerpt_chars: int
) -> list[tuple]:
    """Sample up to ``max_rows`` distinct (language, excerpt) pairs, roughly balanced by language."""
    if not counts:
        return []
    count_by_language = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )
    row_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52))
    start = 1 + row_hash % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpts = labelled.select(
        (row_hash / 2**52 * count_by_language[F.col("lang")]).alias("turn"),
        "lang",
        F.substring("text", start.cast("int"), F.lit(excerpt_chars)).alias("excerpt"),
    )
    sample = (
        excerpts.filter(F.col("turn") < max_rows / len(counts))
        .orderBy("turn")
        .limit(max_rows)
    )
    return sorted({(row.lang, row.excerpt) for row in sample.collect()})


def train_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    max_rows: int = 4000,
    excerpt_chars: int = 2000,
    units: int = 16,
    steps: int = 160,
    seed: int = 0,
    max_lift: float = 4,
) -> LanguageModel:
    """Train a network with ``units`` hidden units per direction by backpropagation through time.

    Training uses a sample of at most ``max_rows`` rows, balanced across languages, and an excerpt
    of at most ``excerpt_chars`` from a random offset in each. Ids are only used for sampling.
    Rows with no label or no letters are skipped; if none remain, the model predicts undetermined
    for every text. Increase ``units`` and ``steps`` for many or similar languages.

    Languages are weighted by the square root of their row count in all of ``docs``, which upsamples
    rare ones. A row's weight is capped at ``max_lift`` times that of a row in the most common
    language, so a few mislabelled rows cannot outweigh their true language. Raise the cap for very
    rare languages with reliable labels.
    """
    labelled = docs.select(
        F.col(id_column).alias("doc_id"),
        sanitize_text(text_column).alias("text"),
        F.col(label_column).cast("string").alias("lang"),
    ).filter(F.col("lang").isNotNull() & has_letter("text"))
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart")
    sample = _sample_training_data(labelled, counts, max_rows, excerpt_chars)
    if not sample:
        return LanguageModel((), None)
    sample_labels, excerpts = zip(*sample)
    languages = tuple(dict.fromkeys(sample_labels))
    class_offsets = lengths_to_offsets(
        np.array([sample_labels.count(lang) for lang in languages])
    )
    data, offsets = flatten_bytes(pa.array(excerpts))
    class_sizes = np.array([counts[lang] for lang in languages], float)
    weights = class_sizes * np.minimum(
        np.sqrt(class_sizes.max() / class_sizes), max_lift
    )
    rng = np.random.default_rng(seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            labels = rng.choice(
                len(languages), _WINDOWS_PER_STEP, p=weights / weights.sum()
            )
            rows = rng.integers(class_offsets[labels], class_offsets[labels + 1])
            starts = rng.integers(offsets[rows], offsets[rows + 1])
            # Truncate some windows to mimic short texts and the final window of a text.
            ends = np.minimum(
                offsets[rows + 1], starts + rng.integers(4, 4 * WINDOW_SIZE, len(rows))
            )
            yield _extract_windows(data, starts, ends), labels

    network = Network.untrained(len(languages), units, rng)
    network.fit(generate_batches(), np.linspace(0.04, 0.002, steps).tolist())
    return LanguageModel(languages, network)


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict_batch(sanitize_text(text_column))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, pooled over the whole text.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that
    sorts first. All rows are kept, including duplicates, and existing columns with these names are
    overwritten. Empty input produces empty output.
    """
    prediction = _predict_language(model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Matching rows are returned unchanged. The defaults accept any language the model was trained on,
    including an even mix of two. Texts that are null or have no letters are always dropped.
    """
    prediction = _predict_language(model, text_column)
    allowed = [
        lang for lang in model.languages if languages is None or lang in languages
    ]
    score = prediction["score"]
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (score >= min_score) & (score > 0)
    )


def label_language_spans(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``language_spans``: runs of code points with the same label, with exclusive end offsets.

    The spans cover the whole text and show where a multilingual document switches language. Null or
    empty texts have no spans. All rows are kept; an existing column with this name is overwritten.
    """
    span_type = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def to_spans(labels: np.ndarray) -> list[tuple[str, int, int]]:
        starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
        bounds = zip(starts, [*starts[1:], len(labels)])
        return [(model.languages[labels[start]], start, end) for start, end in bounds]

    @F.arrow_udf("array<struct<lang: string, start: bigint, end: bigint>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        label_batches = [
            probabilities.argmax(axis=1).T[probabilities.any(axis=1).T].astype(np.int16)
            for _, probabilities in model.byte_probabilities(texts)
        ]
        if not label_batches:
            return pa.array([[]] * len(texts), pa.list_(span_type))
        data, offsets = flatten_bytes(texts)
        labels = np.split(np.concatenate(label_batches), offsets[1:-1])
        is_lead_byte = np.split(data & 0xC0 != 0x80, offsets[1:-1])
        return pa.array(
            [to_spans(row[mask]) for row, mask in zip(labels, is_lead_byte)],
            pa.list_(span_type),
        )

    return docs.withColumn("language_spans", predict_spans(sanitize_text(text_column)))
