"""Score texts with an n-gram language model that stores counts in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. N-grams are
keyed by 64-bit hashes. Counts are pre-aggregated map-side and shuffled by key range to the task that
sums that range and builds its filter shard, so frequent n-grams do not cause skew.

The filter grows with the corpus. It is broadcast if it fits within the size limit; otherwise the
lookup keys are shuffled to the shards. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    TokenizedWords,
    to_list_array,
    select_id_and_text,
    mix64,
    lengths_to_offsets,
    positions_within_runs,
    iter_text_slices,
    sanitize_text,
)
from starwright.llm.bloom import (
    LogFrequencyFilter,
    build_shard,
    expected_counts,
    quantise_counts,
    shard_runs,
)
from starwright.operators.joins import lookup
from starwright.session import materialize

# Bytes of training text per filter shard, for each n-gram order.
TEXT_BYTES_PER_SHARD = 8 * 2**20
MAX_BROADCAST_BYTES = 128 * 2**20
# Broadcast exact counts for words with a relative frequency of at least 1 / MAX_COMMON_WORDS, which
# limits the broadcast to this many words. Counts for rarer words are looked up with a join.
MAX_COMMON_WORDS = 2**22

_END_TOKEN = 0x9E3779B97F4A7C14  # end token key; words have even keys, longer n-grams have odd keys
_COUNT_BATCH_SIZE = (
    8 * 2**20
)  # larger batches pre-aggregate more duplicates before the shuffle
_FETCH_BYTES = 16 * 2**20
_SHARD_SCHEMA = "shard bigint, blocks binary, words array<bigint>, counts array<bigint>, tokens bigint"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, "
    "rare array<bigint>"
)


class NgramModel(NamedTuple):
    """A trained model. Each row of ``shards`` has filter ``blocks`` and exact word counts."""

    shards: DataFrame
    shard_count: int
    order: int
    tokens: int
    distinct_tokens: int
    filter_bytes: int

    def word_counts(self) -> DataFrame:
        return self.shards.selectExpr(
            "inline(arrays_zip(words, counts)) AS (word, count)"
        )


class _Ngrams(NamedTuple):
    """Hashed n-grams for a batch of texts. ``keys[n - 1]`` holds the n-gram ending at each token.

    The preceding end token is the context for a text's first word. N-grams that would extend further
    back are not ``complete``. The unigram keys, ``keys[0]``, equal ``vocabulary[codes]``.
    """

    keys: np.ndarray
    complete: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _Ngrams:
        words = TokenizedWords.split(texts)
        unique_words = words._replace(codes=np.arange(len(words.distinct)))
        vocabulary = np.append(
            unique_words.hashes(pc.ascii_lower) << 1, np.uint64(_END_TOKEN)
        )
        # Splitting may leave an unused empty string in the vocabulary; don't give it its own key.
        vocabulary[np.flatnonzero(pc.equal(words.distinct, ""))] = _END_TOKEN
        codes = np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1)
        keys = [vocabulary[codes]]
        for _ in range(1, order):
            keys.append(mix64(mix64(np.roll(keys[-1], 1)) + keys[0]) | 1)
        lengths = np.diff(words.offsets) + 1
        complete = positions_within_runs(lengths) >= np.arange(order)[:, None] - 1
        return cls(
            np.stack(keys), complete, lengths_to_offsets(lengths), vocabulary, codes
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and the inverse indices that reconstruct ``keys``."""
        unique_keys, inverse = np.unique(
            np.append(self.vocabulary, self.keys[1:]), return_inverse=True
        )
        word_indices, ngram_indices = np.split(inverse, [len(self.vocabulary)])
        return unique_keys, np.append(word_indices[self.codes], ngram_indices).reshape(
            self.keys.shape
        )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def train_ngram_model(
    docs: DataFrame, order: int = 2, text_column: str = "text"
) -> NgramModel:
    """Train a model by counting all n-grams of up to ``order`` tokens, with no truncation or pruning.

    A null or empty text counts as one end token. Duplicate rows are counted each time, and other
    columns are ignored. Empty input produces an empty model that assigns every text probability 1.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    shard_count = ceil(order * total_bytes / TEXT_BYTES_PER_SHARD)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _COUNT_BATCH_SIZE):
            keys, complete = _Ngrams.of(batch["text"], order)[:2]
            keys, counts = np.unique(keys[complete], return_counts=True)
            shards, offsets = shard_runs(keys, shard_count)
            # Most n-grams occur only once in a slice, so shuffle those without a count.
            is_singleton = counts == 1
            singleton_offsets = lengths_to_offsets(is_singleton)[offsets]
            columns = {
                "shard": shards,
                "once": to_list_array(
                    singleton_offsets, keys[is_singleton].view(np.int64)
                ),
                "keys": to_list_array(
                    offsets - singleton_offsets, keys[~is_singleton].view(np.int64)
                ),
                "counts": to_list_array(
                    offsets - singleton_offsets, counts[~is_singleton]
                ),
            }
            yield pa.record_batch(columns)

    def aggregate_shard(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            singletons, repeats, repeat_counts = (
                batch[name].flatten() for name in ("once", "keys", "counts")
            )
            keys, counts = _sum_counts_by_key(
                np.concatenate([keys, singletons, repeats]),
                np.concatenate([counts, np.ones(len(singletons)), repeat_counts]),
            )
        is_word = keys & 1 == 0
        columns = {
            "shard": [group_key[0].as_py()],
            "blocks": [build_shard(keys.view(np.uint64), counts).tobytes()],
            "words": to_list_array([0, is_word.sum()], keys[is_word]),
            "counts": to_list_array([0, is_word.sum()], counts[is_word]),
            "tokens": [counts[is_word].sum()],
        }
        yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(
        count_ngrams,
        "shard bigint, once array<bigint>, keys array<bigint>, counts array<bigint>",
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(aggregate_shard, _SHARD_SCHEMA)
    )
    totals = shards.selectExpr(
        "sum(tokens)", "sum(size(words))", "sum(length(blocks))"
    ).first()
    return NgramModel(shards, shard_count, order, *(total or 0 for total in totals))


def _collect_filter(model: NgramModel) -> LogFrequencyFilter:
    """Collect a filter that is small enough to broadcast, a few shards at a time."""
    sizes = np.ones(
        model.shard_count, np.int64
    )  # a shard with no keys has one empty block
    for shard, size in model.shards.selectExpr(
        "shard", "length(blocks) DIV 8"
    ).collect():
        sizes[shard] = size
    offsets = lengths_to_offsets(sizes)
    fetch_count = ceil(model.filter_bytes / _FETCH_BYTES)
    blocks = np.zeros(offsets[-1], np.uint64)
    for fetch_index in range(fetch_count):
        shard_batch = model.shards.filter(F.col("shard") % fetch_count == fetch_index)
        for shard, shard_bytes in shard_batch.select("shard", "blocks").collect():
            blocks[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                shard_bytes, np.uint64
            )
    return LogFrequencyFilter(blocks, offsets)


def _lookup_word_counts(
    keys: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the count for each key found in the sorted ``words``, or 0 if it is missing."""
    word_indices = np.flatnonzero(keys & 1 == 0)
    positions = words.searchsorted(keys[word_indices])
    key_counts = np.zeros(len(keys), np.int64)
    key_counts[word_indices] = counts[positions] * (
        words[positions] == keys[word_indices]
    )
    return key_counts


def _make_scorer(
    model: NgramModel, context_weight: float
) -> Callable[..., pa.RecordBatch]:
    """Build a function that scores a batch, given a callback that looks up levels for sorted keys.

    Common words have the most levels and appear in every batch. Their exact counts are broadcast,
    so the callback also receives the known levels and can skip probing the filter for them.
    """
    order = model.order
    smoothed_total = model.tokens + model.distinct_tokens + 1
    common_words = (
        model.word_counts()
        .filter(F.col("count") >= model.tokens / MAX_COMMON_WORDS)
        .toArrow()
    )
    # Append the maximum key as a sentinel so that binary search results stay in bounds.
    words = np.append(common_words["word"], -1).view(np.uint64)
    sorted_lookup = (
        np.sort(words),
        np.append(common_words["count"], 0)[np.argsort(words)],
    )
    common_words = model.shards.sparkSession.sparkContext.broadcast(sorted_lookup)

    def score_batch(batch: pa.RecordBatch, lookup_levels: Callable) -> pa.RecordBatch:
        ngrams = _Ngrams.of(batch["text"], order)
        keys = ngrams.keys
        complete = ngrams.complete
        offsets = ngrams.offsets
        unique_keys, inverse = ngrams.distinct()
        exact_counts = _lookup_word_counts(unique_keys, *common_words.value)
        levels = (
            lookup_levels(unique_keys, quantise_counts(exact_counts))[inverse]
            * complete
        )
        probabilities = np.minimum((expected_counts(levels[0]) + 1) / smoothed_total, 1)
        for lower_order, higher_order, is_complete in zip(
            levels, levels[1:], complete[1:]
        ):
            context = np.roll(lower_order, 1) * is_complete
            # An n-gram is never more frequent than its parts; capping removes many false positives.
            np.minimum(higher_order, np.minimum(lower_order, context), out=higher_order)
            conditional = expected_counts(higher_order) / np.maximum(
                expected_counts(context), 1
            )
            probabilities += (
                context_weight * (context > 0) * (conditional - probabilities)
            )

        counts = exact_counts[inverse[0]]
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(counts > 0, offsets[:-1]),
            "log_counts": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
            "rare": to_list_array(
                lengths_to_offsets(counts == 0)[offsets],
                keys[0, counts == 0].view(np.int64),
            ),
        }
        return pa.record_batch(columns)

    return score_batch


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, score: Callable
) -> DataFrame:
    filter_broadcast = texts.sparkSession.sparkContext.broadcast(
        tuple(_collect_filter(model))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = LogFrequencyFilter(*filter_broadcast.value)
        return (
            score(batch, bloom_filter.levels) for batch in iter_text_slices(batches)
        )

    return texts.mapInArrow(score_partition, _SCORE_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, score: Callable
) -> DataFrame:
    """Score texts in bundles, shuffling each bundle's distinct keys to the shards for lookup."""
    order = model.order
    shard_count = model.shard_count

    def bundle_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                {"docs": to_list_array([0, len(batch)], batch.to_struct_array())}
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, docs in zip(batch["bundle"], batch["docs"]):
                keys = np.unique(_Ngrams.of(docs.values.field("text"), order).keys)
                shards, offsets = shard_runs(keys, shard_count)
                columns = [
                    pa.repeat(bundle_id, len(shards)),
                    shards,
                    to_list_array(offsets, keys.view("i8")),
                ]
                yield pa.record_batch(columns, ["bundle", "shard", "keys"])

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the requested levels. Each shard's filter row must directly precede its requests."""
        shard_cache = {}
        for batch in batches:
            levels = []
            for shard, blocks, keys in zip(
                batch["shard"], batch["blocks"], batch["keys"]
            ):
                if blocks.is_valid:
                    data = np.frombuffer(blocks.as_py(), np.uint64)
                    shard_cache = {
                        shard: LogFrequencyFilter(data, np.array([0, len(data)]))
                    }
                    levels.append(None)
                elif shard in shard_cache:
                    levels.append(
                        shard_cache[shard].levels(
                            keys.values.to_numpy().view(np.uint64)
                        )
                    )
                else:
                    levels.append(np.zeros(len(keys), np.int8))
            level_lists = pa.array(levels, pa.list_(pa.int8()))
            yield batch.select(["bundle", "shard"]).append_column(
                "levels", level_lists
            ).drop_null()

    def score_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, levels in zip(batch["docs"], batch["levels"]):
                doc_batch, key_levels = (
                    pa.RecordBatch.from_struct_array(docs.values),
                    levels.values,
                )
                yield score(
                    doc_batch, lambda *_, key_levels=key_levels: key_levels.to_numpy()
                )

    bundles = texts.mapInArrow(
        bundle_docs, "docs array<struct<doc_id: bigint, text: string>>"
    )
    bundles = materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    responses = (
        bundles.mapInArrow(
            build_requests, "bundle bigint, shard bigint, keys array<bigint>"
        )
        .unionByName(model.shards.select("shard", "blocks"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("bundle"))
        .mapInArrow(probe_shards, "bundle bigint, shard bigint, levels array<tinyint>")
        .groupBy("bundle")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(shard, levels))).levels) AS levels"
            )
        )
    )
    return bundles.join(responses.hint("merge"), "bundle").mapInArrow(
        score_bundles, _SCORE_SCHEMA
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    context_weight: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability from the filter's counts, with Jelinek-Mercer
    smoothing: each known context is weighted by ``context_weight`` and interpolated with the next
    lower order, down to add-one unigrams. ``base_score`` is the log10 probability from exact add-one
    unigram counts alone, and ``n_known`` counts the text's tokens that were seen in training.

    A null or empty text counts as one end token. Each row is scored independently and without
    truncation, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    can_broadcast = model.filter_bytes <= MAX_BROADCAST_BYTES
    texts = select_id_and_text(docs, id_column, text_column)
    scorer = _make_scorer(model, context_weight)
    scored = (_score_by_broadcast if can_broadcast else _score_by_shuffle)(
        texts, model, scorer
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_counts = lookup(rare_words, model.word_counts().hint("shuffle_hash"), "word")
    rare_stats = rare_counts.groupBy("row").agg(
        F.count("count").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    smoothed_total = model.tokens + model.distinct_tokens + 1
    return scored.join(rare_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(rare_known, 0) AS n_known",
        f"log_counts + coalesce(rare_logs, 0) - n_tokens * log10({smoothed_total}) AS base_score",
        "score",
    )
