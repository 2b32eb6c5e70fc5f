"""Join documents on the Jaccard similarity of their word n-grams, and drop near duplicates.

Documents with identical n-gram sets are deduplicated first. Chosen Path search then groups the sets
that may be similar, and only those candidates' texts are reread for exact comparison. Large groups
are compared in tiles of bounded size. Tiles return a count and one link per set instead of every
pair, and sets close enough to their group's centre to be provably similar skip mutual comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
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
from starwright.llm.chosen_path import find_candidate_groups, embed, label_components
from starwright.operators.components import connected_components
from starwright.operators.joins import lookup, measured
from starwright.session import materialize

# A tile compares two blocks. These are the approximate limits on sets and n-grams per block.
BLOCK_SETS = 768
BLOCK_NGRAMS = 400_000
_COLUMN_BATCH_SIZE = 1024


def _ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    words = TokenizedWords.split(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than n words still yields a single n-gram.
    padded = np.insert(
        words.hashes(pc.utf8_lower), np.repeat(words.offsets[1:], n - 1), 0
    )
    hashes = padded
    for shift in range(1, n):
        hashes = mix64(hashes[:-1]) + padded[shift:]
    sizes = np.maximum(lengths - n + 1, lengths > 0)
    starts = lengths_to_offsets(lengths + n - 1)[:-1]
    hashes = mix64(hashes[np.repeat(starts, sizes) + positions_within_runs(sizes)])
    offsets = lengths_to_offsets(sizes)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_new = (hashes != np.roll(hashes, 1)) | (positions_within_runs(sizes) == 0)
    return hashes[is_new], lengths_to_offsets(is_new)[offsets]


def _compute_signatures(texts: DataFrame, n: int) -> DataFrame:
    """Return one row per id with its n-gram set's ``fingerprint`` and embedding, null if empty."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            ngrams, offsets = _ngram_sets(batch["text"], n)
            has_ngrams = np.diff(offsets) > 0
            bounds = np.unique(offsets)
            digests = list(map(xxhash.xxh3_128_digest, np.split(ngrams, bounds)[1:-1]))
            signatures = {
                "fingerprint": pa.array(digests, pa.binary()),
                **embed(ngrams, bounds),
            }
            indices = pa.array(np.cumsum(has_ngrams) - 1, mask=~has_ngrams)
            columns = {
                name: values.take(indices) for name, values in signatures.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "version")} | columns
            )

    fields = "fingerprint binary, tokens array<int>, sketch array<bigint>"
    per_row = texts.mapInArrow(
        compute_batch_signatures, f"doc_id bigint, version bigint, {fields}"
    )
    min_version = F.min(F.struct("version", "fingerprint", "tokens", "sketch")).alias(
        "chosen"
    )
    per_id = per_row.groupBy("doc_id").agg(F.count("*").alias("n_rows"), min_version)
    return per_id.select("doc_id", "n_rows", "chosen.*")


def _with_ngrams(members: DataFrame, n: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            ngrams, offsets = _ngram_sets(batch["text"], n)
            ngram_lists = to_list_array(offsets, ngrams.view(np.int64))
            yield batch.drop_columns("text").append_column("ngrams", ngram_lists)

    schema = "id bigint, group bigint, copies bigint, ngrams array<bigint>"
    return members.select("id", "group", "copies", "text").mapInArrow(
        shingle_batches, schema
    )


def _flag_core_sets(
    members: DataFrame, threshold: float, count_links: bool
) -> DataFrame:
    """Flag as ``is_core`` the sets in a large group that need not be compared with each other.

    A group's centre contains the n-grams found in most of its sets. By the triangle inequality,
    sets within half the allowed Jaccard distance of the centre are within the allowed distance of
    each other. If links are not counted, they only need to be similar to the most central set.
    """
    large_groups = measured(
        members.groupBy("group").count().filter(F.col("count") > BLOCK_SETS)
    )
    if not large_groups.count:
        return members.withColumn("is_core", F.lit(False))
    centres = (
        lookup(members, large_groups, "group", required=True)
        .select("group", "count", F.explode("ngrams").alias("ngram"))
        .groupBy("group", "count", "ngram")
        .agg(F.count("*").alias("holders"))
        .filter("2 * holders > count")
        .groupBy("group")
        .agg(F.collect_list("ngram").alias("centre"))  # at most twice the mean set size
    )
    overlap = F.size(F.array_intersect("ngrams", "centre"))
    similarity = overlap / (F.size("ngrams") + F.size("centre") - overlap)
    is_near_centre = similarity > (1 + threshold) / 2
    if not count_links:
        grouped = lookup(members, measured(centres), "group", required=True).groupBy(
            "group"
        )
        centres = grouped.agg(
            F.max_by("ngrams", F.struct(similarity, "id")).alias("centre")
        )
        is_near_centre = similarity >= threshold
    is_core = F.when(F.col("centre").isNull(), False).otherwise(is_near_centre)
    flagged = lookup(members, measured(centres), "group").withColumn("is_core", is_core)
    return materialize(flagged.drop("centre"))


def _count_overlaps(
    ngrams: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set other than itself."""
    values = pc.list_flatten(ngrams).to_numpy()
    rows = pc.list_parent_indices(ngrams).to_numpy()
    _, columns, doc_freq = np.unique(values, return_inverse=True, return_counts=True)
    # Merge n-grams found in exactly the same sets (e.g. a shared passage) into one weighted column.
    patterns = np.zeros(len(doc_freq), np.uint64)
    np.add.at(
        patterns, columns, mix64(np.arange(1, len(ngrams) + 1, dtype=np.uint64))[rows]
    )
    _, merged, weights = np.unique(
        patterns[doc_freq > 1], return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[columns] > 1
    rows = rows[is_shared]
    columns = merged[(np.cumsum(doc_freq > 1) - 1)[columns[is_shared]]]

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        incidence = np.zeros((len(ngrams), len(batch_weights)))
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[left] * batch_weights) @ incidence[right].T
    return overlaps


def _find_exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``id``, a connected ``hub``, and ``links``, a partial count of similar documents."""

    def compare_tile(tile: tuple, sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("id")
        ids, copies, blocks = (
            sets[name].to_numpy() for name in ("id", "copies", "block")
        )
        left, right = (np.flatnonzero(blocks == block.as_py()) for block in tile[1:])
        sizes = pc.list_value_length(sets["ngrams"]).to_numpy()
        overlaps = _count_overlaps(sets["ngrams"], left, right)
        is_similar = (
            overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if tile[1] == tile[2] else is_similar
        )
        src, dst = left[rows], right[columns]
        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        hubs = ids[label_components(len(ids), src, dst)]
        return pa.table({"id": ids, "hub": hubs, "links": link_counts}).filter(
            link_counts > 0
        )

    block_fraction = f"greatest(1D / {BLOCK_SETS}, size(ngrams) / {BLOCK_NGRAMS})"
    group_stats = members.groupBy("group").agg(
        F.expr(f"ceil(sum(if(is_core, 0, least({block_fraction}, 1)))) AS rim_blocks"),
        F.expr(f"ceil(sum(if(is_core, least({block_fraction}, 1), 0))) AS core_blocks"),
        F.expr("min(id) FILTER (WHERE is_core) AS core_hub"),
        F.expr("sum(copies) FILTER (WHERE is_core) AS core_copies"),
    )
    members = lookup(members, measured(group_stats), "group")
    core_links = members.filter("is_core").selectExpr(
        "id", "core_hub AS hub", "core_copies - copies AS links"
    )
    block_expr = "int(is_core) * rim_blocks + pmod(xxhash64(id), if(is_core, core_blocks, rim_blocks))"
    partners_expr = "sequence(0, rim_blocks - 1 + if(is_core, 0, core_blocks))"
    tiles = (
        members.filter("rim_blocks > 0")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            *(
                "group",
                "least(block, partner) AS low",
                "greatest(block, partner) AS high",
            ),
            *("block", "id", "copies", "ngrams"),
        )
        .groupBy("group", "low", "high")
    )
    return tiles.applyInArrow(
        compare_tile, "id bigint, hub bigint, links bigint"
    ).unionByName(core_links)


def jaccard_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    small_bucket: int = 1024,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose word ``n``-gram sets have a similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``; ``class_id``, the lowest id in its connected component;
    ``n_links``, the number of other documents it is similar to; ``copy_of``, the lowest id with an
    identical set; and ``n_rows``, the number of rows with its id. Every link is exact, and each is
    found with probability at least ``recall``. If ``count_links`` is false, ``n_links`` is omitted
    and a large group of near duplicates of one text is processed in linear time.

    Texts are split on ASCII whitespace and lower-cased. A text with fewer than ``n`` words forms one
    n-gram, and a null or blank text has no links. Rows that share an id count as one document, using
    the text with the lowest hash. Rows with a null id, and other columns, are ignored. Texts are
    never truncated, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    texts = select_id_and_text(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    signatures = materialize(_compute_signatures(texts, n))
    representative = F.min(
        F.struct(F.col("doc_id").alias("id"), "version", "tokens", "sketch")
    )
    distinct_sets = materialize(
        signatures.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select("fingerprint", "copies", "first.*")
    )

    candidate_groups = find_candidate_groups(
        distinct_sets, threshold, recall, small_bucket
    )
    candidates = measured(
        candidate_groups.join(distinct_sets.select("id", "version", "copies"), "id")
    )
    keyed_texts = texts.withColumnRenamed("doc_id", "id")
    members = lookup(
        keyed_texts, candidates, ["id", "version"], required=True
    ).dropDuplicates(["id"])
    members = _flag_core_sets(
        materialize(_with_ngrams(members, n)), threshold, count_links
    )
    links = materialize(_find_exact_links(members, threshold))

    components = connected_components(links, "id", "hub").withColumnRenamed(
        "node", "id"
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    set_classes = distinct_sets.select("fingerprint", "id", "copies")
    set_classes = set_classes.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    doc_fingerprints = signatures.selectExpr(
        "doc_id",
        "n_rows",
        "coalesce(fingerprint, binary(string(doc_id))) AS fingerprint",
    )
    classified = lookup(doc_fingerprints, set_classes, "fingerprint").selectExpr(
        "doc_id",
        "coalesce(root, id, doc_id) AS class_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(id, doc_id) AS copy_of",
        "n_rows",
    )
    return classified if count_links else classified.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep one row, with all its columns, for the lowest id in each ``jaccard_classes`` class.

    Rows with a null id or no words never share a class with another document, so they are kept.
    """
    classes = jaccard_classes(
        docs, count_links=False, id_column=id_column, text_column=text_column, **options
    )
    duplicates = classes.filter("doc_id != class_id OR n_rows > 1")
    duplicates = measured(duplicates.selectExpr("doc_id", "doc_id = class_id AS stays"))
    keyed_rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text(text_column)).alias("version"),
        F.struct("*").alias("row"),
    )
    flagged = lookup(keyed_rows, duplicates, "doc_id")
    unique_rows = flagged.filter("stays IS NULL").select("row.*")
    if duplicates.rows.filter("stays").isEmpty():
        return unique_rows
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    ranked = flagged.filter("stays").withColumn("place", row_number)
    return unique_rows.union(ranked.filter("place = 1").select("row.*"))
