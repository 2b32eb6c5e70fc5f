"""Exact, level-wise frequent itemset mining.

Candidates are generated only from two frequent itemsets that share a prefix and a basket. Baskets
are never truncated; two optimizations limit the cost of large ones instead:

* A large basket is split into tiles of bounded size, which run in separate tasks.
* An itemset with support ``n`` still occurs after excluding any ``n - 1`` baskets. So up to
  ``n - 1`` oversized baskets can skip candidate generation and be counted with per-item bitmasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_or_zero
from starwright.operators.joins import MeasuredTable, lookup, measured
from starwright.operators.unions import union_all
from starwright.session import JobPool, materialize

# Larger baskets are split into slices of about this many items. A tile covers one or two slices.
SLICE_ITEMS = 256
# Only baskets with more items than this are worth counting with a bitmask.
GIANT_ITEMS = 1024
_MASK_BITS = 63

# A candidate itemset consists of a frequent prefix plus two more items.
_ITEMSET_COLUMNS = ["first", "item", "prefix"]


@dataclass(frozen=True)
class Itemsets:
    """The result of ``frequent_itemsets``.

    ``singles`` has each frequent ``item`` and ``larger`` each frequent itemset of two or more
    ``items``, as a sorted array. In both, ``baskets`` is the support count.
    """

    basket_count: int
    singles: DataFrame
    larger: DataFrame


def _find_large_baskets(basket_items: DataFrame) -> tuple[MeasuredTable, int]:
    """Return the baskets that may need slicing, with their ``size``, and the total basket count.

    Distinct items are counted only for the few baskets that have many rows.
    """
    large_basket_id = F.expr(f"if(count > {SLICE_ITEMS}, basket, NULL) AS basket")
    large_baskets = measured(
        basket_items.groupBy("basket").count().groupBy(large_basket_id).count()
    )
    sizes = (
        lookup(basket_items, large_baskets, "basket", required=True)
        .groupBy("basket")
        .agg(F.expr("count(DISTINCT item) AS size"))
    )
    return measured(sizes), large_baskets.rows.agg(sum_or_zero("count")).first()[0]


def _build_basket_bitmasks(
    basket_items: DataFrame, basket_ids: Sequence[int]
) -> MeasuredTable:
    """Build a ``mask`` per item (``member``), with a bit set for each listed basket containing it."""
    bit_index = (
        F.array_position(F.lit(basket_ids).cast("array<bigint>"), F.col("basket")) - 1
    )
    item_bits = basket_items.filter(F.col("basket").isin(basket_ids)).withColumn(
        "bit", bit_index
    )
    per_item = item_bits.groupBy(F.expr("item AS member"))
    return measured(per_item.agg(F.expr("bit_or(shiftleft(1L, int(bit))) AS mask")))


def _build_tiles(occurrences: DataFrame) -> DataFrame:
    """Group the items of each basket and ``prefix`` into tiles so that every pair shares a tile."""
    item_slice = "pmod(hash(item), slices)"
    replicated = occurrences.selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS facing"
    )
    tile_key = (
        F.expr(f"least({item_slice}, facing) AS low"),
        F.expr(f"greatest({item_slice}, facing) AS high"),
    )
    return replicated.groupBy("basket", "slices", "prefix", *tile_key).agg(
        F.expr("sort_array(collect_set(item)) AS items")
    )


def _extend_itemsets(tiles: DataFrame) -> DataFrame:
    """Generate candidates from pairs of itemsets in a basket that differ only in the last item."""
    return (
        tiles.selectExpr("*", "posexplode(items) AS (place, first)")
        .selectExpr("*", "explode(slice(items, place + 2, size(items))) AS item")
        .filter("low = high OR pmod(hash(first), slices) != pmod(hash(item), slices)")
        .select("basket", "slices", "prefix", "first", "item")
    )


def _add_bitmask_support(support_counts: DataFrame, masks: MeasuredTable) -> DataFrame:
    """Add to each itemset's ``baskets`` count the masked baskets that contain all of its items."""
    exploded = support_counts.selectExpr(
        "*", "explode(concat(prefix, array(first, item))) AS member"
    )
    return (
        lookup(exploded, masks, "member")
        .groupBy(*_ITEMSET_COLUMNS)
        .agg(F.expr("max(baskets) + bit_count(bit_and(coalesce(mask, 0))) AS baskets"))
    )


def _iter_frequent_levels(
    tiles: DataFrame, masks: MeasuredTable | None, min_baskets: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size 2, 3 and so on, until no larger ones are possible."""
    for size in count(2):
        candidates = _extend_itemsets(tiles)
        support_counts = candidates.groupBy(*_ITEMSET_COLUMNS).agg(
            F.expr("count(*) AS baskets")
        )
        if masks:
            support_counts = _add_bitmask_support(support_counts, masks)
        frequent = measured(support_counts.filter(f"baskets >= {min_baskets}"))
        yield frequent.rows.selectExpr(
            "concat(prefix, array(first, item)) AS items", "baskets"
        )
        if (
            frequent.count <= size
        ):  # An itemset at the next level needs size + 1 frequent subsets
            return
        occurrences = lookup(candidates, frequent, _ITEMSET_COLUMNS, required=True)
        extended = occurrences.withColumn(
            "prefix", F.expr("concat(prefix, array(first))")
        )
        tiles = materialize(_build_tiles(extended).filter("size(items) > 1"))


def _count_single_items(tiles: DataFrame, masks: MeasuredTable | None) -> DataFrame:
    """Count each item's ``baskets`` from the initial (empty-prefix) tiles and any bitmasks."""
    item_counts = tiles.filter("low = high").selectExpr(
        "explode(items) AS item", "1 AS baskets"
    )
    if masks:
        item_counts = item_counts.union(
            masks.rows.selectExpr("member", "bit_count(mask)")
        )
    return item_counts.groupBy("item").agg(F.expr("sum(baskets) AS baskets"))


def frequent_itemsets(
    rows: DataFrame,
    basket_column: str,
    item_column: str,
    min_baskets: int,
    max_size: int | None = None,
) -> Itemsets:
    """Find all itemsets of up to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``basket_column`` and ``item_column`` name integer columns. Nulls and duplicates are ignored.
    """
    basket_items = rows.selectExpr(
        f"bigint({basket_column}) AS basket", f"bigint({item_column}) AS item"
    ).dropna()
    with JobPool(rows.sparkSession) as pool:
        item_counts = (
            basket_items.groupBy("item").count().filter(f"count >= {min_baskets}")
        )
        candidate_items_future = pool.submit(measured, item_counts.select("item"))
        large_baskets, basket_count = _find_large_baskets(basket_items)
    basket_items = lookup(
        basket_items, candidate_items_future.result(), "item", required=True
    )

    oversized = large_baskets.rows.filter(f"size > {GIANT_ITEMS}").orderBy(
        F.desc("size"), "basket"
    )
    masked_ids = [
        row.basket for row in oversized.head(min(min_baskets - 1, _MASK_BITS))
    ]
    masks = _build_basket_bitmasks(basket_items, masked_ids) if masked_ids else None
    occurrences = (
        lookup(
            basket_items.filter(~F.col("basket").isin(masked_ids)),
            large_baskets,
            "basket",
        )
        .withColumn("slices", F.expr(f"coalesce(int(ceil(size / {SLICE_ITEMS})), 1)"))
        .withColumn("prefix", F.array().cast("array<bigint>"))
    )
    tiles = materialize(_build_tiles(occurrences))
    singles = _count_single_items(tiles, masks).filter(f"baskets >= {min_baskets}")
    levels = islice(
        _iter_frequent_levels(tiles, masks, min_baskets), max_size and max_size - 1
    )
    return Itemsets(basket_count, singles, union_all(levels))
