"""Product recommendations based on each customer's category affinity.

A purchase is modelled as two choices: a category, by the customer's history smoothed towards the
global prior, and then a product within it, by recent popularity. The score is that probability.

All customers rank products identically within a category, and likewise across the categories they
have never bought from. A customer's exact top-k products therefore lie at the top of a few shared
ranked lists, which avoids a cross join of customers with the whole catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import lookup
from starwright.operators.numbering import with_consecutive_keys
from starwright.periods import LAST_MONTH_START
from starwright.reports.star import with_customer_id
from starwright.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_CART, FACT_CART_ITEM
from starwright.session import materialize
from starwright.sources.tables import read_tables

# Half-life of the exponential decay applied to purchases when computing product popularity.
HALF_LIFE_DAYS = 60
# Smoothing: the global prior is weighted as this many of a customer's own purchases.
PRIOR_PURCHASES = 15
# Long rank ranges are generated in chunks of this size.
_RANKS_PER_ROW = 1024


def _read_purchases(spark: SparkSession, data_dir: str, before: date) -> DataFrame:
    """Read one row per customer and purchased product, with ``category`` and recency ``weight``."""
    items, headers, customer_versions, products = read_tables(
        spark, data_dir, FACT_CART_ITEM, FACT_CART, DIM_CUSTOMER, DIM_PRODUCT
    )
    past_lines = items.join(headers.filter(f"cart_date < date'{before}'"), "cart_sk")
    half_lives = f"datediff(date'{before}', max(cart_date)) / {HALF_LIFE_DAYS}"
    categories = products.selectExpr(
        "product_sk", "coalesce(string(category_sk), '') AS category"
    )
    return (
        with_customer_id(past_lines, customer_versions)
        .groupBy("customer_id", "product_sk")
        .agg(F.expr(f"greatest(pow(0.5, {half_lives}), 1e-6) AS weight"))
        .join(categories, "product_sk")
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by popularity per category and overall (list 'all'), numbering across lists."""
    popularity = purchases.groupBy("product_sk", "category").agg(
        F.expr("double(sum(cast(weight AS decimal(8,7)))) AS popularity")
    )
    exploded = popularity.selectExpr("*", "explode(array(category, 'all')) AS list")
    return with_consecutive_keys(
        exploded, "place", ["list", F.desc("popularity"), "product_sk"]
    )


def _score_candidates(purchases: DataFrame, ranked: DataFrame, picks: int) -> DataFrame:
    """Score every product that could be in a customer's top ``picks``.

    The first ``picks + owned`` entries of a list contain its top ``picks`` unpurchased products.
    The score of the last such entry is therefore a lower bound for pruning the customer's lists.
    """
    stats = ranked.groupBy("list").agg(
        F.expr("min(place) AS head"),
        F.expr("max(place) AS tail"),
        F.expr("max(popularity) AS top_popularity"),
        F.expr("sum(popularity) AS list_popularity"),
    )
    counts = (
        purchases.selectExpr("customer_id", "explode(array(category, 'all')) AS list")
        .groupBy("customer_id", "list")
        .agg(F.expr("count(*) AS owned"))
    )
    cutoffs = lookup(counts, stats, "list").selectExpr(
        "*", f"head + {picks} + owned - 1 AS reach"
    )
    cutoff_popularity = ranked.selectExpr(
        "list", "place AS reach", "popularity AS last_popularity"
    )
    # A max over this window returns the totals, since list 'all' has the largest values.
    window = "OVER (PARTITION BY customer_id)"
    affinity = f"""(if(list = 'all', 0, owned / list_popularity)
                + {PRIOR_PURCHASES} / max(list_popularity) {window})
               / (max(owned) {window} + {PRIOR_PURCHASES})"""
    chunk_end = f"least(start + {_RANKS_PER_ROW - 1}, reach, tail)"
    return (
        lookup(cutoffs, cutoff_popularity, ["list", "reach"])
        .selectExpr("*", f"{affinity} AS pull")
        .selectExpr("*", f"max(coalesce(last_popularity * pull, 0)) {window} AS floor")
        .filter("top_popularity * pull >= floor")
        .selectExpr(
            "*",
            f"explode(sequence(head, least(reach, tail), {_RANKS_PER_ROW})) AS start",
        )
        .selectExpr("*", f"explode(sequence(start, {chunk_end})) AS place")
        .transform(lookup, ranked.select("place", "product_sk", "popularity"), "place")
        .filter("coalesce(popularity * pull, 0) >= floor")
        .selectExpr("customer_id", "product_sk", "popularity * pull AS score")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, picks: int = 10, before: date = LAST_MONTH_START
) -> DataFrame:
    """Return each customer's top ``picks`` products among those that only others have bought.

    Only carts dated earlier than ``before`` are used.
    """
    purchases = materialize(_read_purchases(spark, data_dir, before))
    candidates = _score_candidates(purchases, _rank_by_popularity(purchases), picks)
    # A product can appear in both its category list and 'all'; the former has the full, higher score.
    scored = (
        candidates.union(purchases.selectExpr("customer_id", "product_sk", "NULL"))
        .groupBy("customer_id", "product_sk")
        .agg(
            F.expr("max(score) AS score"), F.expr("count(score) < count(*) AS is_owned")
        )
        .filter("NOT is_owned")
    )
    rank_window = "OVER (PARTITION BY customer_id ORDER BY score DESC, product_sk)"
    return scored.selectExpr(
        "customer_id", f"row_number() {rank_window} AS pick_rank", "product_sk", "score"
    ).filter(f"pick_rank <= {picks}")
