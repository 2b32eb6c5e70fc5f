"""Rank incoming carts by how much they deviate from the customer's cart history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import lookup
from starwright.operators.numbering import with_consecutive_keys
from starwright.plans import staging
from starwright.plans.facts import get_prices_by_load
from starwright.reports.star import with_customer_id
from starwright.schema import (
    CART_SNAPSHOTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    FACT_CART_ITEM,
    PRODUCT_SNAPSHOTS,
)
from starwright.session import JobPool, materialize
from starwright.sources.tables import read_tables

# Smoothing: the global prior is weighted as this many of a customer's own carts, or lines.
PRIOR_CARTS = 5
PRIOR_LINES = 20
# Keeps z-scores finite when the historical carts have zero variance.
_MIN_VARIANCE = 0.01


def _compute_cart_size_stats(carts: DataFrame) -> DataFrame:
    """Aggregate cart size statistics per customer, using asinh to compress long tails."""
    stat_exprs = (
        F.expr(
            f"""named_struct('n', count({metric}), 'sum', sum(asinh({metric})),
                             'squares', sum(pow(asinh({metric}), 2))) AS usual_{metric}"""
        )
        for metric in ("units", "value")
    )
    renamed = carts.withColumnsRenamed({"total_items": "units", "total_value": "value"})
    return renamed.groupBy("customer_id").agg(
        F.expr("count(*) AS known_carts"), *stat_exprs
    )


def _z_score(cart_stats: DataFrame, metric: str) -> str:
    """Build SQL for the z-score of a cart's ``metric`` against its customer's smoothed stats."""
    stats_col = f"usual_{metric}"
    prior = cart_stats.selectExpr(
        *(
            f"coalesce(try_divide(sum({stats_col}.{stat}), sum({stats_col}.n)), {default}) AS {stat}"
            for stat, default in (("sum", "0d"), ("squares", "1d"))
        )
    ).first()
    mean, mean_square = (
        f"""((coalesce({stats_col}.{stat}, 0) + {PRIOR_CARTS} * double('{prior[stat]}'))
             / (coalesce({stats_col}.n, 0) + {PRIOR_CARTS}))"""
        for stat in ("sum", "squares")
    )
    stddev = f"sqrt(greatest({mean_square} - pow({mean}, 2), {_MIN_VARIANCE}))"
    return f"coalesce((asinh({metric}) - {mean}) / {stddev}, 0)"


def _get_incoming_lines(
    carts: DataFrame, snapshots: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the lines of deduplicated carts, with the load's price or else the stored price."""
    prices = get_prices_by_load(staging.snapshot_products(snapshots))
    load_prices = prices.withColumnRenamed("created_at", "load_ts")
    catalog = products.groupBy("product_id").agg(
        F.expr("min_by(price, product_sk) AS stored_price"),
        F.expr("min_by(category_sk, product_sk) AS category_sk"),
    )
    lines = staging.snapshot_lines(
        carts.filter("id IS NOT NULL").distinct()
    ).selectExpr(
        "created_at AS load_ts",
        "cart_id",
        "user_id",
        "string(user_id) AS customer_id",
        "string(product_id) AS product_id",
        "quantity",
    )
    priced = lookup(
        lookup(lines, load_prices, ["load_ts", "product_id"]), catalog, "product_id"
    )
    return priced.withColumn("price", F.coalesce("price", "stored_price"))


def _with_category_novelty(lines: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add the log ratio of each line's global category share to its customer's smoothed share."""
    category_totals = line_counts.groupBy("category_sk").agg(
        F.expr("sum(lines) AS category_lines")
    )
    global_shares = category_totals.select(
        "category_sk",
        (F.col("category_lines") / line_counts.selectExpr("sum(lines)").scalar()).alias(
            "share"
        ),
    )
    customer_totals = line_counts.groupBy("customer_id").agg(
        F.expr("sum(lines) AS all_lines")
    )
    enriched = lookup(
        lookup(lines, global_shares, "category_sk"), customer_totals, "customer_id"
    )
    customer_share = (
        f"(coalesce(lines, 0) + {PRIOR_LINES} * share) / (all_lines + {PRIOR_LINES})"
    )
    return lookup(enriched, line_counts, ["customer_id", "category_sk"]).selectExpr(
        *lines.columns, f"coalesce(ln(share / ({customer_share})), 0) AS unfamiliarity"
    )


def cart_anomaly_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score every non-empty incoming cart, per load and user, and rank the carts for review.

    ``score`` combines four signals, and ``reason`` names the strongest:

    * ``units_deviation`` and ``value_deviation``: z-scores against the customer's cart history.
    * ``unfamiliarity``: how unusual the cart's categories are for the customer.
    * ``faulty_lines``: lines without a known price or a positive quantity.

    Customers with little history are scored mostly against the global prior. History is read from
    the live warehouse at ``root``, if given.
    """
    incoming, snapshots, headers, items, customer_versions, products = read_tables(
        spark,
        data_dir,
        CART_SNAPSHOTS,
        PRODUCT_SNAPSHOTS,
        FACT_CART,
        FACT_CART_ITEM,
        DIM_CUSTOMER,
        DIM_PRODUCT,
        root=root,
    )
    past_carts = with_customer_id(headers, customer_versions)
    categories = products.filter("category_sk IS NOT NULL").select(
        "product_sk", "category_sk"
    )
    past_lines = items.join(categories, "product_sk")
    grouped = past_lines.join(past_carts, "cart_sk").groupBy(
        "customer_id", "category_sk"
    )
    with JobPool(spark) as pool:
        cart_stats, line_counts = pool.map(
            materialize,
            [
                _compute_cart_size_stats(past_carts),
                grouped.agg(F.expr("count(*) AS lines")),
            ],
        )

    carts = (
        _with_category_novelty(
            _get_incoming_lines(incoming, snapshots, products), line_counts
        )
        .groupBy("load_ts", "cart_id", "user_id", "customer_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(quantity * price) AS value"),
            F.expr("greatest(sum(unfamiliarity) / sqrt(count(*)), 0) AS unfamiliarity"),
            F.expr(
                "count_if(price IS NULL OR coalesce(quantity, 0) <= 0) AS faulty_lines"
            ),
        )
    )
    signals = lookup(carts, cart_stats, "customer_id").selectExpr(
        "load_ts",
        "cart_id",
        "user_id",
        "coalesce(known_carts, 0) AS known_carts",
        "line_count",
        "units",
        "value",
        f"{_z_score(cart_stats, 'units')} AS units_deviation",
        f"{_z_score(cart_stats, 'value')} AS value_deviation",
        "unfamiliarity",
        "faulty_lines",
    )
    terms = {
        "quantity": "abs(units_deviation)",
        "value": "abs(value_deviation)",
        "products": "unfamiliarity",
        "faulty_lines": "3 * sqrt(faulty_lines / line_count)",
    }
    sum_of_squares = " + ".join(f"pow({term}, 2)" for term in terms.values())
    structs = ", ".join(
        f"struct({sql} AS size, '{name}' AS name)" for name, sql in terms.items()
    )
    scored = signals.selectExpr(
        "*",
        f"round(sqrt({sum_of_squares}), 6) AS score",
        f"greatest({structs}).name AS reason",
    )
    sort_order = [F.desc("score"), "load_ts", "cart_id", "user_id"]
    return with_consecutive_keys(scored, "review_rank", sort_order)
