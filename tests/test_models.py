"""Tests for model quality on held-out data against simple baselines, and for edge-case input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starwright import models
from starwright.equivalent_sql import get_equivalent_sql
from starwright.models.recommendations import HALF_LIFE_DAYS, PRIOR_PURCHASES
from tests.samples import make_cart, load, make_product, make_customer_version
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_tables,
)

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


@pytest.mark.parametrize("name", models.__all__)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(models, name)(spark, empty_dir).collect() == []


def test_segments_converge_with_lower_inertia_than_spend_quintiles(spark, medium_dir):
    features = ("recency_days", "carts", "spend")
    rows = collect_rows(
        models.customer_segments(spark, medium_dir).sort("spend", "customer_id")
    )
    expected = run_sql(medium_dir, get_equivalent_sql("customer_value"))
    assert_same_rows(
        select_columns(rows, "customer_id", *features),
        select_columns(expected, "customer_id", *features),
    )

    points = np.log1p(
        np.array([[row[name] for name in features] for row in rows], float).clip(0)
    )
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) == set(range(5))
    segments = [points[labels == label] for label in range(5)]
    distances = np.array([((points - group.mean(0)) ** 2).sum(1) for group in segments])
    assert (distances.argmin(0) == labels).mean() >= 0.98

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

    assert compute_inertia(segments) < compute_inertia(np.array_split(points, 5))


@pytest.mark.parametrize("spends", [[5, 5, 5], [None, -3, 5, 5]])
def test_identical_customers_share_a_segment_in_small_datasets(spark, tmp_path, spends):
    data_dir = write_tables(
        tmp_path,
        dim_customer=[
            make_customer_version(n, str(n), load(0)) for n in range(len(spends))
        ],
        fact_cart=[
            dict(cart_sk=n, customer_sk=n, cart_date=FEBRUARY, total_value=spend)
            for n, spend in enumerate(spends)
        ],
    )
    groups = set(
        collect_sorted_values(
            models.customer_segments(spark, data_dir), "spend > 0", "segment"
        )
    )
    assert (
        len(groups)
        == len({segment for _, segment in groups})
        == len({s == 5 for s in spends})
    )


def query_purchases(data_dir: str) -> list[dict]:
    return run_sql(
        data_dir,
        """SELECT DISTINCT customer_id, product_sk, category_sk, cart_date
           FROM fact_cart_item JOIN fact_cart USING (cart_sk)
           JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)
           WHERE cart_date IS NOT NULL AND customer_id IS NOT NULL ORDER BY cart_date""",
    )


def get_recommendations_by_customer(spark, data_dir: str) -> dict[str, list]:
    recommendations = defaultdict(list)
    for row in sorted(models.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)
        assert row.pick_rank == len(recommendations[row.customer_id])
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for row in query_purchases(medium_dir):
        if row["cart_date"] < MARCH:
            split = train if row["cart_date"] < FEBRUARY else held_out
            split[row["customer_id"]].add(row["product_sk"])
    buyer_counts = Counter(key for keys in train.values() for key in keys)
    best_sellers = sorted(buyer_counts, key=lambda key: (-buyer_counts[key], key))

    recommendations = get_recommendations_by_customer(spark, medium_dir)
    hits = 0
    baseline_hits = 0
    for customer, keys in train.items():
        recommended = {row.product_sk for row in recommendations[customer]}
        baseline = [key for key in best_sellers[: len(keys) + 10] if key not in keys][
            :10
        ]
        assert len(recommended) == len(baseline) and not recommended & keys
        hits += len(recommended & held_out[customer])
        baseline_hits += len(held_out[customer].intersection(baseline))
    assert hits > 1.5 * baseline_hits


@pytest.mark.parametrize("data", ["small_dir", "rough_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, data):
    data_dir = request.getfixturevalue(data)
    weights, categories = defaultdict(dict), {}
    for row in query_purchases(data_dir):
        if (age := (FEBRUARY - row["cart_date"]).days) > 0:
            weight = max(0.5 ** (age / HALF_LIFE_DAYS), 1e-6)
            weights[row["customer_id"]][row["product_sk"]] = weight
            categories[row["product_sk"]] = row["category_sk"]
    popularity = Counter()
    category_popularity = Counter()
    for purchases in weights.values():
        for key, weight in purchases.items():
            popularity[key] += weight
            category_popularity[categories[key]] += weight

    recommendations = get_recommendations_by_customer(spark, data_dir)
    prior = PRIOR_PURCHASES / popularity.total()
    for customer, purchases in weights.items():
        category_counts = Counter(categories[key] for key in purchases)
        affinity = {
            category: category_counts[category] / weight + prior
            for category, weight in category_popularity.items()
        }
        scores = {
            key: weight * affinity[categories[key]] / (len(purchases) + PRIOR_PURCHASES)
            for key, weight in popularity.items()
            if key not in purchases
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10], rel=1e-4)
        assert [row.score for row in recommendations[customer]] == top_scores
        assert [
            scores[row.product_sk] for row in recommendations[customer]
        ] == top_scores


def test_category_prediction_outperforms_majority_class_baseline(spark, medium_dir):
    rows = collect_rows(models.category_prediction(spark, medium_dir))
    train_counts = Counter(row["label"] for row in rows if row["split"] == "train")
    held_out = [row for row in rows if row["split"] == "test"]
    assert len(held_out) == (train_counts.total() + len(held_out)) // 5
    assert {row["predicted"] for row in rows} <= set(train_counts)
    errors = sum(row["predicted"] != row["label"] for row in held_out)
    assert (
        errors
        <= sum(
            row["label"] != max(train_counts, key=train_counts.get) for row in held_out
        )
        / 4
    )


def test_edge_case_products_get_latest_label_and_prediction(spark, rough_dir):
    rows = collect_rows(models.category_prediction(spark, rough_dir))
    latest_labels = run_sql(
        rough_dir,
        """SELECT id AS product_id, nullif(lower(trim(category, ' ')), '') AS label
           FROM product_snapshots WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, category DESC) = 1""",
    )
    assert_same_rows(select_columns(rows, "product_id", "label"), latest_labels)
    assert all((row["split"] == "unlabelled") == (row["label"] is None) for row in rows)
    assert {row["predicted"] for row in rows} <= {
        r["label"] for r in rows if r["split"] == "train"
    }


def test_single_training_label_is_always_predicted(spark, tmp_path):
    products = [
        make_product("1"),
        make_product("2", category=" ", title=None, description=None),
    ]
    data_dir = write_tables(tmp_path, product_snapshots=products)
    predictions_df = models.category_prediction(spark, data_dir)
    assert collect_sorted_values(predictions_df, "split", "predicted") == [
        ("train", "bags"),
        ("unlabelled", "bags"),
    ]


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_counts = run_sql(
        data_dir,
        """SELECT category_sk, cart_date, count(DISTINCT cart_sk) AS carts
           FROM fact_cart_item JOIN fact_cart USING (cart_sk) JOIN dim_product USING (product_sk)
           WHERE category_sk IS NOT NULL AND cart_date >= '2023-03-01' GROUP BY ALL""",
    )
    demand = Counter(
        {(row["category_sk"], row["cart_date"]): row["carts"] for row in daily_counts}
    )
    rows = models.demand_forecast(spark, data_dir).collect()
    assert len(rows) == 28 * len({key for key, day in demand if day < FEBRUARY})
    error = baseline_error = 0
    for key, day, actual, forecast in rows:
        assert actual == demand[key, day] and 0 <= forecast < math.inf
        error += abs(forecast - actual)
        baseline_error += abs(
            demand[key, FEBRUARY + timedelta((day.day - 1) % 7 - 7)] - actual
        )
    assert error < 0.9 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark, tmp_path):
    days = [FEBRUARY - timedelta(age) for age in range(1, 71)]
    cart_dates = [day for day in days for _ in range(1 + day.weekday())] + [
        days[3]
    ] * 500
    data_dir = write_tables(
        tmp_path,
        dim_product=[dict(product_sk=1, category_sk=1)],
        fact_cart=[
            dict(cart_sk=key, cart_date=day) for key, day in enumerate(cart_dates)
        ],
        fact_cart_item=[
            dict(cart_sk=key, product_sk=1) for key in range(len(cart_dates))
        ]
        * 2,
    )
    forecasts = collect_sorted_values(
        models.demand_forecast(spark, data_dir), "forecast_date", "forecast"
    )
    assert len(forecasts) == 28
    assert all(
        forecast == pytest.approx(1 + day.weekday()) for day, forecast in forecasts
    )


def test_repeat_purchase_scores_outperform_base_rate(spark, medium_dir):
    rows = collect_rows(models.repeat_purchase_scores(spark, medium_dir))
    expected = run_sql(
        medium_dir,
        """SELECT customer_id, count(*) FILTER (cart_date < '2024-02-01') AS earlier_carts,
               bool_or(cart_date BETWEEN '2024-02-01' AND '2024-02-29') AS bought
           FROM fact_cart JOIN dim_customer USING (customer_sk)
           WHERE customer_id IS NOT NULL GROUP BY ALL HAVING earlier_carts > 0""",
    )
    assert_same_rows(
        select_columns(rows, "customer_id", "earlier_carts", "bought"), expected
    )
    labels, probabilities = np.array(
        [[row["bought"], row["probability"]] for row in rows], float
    ).T
    assert ((probabilities - labels) ** 2).mean() <= 0.8 * labels.var()


@pytest.mark.parametrize(
    "model, columns",
    [
        (
            models.product_recommendations,
            ("customer_id", "product_sk", "round(score, 6)"),
        ),
        (
            models.demand_forecast,
            ("category_sk", "forecast_date", "round(forecast, 6)"),
        ),
        (models.repeat_purchase_scores, ("customer_id", "round(probability, 4)")),
    ],
)
def test_no_data_leakage_from_prediction_period(
    spark, rough_tables, rough_dir, tmp_path, model, columns
):
    train_carts = [
        row
        for row in rough_tables["fact_cart"]
        if (row["cart_date"] or MARCH) < FEBRUARY
    ]
    train_dir = write_tables(tmp_path, **rough_tables | dict(fact_cart=train_carts))
    with_holdout, without_holdout = (
        collect_sorted_values(model(spark, data_dir), *columns)
        for data_dir in (rough_dir, train_dir)
    )
    assert with_holdout == without_holdout != []


def test_cart_anomalies_are_relative_to_customer_history(spark, tmp_path):
    timestamps = dict(created_at=load(0), updated_at=load(0))
    prices = {1: 5, 2: 5, 3: 900}
    categories = {1: 1, 2: 2, 3: 1}
    baseline_units = {1: 2, 2: 200}
    headers, items = [], []
    for key in range(200):
        customer_sk = 1 + key % 2
        units = baseline_units[customer_sk] + key % 3
        totals = dict(total_items=units, total_value=5 * units)
        headers.append(dict(cart_sk=key, customer_sk=customer_sk) | totals)
        items.append(
            dict(
                cart_item_sk=key,
                cart_sk=key,
                product_sk=customer_sk,
                created_at=load(0),
            )
        )
    data_dir = write_tables(
        tmp_path,
        dim_customer=[
            make_customer_version(n, str(n), load(0)) for n in baseline_units
        ],
        dim_product=[
            dict(
                product_sk=n,
                product_id=str(n),
                price=Decimal(price),
                category_sk=categories[n],
            )
            | timestamps
            for n, price in prices.items()
        ],
        fact_cart=headers,
        fact_cart_item=items,
        cart_snapshots=[
            *[make_cart(1, (1, 3))] * 2,
            make_cart(2, (2, 200), user_id=2),
            make_cart(3, (1, 200)),
            make_cart(4, (3, 3)),
            make_cart(5, (2, 3)),
            make_cart(6, (1, 3), (99, None), user_id=None),
            make_cart(7, products=None),
        ],
    )
    scores_df = models.cart_anomaly_scores(spark, data_dir)
    ranked = collect_sorted_values(scores_df, "review_rank", "cart_id", "reason")
    assert [rank for rank, _, _ in ranked] == [1, 2, 3, 4, 5, 6]
    assert {cart_id: reason for _, cart_id, reason in ranked[:4]} == {
        3: "quantity",
        4: "value",
        5: "products",
        6: "faulty_lines",
    }
