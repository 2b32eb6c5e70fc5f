"""Test that sketch-based reports match exact results within their error bounds."""

from __future__ import annotations

import math

import pytest

from starwright import reports
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "rough_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.04 * exact) if exact else 0)


def test_distinct_buyers(spark, data_dir):
    key_columns = ("category_sk", "cart_month")
    exact_rows = run_sql(
        data_dir,
        """SELECT category_sk, date_trunc('month', cart_date)::DATE AS cart_month,
               count(*) AS line_count, count(DISTINCT customer_id) AS buyers
           FROM fact_cart_item JOIN fact_cart USING (cart_sk)
           JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)
           WHERE category_sk IS NOT NULL AND cart_date IS NOT NULL AND customer_id IS NOT NULL
           GROUP BY ALL""",
    )
    estimates = index_by_key(
        collect_rows(reports.approx_distinct_buyers(spark, data_dir)), *key_columns
    )
    assert len(estimates) == len(exact_rows)
    for key, expected in index_by_key(exact_rows, *key_columns).items():
        assert estimates[key]["line_count"] == expected["line_count"]
        assert_close(estimates[key]["buyers"], expected["buyers"])


def test_rolling_customers(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT date_id, count(DISTINCT customer_id) AS active_30d,
               count(DISTINCT customer_id) FILTER (cart_date > date_id - 7) AS active_7d
           FROM dim_date LEFT JOIN (FROM fact_cart JOIN dim_customer USING (customer_sk))
               ON cart_date BETWEEN date_id - 29 AND date_id
           GROUP BY ALL""",
    )
    estimates = index_by_key(
        collect_rows(reports.approx_rolling_customers(spark, data_dir)), "date_id"
    )
    assert len(estimates) == len(exact_rows)
    for day, expected in index_by_key(exact_rows, "date_id").items():
        for column in ("active_7d", "active_30d"):
            assert_close(estimates[day][column], expected[column])


def test_cart_value_quantiles(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT date_trunc('month', cart_date)::DATE AS cart_month,
               list(total_value ORDER BY total_value) AS amounts
           FROM fact_cart WHERE cart_date IS NOT NULL AND total_value IS NOT NULL GROUP BY ALL""",
    )
    estimates = index_by_key(
        collect_rows(reports.approx_cart_value_quantiles(spark, data_dir)), "cart_month"
    )
    assert len(estimates) == len(exact_rows)
    for month, expected in index_by_key(exact_rows, "cart_month").items():
        row = estimates[month]
        amounts = expected["amounts"]
        n = len(amounts)
        assert (row["carts"], row["min_value"], row["max_value"]) == (
            n,
            amounts[0],
            amounts[-1],
        )
        for column, quantile in dict(p50=0.5, p90=0.9, p99=0.99).items():
            min_rank = math.floor((quantile - 0.002) * n)
            max_rank = math.ceil((quantile + 0.002) * n)
            assert (
                amounts[max(min_rank, 1) - 1]
                <= row[column]
                <= amounts[min(max_rank, n - 1)]
            )


def test_hot_keys(spark, data_dir):
    key_columns = ("load_ts", "entity", "hot_id")
    exact_rows = run_sql(
        data_dir,
        """SELECT *, count(*) AS occurrences,
               sum(count(*)) OVER (PARTITION BY load_ts, entity) AS total
           FROM (SELECT load_ts, 'user' AS entity, user_id AS hot_id FROM cart_snapshots
                 UNION ALL
                 SELECT load_ts, 'product', unnest(products).product_id FROM cart_snapshots)
           WHERE hot_id IS NOT NULL GROUP BY load_ts, entity, hot_id""",
    )
    exact_counts = index_by_key(exact_rows, *key_columns)
    estimates = index_by_key(
        collect_rows(reports.approx_hot_keys(spark, data_dir)), *key_columns
    )
    hot_keys = {
        key
        for key, row in exact_counts.items()
        if row["occurrences"] * 100 >= row["total"]
    }
    assert hot_keys <= set(estimates)
    for key, row in estimates.items():
        assert (
            row["total"]
            == exact_counts[key]["total"]
            <= 200 * exact_counts[key]["occurrences"]
        )
        assert (
            abs(row["occurrences"] - exact_counts[key]["occurrences"])
            <= 0.002 * row["total"]
        )
