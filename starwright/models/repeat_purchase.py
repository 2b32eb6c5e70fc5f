"""Predict repeat purchase probability with logistic regression on each customer's cart history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.periods import LAST_MONTH_START
from starwright.reports.star import read_customer_carts
from starwright.session import materialize

_FEATURES = [
    "ln(earlier_carts)",
    "ln(recency)",
    "ln(tenure)",
    "log1p(last_month)",
    "log1p(last_quarter)",
    # Expected number of carts since the last one, at the customer's historical purchase rate.
    "log1p(recency * earlier_carts / (tenure - recency + 30))",
]


def _build_customer_features(
    carts: DataFrame, first_day: date, days: int, periods: int
) -> DataFrame:
    """Build customer features as of the start of each period, with that period's ``bought`` label.

    ``periods_back`` is 0 for the period starting on ``first_day``. Earlier periods end before that
    day, so no data leaks into them from the prediction period.
    """
    period_carts = (
        carts.filter(f"cart_date < date'{first_day + timedelta(days)}'")
        .selectExpr("*", f"explode(sequence(0, {periods})) AS periods_back")
        .selectExpr(
            "*",
            f"datediff(date'{first_day}', cart_date) - periods_back * {days} AS age",
        )
    )
    features = period_carts.groupBy("customer_id", "periods_back").agg(
        F.expr("count_if(age > 0) AS earlier_carts"),
        F.expr("count_if(age BETWEEN 1 AND 30) AS last_month"),
        F.expr("count_if(age BETWEEN 1 AND 90) AS last_quarter"),
        F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
        F.expr("max(age) AS tenure"),
        F.expr(f"bool_or(age BETWEEN {1 - days} AND 0) AS bought"),
    )
    return features.filter("earlier_carts > 0")


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LAST_MONTH_START,
    days: int = 29,
    training_periods: int = 3,
) -> DataFrame:
    """Predict the probability that each past buyer buys in the ``days`` days from ``first_day``.

    The model is trained on one row per customer for each of the ``training_periods`` preceding
    periods of the same length.
    """
    carts = read_customer_carts(spark, data_dir)
    histories = materialize(
        _build_customer_features(carts, first_day, days, training_periods)
    )
    # Give each older period its own intercept so past seasonality does not bias the current rate.
    intercepts = [
        f"double(periods_back = {period})" for period in range(2, training_periods + 1)
    ]
    features = array_to_vector(F.array(*map(F.expr, _FEATURES + intercepts)))
    examples = histories.withColumns(
        {"features": features, "label": F.expr("double(bought)")}
    )
    train_df = examples.filter("periods_back > 0")
    scoring_df = examples.filter("periods_back = 0")
    columns = ("customer_id", "earlier_carts", "bought")

    total, positives = train_df.selectExpr("count(*)", "count_if(bought)").first()
    if positives in (
        0,
        total,
    ):  # Single-class training data: fall back to the smoothed base rate
        return scoring_df.select(
            *columns, F.lit((positives + 1) / (total + 2)).alias("probability")
        )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(scoring_df).select(
        *columns, probability.alias("probability")
    )
