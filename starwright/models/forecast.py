"""Forecast daily demand per category from its recent level and shop-wide weekly seasonality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.periods import HISTORY_START, LAST_MONTH_START
from starwright.schema import DIM_PRODUCT, FACT_CART, FACT_CART_ITEM
from starwright.session import materialize
from starwright.sources.tables import read_tables

# Lookback window for estimating the current shop-wide demand level.
LEVEL_DAYS = 21
# Half-life of the exponential decay applied to daily demand when computing category shares.
SHARE_HALF_LIFE_DAYS = 45


def _compute_daily_demand(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Count carts per category and day, omitting days with no carts."""
    items, headers, products = read_tables(
        spark, data_dir, FACT_CART_ITEM, FACT_CART, DIM_PRODUCT
    )
    return (
        items.join(products.filter("category_sk IS NOT NULL"), "product_sk")
        .select("cart_sk", "category_sk")
        .distinct()
        .join(
            headers.filter(f"cart_date BETWEEN date'{start}' AND date'{end}'"),
            "cart_sk",
        )
        .groupBy("category_sk", "cart_date")
        .agg(F.expr("count(*) AS demand"))
    )


def _forecast_weekday_demand(
    totals: Mapping[date, int], first_day: date
) -> list[float]:
    """Forecast shop-wide demand for each weekday from daily ``totals``.

    Medians make both seasonality and level robust to one-day outliers, such as a sale or an outage.
    """
    history_days = (first_day - min(totals, default=first_day)).days
    dates_desc = [first_day - timedelta(lag) for lag in range(1, history_days + 1)]
    baseline = [
        median(
            [totals.get(day, 0) for day in dates_desc if day.weekday() == weekday]
            or [0]
        )
        for weekday in range(7)
    ]
    recent_dates = (day for day in dates_desc[:LEVEL_DAYS] if baseline[day.weekday()])
    level = median(
        [totals.get(day, 0) / baseline[day.weekday()] for day in recent_dates] or [1]
    )
    return [float(level * demand) for demand in baseline]


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = HISTORY_START,
    first_day: date = LAST_MONTH_START,
    days: int = 28,
) -> DataFrame:
    """Forecast each category's carts for ``days`` days from ``first_day``, alongside the actuals.

    The forecast is the category's recent share times the expected shop-wide demand for that
    weekday. Pooling level and seasonality across categories stabilises low-volume ones.
    """
    last_day = first_day + timedelta(days - 1)
    demand = materialize(_compute_daily_demand(spark, data_dir, learn_from, last_day))
    half_lives = f"datediff(date'{first_day}', cart_date) / {SHARE_HALF_LIFE_DAYS}"
    history = demand.filter(f"cart_date < date'{first_day}'").selectExpr(
        "*", f"demand * pow(0.5, {half_lives}) AS faded"
    )
    daily = history.groupBy("cart_date").sum("demand", "faded").collect()
    weekday_demand = _forecast_weekday_demand(
        {day: total for day, total, _ in daily}, first_day
    )
    forecasts = (
        history.groupBy("category_sk")
        .agg((F.sum("faded") / sum(decayed for _, _, decayed in daily)).alias("share"))
        .selectExpr(
            "*", f"explode(sequence(date'{first_day}', date'{last_day}')) AS cart_date"
        )
        .withColumn(
            "forecast", F.col("share") * F.lit(weekday_demand)[F.weekday("cart_date")]
        )
    )
    return forecasts.join(demand, ["category_sk", "cart_date"], "left").selectExpr(
        "category_sk",
        "cart_date AS forecast_date",
        "coalesce(demand, 0) AS actual",
        "forecast",
    )
