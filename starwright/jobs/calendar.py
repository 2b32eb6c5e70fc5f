"""Jobs for the date dimension (SCD Type 0): dates are inserted and never updated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.scd import type0_inserts
from starwright.periods import REPORTING_DAY
from starwright.schema import DIM_DATE, FACT_CART
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_table

YEARS_EITHER_SIDE = 5


def add_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive the date dimension attributes from the ``date_id`` column."""
    return dates.selectExpr(
        "date_id",
        *(
            f"smallint({part}(date_id)) AS {part}"
            for part in ("day", "month", "year", "quarter")
        ),
        "weekday(date_id) >= 5 AS is_weekend",
    )


def build_date_range(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``date_id`` per day in the inclusive range, or no rows if ``start > end``."""
    offsets = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets.selectExpr(f"date_add(date'{start}', int(id)) AS date_id")


def insert_missing_dates(store: Store, dates: DataFrame) -> DataFrame:
    """Insert and return the dates missing from the date dimension. ``dates`` must be distinct."""
    missing_dates = type0_inserts(
        store.read(DIM_DATE), add_calendar_attributes(dates), DIM_DATE.key
    )
    return store.save(DIM_DATE, WriteMode.APPEND, missing_dates)


def _add_years(day: date, years: int) -> date:
    try:
        return day.replace(year=day.year + years)
    except ValueError:  # February 29 in a non-leap year
        return day.replace(year=day.year + years, day=28)


def _extend_calendar(store: Store, dates: DataFrame) -> DataFrame:
    existing = store.read(DIM_DATE).selectExpr("*", "false AS is_new")
    return existing.union(
        insert_missing_dates(store, dates).selectExpr("*", "true AS is_new")
    )


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    start: date | None = None,
    end: date | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Extend the date dimension to cover ``start`` through ``end``.

    The range defaults to five years before and after ``today``.
    """
    start = start or _add_years(today, -YEARS_EITHER_SIDE)
    end = end or _add_years(today, YEARS_EITHER_SIDE)
    store = Store(spark, root).create([DIM_DATE], adopt_from=data_dir)
    return _extend_calendar(store, build_date_range(spark, start, end))


def calendar_gap_fill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert and return all missing dates from the earliest cart date to the latest."""
    carts = read_table(spark, data_dir, FACT_CART)
    min_date, max_date = carts.agg(F.min("cart_date"), F.max("cart_date")).first()
    store = Store(spark, root).create([DIM_DATE], adopt_from=data_dir)
    return insert_missing_dates(
        store, build_date_range(spark, min_date or date.max, max_date or date.min)
    )


def calendar_of_cart_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert only dates that have carts, so a placeholder date does not add decades of rows."""
    carts = read_table(spark, data_dir, FACT_CART)
    dates = (
        carts.selectExpr("cart_date AS date_id")
        .filter("date_id IS NOT NULL")
        .distinct()
    )
    return _extend_calendar(
        Store(spark, root).create([DIM_DATE], adopt_from=data_dir), dates
    )
