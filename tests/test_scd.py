"""Tests for the slowly changing dimension (SCD) operators on tables outside the retail schema."""

from __future__ import annotations

import pytest

from starwright.operators.scd import (
    SCDConfig,
    type1_changes,
    type2_changes,
    type2_history,
)
from tests.support import collect_sorted_values

SCD_CONFIG = SCDConfig(natural_key="ship", surrogate_key="sk", tracked=["port"])


@pytest.fixture
def sightings(spark):
    return spark.sql("""SELECT * FROM VALUES
               ('ark', 'oslo', 1), ('ark', 'riga', 2), ('ark', NULL, 3), ('ark', 'oslo', 5),
               ('bee', NULL, 2), ('bee', 'kiel', 3)
           AS t(ship, port, load_ts)""")


def test_type1_updates_preserve_surrogate_key(spark, sightings):
    dimension_df = spark.sql(
        "SELECT 7L AS sk, 'ark' AS ship, 'oslo' AS port, 0 AS created_at"
    )
    changes_df = type1_changes(dimension_df, sightings, SCD_CONFIG, last_key=9)
    assert collect_sorted_values(
        changes_df, "sk", "updated_at", "port", "created_at", "is_new"
    ) == [
        (7, 2, "riga", 0, False),
        (7, 3, None, 0, False),
        (7, 5, "oslo", 0, False),
        (10, 2, None, 2, True),
        (10, 3, "kiel", 2, False),
    ]


@pytest.mark.parametrize(
    "null_safe, opened, closed",
    [
        (
            True,
            [
                (10, 2, "riga"),
                (11, 2, None),
                (12, 3, None),
                (13, 3, "kiel"),
                (14, 5, "oslo"),
            ],
            [(7, 2), (10, 3), (11, 3), (12, 5)],
        ),
        (False, [(10, 2, "riga"), (11, 2, None), (12, 5, "oslo")], [(7, 2), (10, 5)]),
    ],
)
def test_type2_closes_current_row_with_highest_surrogate_key(
    spark, sightings, null_safe, opened, closed
):
    dimension_df = spark.sql(
        """SELECT sk, 'ark' AS ship, port, 0 AS start_date, int(NULL) AS end_date, is_current
           FROM VALUES (3L, 'cork', true), (7L, 'oslo', true), (8L, 'bari', false)
           AS t(sk, port, is_current)"""
    )
    changes_df = type2_changes(
        dimension_df, sightings, SCD_CONFIG, last_key=9, null_safe=null_safe
    )
    assert (
        collect_sorted_values(changes_df.filter("is_new"), "sk", "start_date", "port")
        == opened
    )
    assert (
        collect_sorted_values(changes_df.filter("NOT is_new"), "sk", "end_date")
        == closed
    )


def test_type2_history_has_contiguous_validity_periods(sightings):
    history_df = type2_history(sightings.filter("port IS NOT NULL"), "ship", ["port"])
    assert collect_sorted_values(
        history_df, "ship", "version_no", "start_date", "end_date", "is_current"
    ) == [
        ("ark", 1, 1, 2, False),
        ("ark", 2, 2, 5, False),
        ("ark", 3, 5, None, True),
        ("bee", 1, 3, None, True),
    ]
