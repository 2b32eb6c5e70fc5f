from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from starwright.functions.aggregates import min_struct
from starwright.functions.dates import parse_timestamp_ntz
from starwright.functions.geography import to_grid_cell
from starwright.functions.money import format_price, to_price
from starwright.functions.text import normalize_text, concat_null_as_empty
from starwright.jobs import row_fingerprint
from tests.samples import make_product
from tests.support import collect_rows, write_tables


def assert_maps(spark, expression, cases: dict) -> None:
    """Assert that ``expression`` maps each key of ``cases``, given as column ``x``, to its value."""
    input_df = spark.createDataFrame(pa.table({"x": list(cases)}))
    assert (
        dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
        == cases
    )


def test_parse_timestamp_ntz_ignores_offsets_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "2024-02-28T23:30:00-05:00": datetime(2024, 2, 28, 23, 30),
        "2024-02-28 23:30:00+0530": datetime(2024, 2, 28, 23, 30),
        "2024-03-10T02:30:00.1234567Z": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        *(
            "2023-02-29",
            "2024-02-28T24:00:00",
            "2024-2-1",
            "2024",
            "2024-02-28Z",
            "now",
        ),
        *(" 2024-02-28", "2024-02-28\n", "2024-02-28T10:00:00 soon", "", None),
    ]
    assert_maps(
        spark, parse_timestamp_ntz("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_prices_round_half_up_and_format_without_trailing_zeros(spark):
    cases = {900.0: "900", 2.5: "2.5", 0.0: "0", 1e7: "10000000", 1.00005: "1.0001"}
    cases |= {
        -1.00005: "-1.0001",
        -0.00001: "0",
        1e14: None,
        float("nan"): None,
        None: None,
    }
    assert_maps(spark, format_price(to_price("x")), cases)


def test_normalize_text_lowercases_and_trims_only_spaces(spark):
    assert_maps(
        spark,
        normalize_text("x"),
        {" ÉPICERIE ": "épicerie", "Bath\t": "bath\t", None: None},
    )


def test_concat_preserves_separators_around_nulls(spark):
    assert_maps(
        spark,
        concat_null_as_empty(", ", "x", F.lit("b"), "x"),
        {None: ", b, ", "a": "a, b, a"},
    )


def test_to_grid_cell_floors_coordinates_without_precision_loss(spark):
    valid_cases = {
        "1.5, -2.5": (1, -3),
        " -0.0 ,-0.01 ": (0, -1),
        "-90.000,180": (-90, 180),
        "0089." + "9" * 50 + ", -179.1": (89, -180),
    }
    invalid_inputs = [
        "90." + "0" * 50 + "1, 0",
        "0, -180.5",
        "1e1, 2",
        "+1, 2",
        ".5, 1",
        "1, 2, 3",
        ", ",
    ]
    invalid_inputs += ["1,\t2", "1, 2\n", "9" * 40 + ", 0", None]
    assert_maps(spark, to_grid_cell("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_min_struct_orders_nulls_last(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (NULL, 1), (2, NULL), (2, 9), (3, 0) AS t(a, b)"
    )
    assert df.agg(min_struct("a", "b").alias("row")).select(
        "row.a", "row.b"
    ).first() == (2, 9)


def test_fingerprints_match_iff_tracked_fields_match(spark, tmp_path):
    text_values = [None, "", "null", "a", "A", "a ", "a|", "|a", '","category":"']
    records = [
        make_product(
            None, title=title, category=category, price=price, description=description
        )
        for title in text_values
        for category in text_values
        for price in (None, 0.0, -0.0, 0.1 + 0.2, 0.3)
        for description in ("one", "other")
    ]
    rows = collect_rows(
        row_fingerprint(spark, write_tables(tmp_path, product_snapshots=records))
    )
    pairs = {
        ((row["title"], row["category"], row["price"]), row["fingerprint"])
        for row in rows
    }
    tracked_values, fingerprints = map(set, zip(*pairs))
    assert len(rows) == len(records)
    assert len(pairs) == len(tracked_values) == len(fingerprints) == 9 * 9 * 4
    assert set(map(len, fingerprints)) == {64}
