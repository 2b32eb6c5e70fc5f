from __future__ import annotations

from datetime import date

import pytest

from starwright.cli import COMMANDS, build_parser, main
from starwright.schema import DIM_DATE
from starwright.sources.store import Store
from tests.samples import make_user
from tests.support import collect_sorted_values, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS)


def test_today_defaults_to_current_date():
    assert (
        build_parser().parse_args(["customer_value", "anywhere"]).today == date.today()
    )


def test_date_dimension_accepts_start_and_end_dates(spark, empty_dir, tmp_path):
    date_range_args = ["--start", "2024-02-28", "--end", "2024-03-01"]
    main(["date_dimension", empty_dir, "--root", str(tmp_path), *date_range_args])
    assert collect_sorted_values(Store(spark, str(tmp_path)).read(DIM_DATE), "day") == [
        1,
        28,
        29,
    ]


def test_applies_load_rule_options_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", user_snapshots=[make_user(1, phone=None), make_user(1, at=2)]
    )
    output_path = str(tmp_path / "out")
    main(["scd2_customer", data_dir, "--null-safe-customers", "--output", output_path])
    assert collect_sorted_values(spark.read.parquet(output_path), "is_current") == [
        False,
        True,
    ]
