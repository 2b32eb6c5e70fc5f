"""Test that each job with an equivalent SQL query returns the same rows as that query."""

from __future__ import annotations

import pytest

from starwright.cli import COMMANDS
from starwright.equivalent_sql import get_equivalent_sql, has_equivalent_sql
from starwright.session import JobPool
from tests.support import assert_same_rows, collect_rows, run_sql

COMMANDS_WITH_SQL = [name for name in COMMANDS if has_equivalent_sql(name)]


@pytest.fixture(scope="module")
def folders(small_dir, rough_dir, empty_dir) -> dict[str, str]:
    return dict(shop=small_dir, rough=rough_dir, empty=empty_dir)


@pytest.fixture(scope="module")
def results(request, spark, cluster, folders):
    """Run the jobs for all selected tests concurrently, as a single job leaves most cores idle."""
    sessions = dict(shop=spark, rough=cluster, empty=spark)

    def run_job(job: str, data: str) -> list[dict]:
        return collect_rows(COMMANDS[job](sessions[data], folders[data]))

    test_items = request.session.items
    selected_cases = (
        item.callspec.params for item in test_items if item.module is request.module
    )
    with JobPool(spark, max_workers=6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["shop", "rough", "empty"])
@pytest.mark.parametrize("job", COMMANDS_WITH_SQL)
def test_job_matches_equivalent_sql(results, folders, job, data):
    assert_same_rows(
        results[job, data].result(), run_sql(folders[data], get_equivalent_sql(job))
    )
