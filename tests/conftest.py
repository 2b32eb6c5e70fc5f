from __future__ import annotations

import os
from pathlib import Path

import pytest

from starwright.session import build_session
from tests.samples import DirtyShopGenerator
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "starwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset with daylight saving exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that mimics large inputs: several shuffle partitions, no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def rough_tables() -> dict[str, list[dict]]:
    return DirtyShopGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def rough_dir(spark, rough_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), **rough_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")
