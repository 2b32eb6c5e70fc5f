"""SparkSession setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    conf = {DUPLICATE_KEYS_SETTING: "true", **RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the option is already set.

    Duplicate keys are valid JSON, and Spark has no per-expression option to allow them.
    """
    if spark.conf.get(DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(DUPLICATE_KEYS_SETTING, "true")


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Cap input partitions at ``size`` bytes for the session's file scans run in this block."""
    previous_value = spark.conf.get(SPLIT_SIZE_SETTING, None)
    spark.conf.set(SPLIT_SIZE_SETTING, min(size, spark._jconf.filesMaxPartitionBytes()))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SPLIT_SIZE_SETTING)
        else:
            spark.conf.set(SPLIT_SIZE_SETTING, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A cluster has to name the folder, since every executor must reach it. Only a local session
    falls back to a temporary one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="starwright-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, for use when no output path is given."""
    return f"{get_shared_folder(spark)}/starwright-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class JobPool(ThreadPoolExecutor):
    """Runs independent Spark actions concurrently, inheriting the caller's job group and tags."""

    def __init__(self, spark: SparkSession, max_workers: int = 32):
        super().__init__(max_workers, thread_name_prefix="starwright")
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
