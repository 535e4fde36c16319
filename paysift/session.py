"""Spark session setup and the tuning settings used by the operators."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

GROUP_ROWS_SETTING = "spark.paysift.maxGroupRows"
DEFAULT_GROUP_ROWS = 200_000
HOT_TABLE_SETTING = "spark.paysift.maxHotTableBytes"
DEFAULT_HOT_TABLE_BYTES = 32 * 2**20
PUSHED_KEYS_SETTING = "spark.paysift.maxPushedKeys"
DEFAULT_PUSHED_KEYS = 20_000
PLAIN_EXPORT_SETTING = "spark.paysift.maxPlainExportBytes"
DEFAULT_PLAIN_EXPORT_BYTES = 32 * 2**20

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Graph algorithms checkpoint on every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows query planning in each iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ROWS_PER_TASK = (10_000, 1_000_000)
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("paysift").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key's rows are always processed in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def max_hot_table_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit, in bytes, for a table with one row per hot key."""
    return int(spark.conf.get(HOT_TABLE_SETTING, str(DEFAULT_HOT_TABLE_BYTES)))


def max_pushed_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys per batch to collect to the driver for predicate pushdown."""
    return int(spark.conf.get(PUSHED_KEYS_SETTING, str(DEFAULT_PUSHED_KEYS)))


def max_plain_export_bytes(spark: SparkSession) -> int:
    """Return the maximum size of stored payments, in bytes, for which features are exported as uncompressed CSV."""
    return int(spark.conf.get(PLAIN_EXPORT_SETTING, str(DEFAULT_PLAIN_EXPORT_BYTES)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Choose a task count that uses all cores given enough rows, adding tasks as needed to cap rows per task."""
    min_rows_per_task, max_rows_per_task = _ROWS_PER_TASK
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // min_rows_per_task
    )
    return max(2, parallelism, math.ceil(row_count / max_rows_per_task))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    return get_setting_as_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_setting_as_bytes(spark: SparkSession, name: str) -> int:
    """Read a size setting, such as ``64MB``, and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
