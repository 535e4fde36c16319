"""Materializes intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from paysift.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUNAWAY_ESTIMATE = 10**300
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, set up to take checkpoints.

    Only a single-machine session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        path = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or sc.getCheckpointDir()
            or _create_temp_folder(sc.master)
        )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
    return Folder(spark, path)


def _create_temp_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    path = tempfile.mkdtemp(prefix="paysift-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def allocate_folder(spark: SparkSession, label: str) -> Folder:
    """Return a new, unique path under the shared folder."""
    return get_shared_folder(spark) / f"{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a new path under the shared folder."""
    return Folder(spark, str(path)) if path else allocate_folder(spark, label)


def resolve_separate_output_folder(
    spark: SparkSession, data_dir: str, path: str | None, label: str
) -> Folder:
    """Like ``resolve_output_folder``, but reject ``data_dir`` to avoid overwriting input tables of the same name."""
    output = resolve_output_folder(spark, path, label)
    if output.uri() == Folder(spark, str(data_dir)).uri():
        raise ValueError("Writing to the data folder would replace its input tables.")
    return output


def stored_copy(table: DataFrame, label: str) -> DataFrame:
    """Materialize ``table`` as Parquet until the application exits. Unlike a checkpoint, it allows column pruning."""
    folder = allocate_folder(table.sparkSession, label)
    materialized_df = folder.write(table)
    file_system, path = folder.resolve()
    file_system.deleteOnExit(path)
    return materialized_df


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and truncate its lineage."""
    get_shared_folder(table.sparkSession)
    checkpointed_df = table.checkpoint()
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In iterative jobs the estimate
    # soon has so many digits that planning takes hours. Writing the table resets the estimate to its actual size.
    if estimated_bytes(checkpointed_df) > _RUNAWAY_ESTIMATE:
        return allocate_folder(table.sparkSession, "resized").write(checkpointed_df)
    return checkpointed_df


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_size_in_bytes(table: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``table``, optionally filtered by ``where``."""
    row_bytes = _estimate_value_bytes(struct(*table.columns), table.schema)
    return coalesce(
        F.sum(row_bytes if where is None else when(where, row_bytes)), lit(0)
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(8),
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, lit(0)) + 16
    if isinstance(kind, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + 16
    return lit(8)


def checkpoint_measuring(
    table: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``table`` and evaluate aggregates over it in the same pass."""
    # Read the metrics from the completed query execution. An ``Observation`` would wait for a listener event that
    # a busy application may drop, and in Spark 4.1 it makes the session's fitted models unserializable.
    observed_df = table.observe(
        "measures", *(measure.alias(name) for name, measure in measures.items())
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, {
        name: metrics.get(index) for index, name in enumerate(measures)
    }


def checkpoint_and_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``table`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_measuring(table, rows=count("*"))
    return checkpointed_df, metrics["rows"]


@contextmanager
def staged(table: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of ``table`` for repeated scans, and delete it when the block exits."""
    folder = allocate_folder(table.sparkSession, "staged")
    try:
        yield folder.write(table)
    finally:
        file_system, path = folder.resolve()
        file_system.delete(path, True)
