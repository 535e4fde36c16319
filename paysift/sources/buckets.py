"""Bucketed Parquet tables, which let downstream operations on the bucket key avoid a shuffle.

Each bucket is read by a single task, so a key with a third of all rows would overload it. Hot-key rows are therefore
stored in a separate partition folder, which is read as an unbucketed table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nvl2, pmod
from pyspark.sql.types import StructType

from paysift.session import get_setting_as_bytes, shuffle_partitions
from paysift.skew.hot_keys import find_hot_keys
from paysift.skew.joins import Transform
from paysift.sources.folders import Folder
from paysift.sources.workspace import estimated_bytes, allocate_folder

KEY_KIND = "key_kind"


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout: ``count`` buckets hashed on ``key``, with each file sorted by ``order``."""

    key: str
    order: str
    count: int

    @classmethod
    def sized_for(
        cls, table: DataFrame, key: str, order: str, buckets_per_split: int = 1
    ) -> BucketSpec:
        """Use ``buckets_per_split`` per input split, at least one per core, capped at the shuffle partition count."""
        spark = table.sparkSession
        num_buckets = (
            buckets_per_split
            * estimated_bytes(table)
            // get_setting_as_bytes(spark, "spark.sql.files.maxPartitionBytes")
        )
        return cls(
            key,
            order,
            min(
                max(num_buckets, spark.sparkContext.defaultParallelism),
                shuffle_partitions(spark),
            ),
        )

    def write(
        self, table: DataFrame, target: Folder, clean_fn: Transform | None = None
    ) -> None:
        """Overwrite ``target`` with ``table``, writing one file per bucket of ordinary keys.

        Duplicate rows are co-located in one task, so a ``clean_fn`` that deduplicates them needs no extra shuffle.
        It gets its own shuffle only if a row has too many duplicates for one task.
        """
        hot_keys, *hot_rows = find_hot_keys(
            table, [self.key], *([table.columns] if clean_fn else [])
        )
        if any(hot_rows):
            return self.write(clean_fn(table), target)
        marked_df = (
            hot_keys.mark(table, KEY_KIND)
            if hot_keys
            else table.withColumn(KEY_KIND, lit(None))
        )
        # Use Spark's bucketing hash, so that each task gets one bucket plus its share of the hot-key rows.
        partition_id = pmod(
            nvl2(KEY_KIND, F.hash(*table.columns), F.hash(self.key)), self.count
        )
        key_kind = nvl2(KEY_KIND, lit("hot"), lit("ordinary"))
        partitioned_df = marked_df.withColumn("_task", partition_id).repartitionById(
            self.count, "_task"
        )
        writer = (
            (clean_fn(partitioned_df) if clean_fn else partitioned_df)
            .drop("_task")
            .withColumn(KEY_KIND, key_kind)
            .write
        )
        with _temporary_table_name(target.spark) as table_name:
            bucketed_writer = (
                writer.partitionBy(KEY_KIND)
                .bucketBy(self.count, self.key)
                .sortBy(self.order)
            )
            bucketed_writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=target.uri(),
                partitionOverwriteMode="static",
            )

    def read(self, source: Folder, schema: StructType) -> list[DataFrame]:
        """Return the ordinary-key rows as a bucketed table, followed by the hot-key rows if there are any."""
        ordinary_folder, hot_folder = (
            source / f"{KEY_KIND}={key_kind}" for key_kind in ("ordinary", "hot")
        )
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.order}) INTO {self.count} BUCKETS"
        table_ddl = f"({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{ordinary_folder.in_sql()}'"
        with _temporary_table_name(source.spark) as table_name:
            source.spark.sql(f"CREATE TABLE {table_name} {table_ddl}")
            return [
                source.spark.table(table_name),
                *([hot_folder.read(schema)] if hot_folder.exists() else []),
            ]


@contextmanager
def staged_in_buckets(
    table: DataFrame, key: str, order: str, count: int
) -> Iterator[DataFrame]:
    """Yield a bucketed copy of ``table`` and delete it on exit. Each task writes one file per bucket it holds."""
    spark = table.sparkSession
    folder = allocate_folder(table.sparkSession, "staged")
    # Parquet v2 uses delta encoding for sorted numbers.
    writer = table.write.options(
        **{"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}
    )
    try:
        with _temporary_table_name(spark) as table_name:
            writer.bucketBy(count, key).sortBy(order).saveAsTable(
                table_name, "parquet", path=folder.uri()
            )
            staged_df = spark.table(table_name)
        yield staged_df
    finally:
        file_system, path = folder.resolve()
        file_system.delete(path, True)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files and DataFrames stay usable."""
    table_name = f"paysift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
