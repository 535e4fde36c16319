"""A Parquet table that supports upserts by key, for results that change as later payments arrive."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    format_string,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from paysift.operators.frames import union_all
from paysift.session import max_pushed_keys, shuffle_partitions
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources import skipping
from paysift.sources.folders import Folder
from paysift.sources.skipping import KEY_HASH
from paysift.sources.workspace import (
    checkpoint_measuring,
    estimated_bytes,
    estimate_size_in_bytes,
)

VERSION = "_version"
BUCKET = "bucket"
_DELETED = "_deleted"
_MIN_BUCKETS = 8
_LOW_BITS = 40


@dataclass
class _Manifest:
    """Table state after a commit. ``parts`` maps each bucket to its folders and the number of commits in each."""

    version: int
    buckets: int
    labels: list[str] = field(default_factory=list)
    parts: dict[str, list[tuple[str, int]]] = field(default_factory=dict)

    def folders(self, buckets: Iterable[str]) -> list[str]:
        return [
            f"{name}/{bucket}"
            for bucket in sorted(set(buckets))
            for name, _ in self.parts.get(bucket, ())
        ]


@dataclass(frozen=True)
class _BatchKeys:
    """The distinct key hashes in a batch, with their count and buckets."""

    hashes: Lookup
    count: int
    buckets: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each commit writes only changed rows, and readers take the latest row per key.

    Rows are bucketed by a hash of ``bucket_by``, which defaults to the keys and must be functionally dependent on them.
    The bucket count is set from the session's shuffle partitions at the first commit. A batch reads only the buckets
    and pages that contain its keys (``paysift.sources.skipping``). Once a bucket has ``fan_in`` parts in the same
    tier they are compacted, so both read and write amplification grow logarithmically with the number of commits.

    Commits are atomic: the manifest is written last and makes the commit visible, so a failure at any point leaves
    the last committed state readable. Concurrent writers are not supported.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    bucket_by: Sequence[Column | str] = ()
    fan_in: int = 8
    keeps_all_labels: bool = False

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return all current rows or, given ``near``, a superset of those that match it on ``bucket_by``."""
        manifest = self._manifest()
        if near is None or not manifest.parts:
            latest_df = self._newest_in(self.versions(), manifest.parts)
        elif (batch_keys := self._wanted(near, manifest)).count > max_pushed_keys(
            self.folder.spark
        ):
            candidates_df = self._newest_in(
                self._load(manifest.folders(batch_keys.buckets)), batch_keys.buckets
            )
            latest_df = self._narrowed(candidates_df, batch_keys, manifest)
        else:
            latest_df = self._newest(self._rows_near(batch_keys, manifest))
        return latest_df.where(~col(_DELETED)).select(self.schema.names)

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include superseded rows and ``VERSION``, for callers that already group by key."""
        manifest = self._manifest()
        if near is None or not manifest.parts:
            return self._load(manifest.folders(manifest.parts)).drop(KEY_HASH)
        return self._rows_near(self._wanted(near, manifest), manifest).drop(KEY_HASH)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``BUCKET`` column with each row's target bucket."""
        return df.withColumn(
            BUCKET, shiftright(self._key_hash(self._manifest()), _LOW_BITS).cast("int")
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per ``BUCKET``, so that grouping by it and committing share one shuffle."""
        return df.repartitionById(self._manifest().buckets, BUCKET)

    def commit(
        self,
        label: str,
        df: DataFrame,
        delete_where: Column | None = None,
        arranged: bool = False,
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys of rows matching ``delete_where``.

        Set ``arranged`` to skip the shuffle when ``df`` is already partitioned by bucket.
        """
        manifest = self._manifest()
        manifest.version += 1
        manifest.labels = (
            [*manifest.labels, label] if self.keeps_all_labels else [label]
        )
        delta_dir = f"{manifest.version:010d}"
        compacted_dir = f"{manifest.version:010d}-merged"
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        versioned_df = df.select(
            *self.schema.names,
            lit(manifest.version).alias(VERSION),
            is_deleted.alias(_DELETED),
        )
        self._store(delta_dir, versioned_df, manifest, arranged)

        parts_to_compact = []
        for bucket in (self.folder / "data" / delta_dir).names():
            parts = manifest.parts.setdefault(bucket, [])
            parts.append((delta_dir, 1))
            while len(parts) >= self.fan_in and parts[-self.fan_in][1] == parts[-1][1]:
                parts_to_compact += [
                    f"{name}/{bucket}"
                    for name, _ in parts[-self.fan_in :]
                    if name != compacted_dir
                ]
                parts[-self.fan_in :] = [(compacted_dir, self.fan_in * parts[-1][1])]
        if parts_to_compact:
            self._store(
                compacted_dir, self._newest(self._load(parts_to_compact)), manifest
            )
        self._manifest_file(manifest.version).publish_text(json.dumps(asdict(manifest)))

    def labels(self) -> list[str]:
        """Return the latest commit's label or, with ``keeps_all_labels``, all labels in commit order."""
        return self._manifest().labels

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids listing the full history."""
        upper_bound = 1
        while self._manifest_file(upper_bound).exists():
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._manifest_file(version).exists(),
        )
        if not latest:
            return _Manifest(
                0, max(shuffle_partitions(self.folder.spark), _MIN_BUCKETS)
            )
        return _Manifest(**json.loads(self._manifest_file(latest).read_text()))

    def _manifest_file(self, version: int) -> Folder:
        return self.folder / "commits" / f"{version:010d}.json"

    def _key_hash(self, manifest: _Manifest) -> Column:
        """Build the key hash with the bucket in its high bits, so file min/max ranges never overlap across buckets."""
        hashed = xxhash64(*self.bucket_by or self.keys)
        return shiftleft(
            pmod(hashed, manifest.buckets), _LOW_BITS
        ) + shiftrightunsigned(hashed, 64 - _LOW_BITS)

    def _wanted(self, near: DataFrame, manifest: _Manifest) -> _BatchKeys:
        hashes_df = near.select(self._key_hash(manifest).alias(KEY_HASH)).distinct()
        bucket_names = concat_ws(
            " ",
            collect_set(format_string("bucket=%d", shiftright(KEY_HASH, _LOW_BITS))),
        )
        hashes_df, metrics = checkpoint_measuring(
            hashes_df,
            keys=F.count("*"),
            size=estimate_size_in_bytes(hashes_df),
            buckets=bucket_names,
        )
        return _BatchKeys(
            Lookup(hashes_df, (KEY_HASH,), metrics["size"]),
            metrics["keys"],
            metrics["buckets"].split(),
        )

    def _rows_near(self, batch_keys: _BatchKeys, manifest: _Manifest) -> DataFrame:
        """Read rows for ``batch_keys``, pushing down small key sets and broadcasting larger ones to avoid a shuffle."""
        key_hash = self._key_hash(manifest)
        candidates_df = self._load(manifest.folders(batch_keys.buckets))

        def scan_chunk(hashes: Sequence[int]) -> DataFrame:
            parts = manifest.folders(f"bucket={value >> _LOW_BITS}" for value in hashes)
            return skipping.filter_by_hashes(self._load(parts), key_hash, hashes)

        if skipping.should_push_down_keys(candidates_df, batch_keys.count):
            return union_all(
                map(
                    scan_chunk,
                    skipping.chunk_hashes(
                        sorted(value for (value,) in batch_keys.hashes.table.collect())
                    ),
                )
            )
        return self._narrowed(candidates_df, batch_keys, manifest)

    def _narrowed(
        self, df: DataFrame, batch_keys: _BatchKeys, manifest: _Manifest
    ) -> DataFrame:
        if batch_keys.hashes.fits_broadcast:
            return join_lookups(
                df.withColumn(KEY_HASH, self._key_hash(manifest)),
                batch_keys.hashes,
                how="left_semi",
            )
        # Too many keys to broadcast: the semi join would require the shuffle that it is meant to avoid.
        return df

    def _store(
        self, name: str, df: DataFrame, manifest: _Manifest, arranged: bool = False
    ) -> None:
        key_hash = self._key_hash(manifest)
        bucketed_df = df.withColumn(BUCKET, shiftright(key_hash, _LOW_BITS))
        writer = skipping.sorted_writer(
            bucketed_df if arranged else _repartition_by_bucket(bucketed_df, manifest),
            key_hash,
            BUCKET,
        )
        writer.mode("overwrite").parquet((self.folder / "data" / name).path)

    def _load(self, parts: Iterable[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(VERSION, "integer")
            .add(_DELETED, "boolean")
            .add(KEY_HASH, "long")
        )
        return self.folder.spark.read.schema(schema).parquet(
            *((self.folder / "data" / part).path for part in parts)
        )

    def _newest_in(self, versions_df: DataFrame, buckets: Iterable[str]) -> DataFrame:
        """Return the latest row per key from ``versions_df``, which holds all row versions in ``buckets``.

        If the first commit holds most of the data, its superseded keys are removed with an anti join. This lets
        filters push down to its files, and no shuffle is needed when there are no later commits.
        """
        manifest = self._manifest()
        if manifest.version <= 1:
            return versions_df
        base_df = self._load(
            part for part in manifest.folders(buckets) if part.startswith(f"{1:010d}/")
        )
        if 2 * estimated_bytes(base_df) < estimated_bytes(versions_df):
            return self._newest(versions_df)
        delta_df = versions_df.where(col(VERSION) > 1)
        delta_keys_df = delta_df.select(
            *(col(key).alias(f"_again_{key}") for key in self.keys)
        )
        is_replaced = [col(key).eqNullSafe(col(f"_again_{key}")) for key in self.keys]
        return (
            versions_df.where(col(VERSION) == 1)
            .join(delta_keys_df, is_replaced, "left_anti")
            .union(self._newest(delta_df))
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        # A key has at most one row in each part of its bucket.
        windowed_df = versions_df.withColumn(
            "_newest", F.max(VERSION).over(Window.partitionBy(*self.keys))
        )
        return windowed_df.where(col(VERSION) == col("_newest")).drop("_newest")


def _repartition_by_bucket(df: DataFrame, manifest: _Manifest) -> DataFrame:
    """Repartition by bucket to prevent every task from writing a file to every bucket."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        # Rebalancing produces one file per bucket, but splits skewed buckets across tasks.
        return df.hint("rebalance", BUCKET)
    # The rebalance hint requires adaptive query execution, which Spark disables for stateful streams.
    return df.repartitionById(manifest.buckets, col(BUCKET).cast("int"))
