"""Landing folder for incoming payments. Each delivery is a Parquet file or a subfolder of Parquet files."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, monotonically_increasing_id, pmod

from paysift.sources.folders import Folder
from paysift.sources.schemas import SCHEMAS, TRANSACTIONS
from paysift.sources.tables import SchemaError, locate_table, read_table


class HistoryChangedError(ValueError):
    """Previously ingested payments may have been removed from the source table, and a stream cannot retract them."""


@dataclass(frozen=True)
class Inbox:
    """A source of raw payment deliveries. In-progress deliveries must have a name starting with ``_``."""

    folder: Folder
    files_per_batch: int = 1000
    deliveries_per_batch: int = 1

    @classmethod
    def following(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: Folder,
        in_place: bool = False,
        num_deliveries: int = 3,
    ) -> Inbox:
        """Return an inbox with all payments currently in ``data_dir``, for a job that keeps its state in ``folder``.

        New rows are split into ``num_deliveries`` deliveries under ``folder``, so the source may also be compacted or
        rewritten with more rows. With ``in_place``, no rows are copied or compared: the source Parquet folder is the
        inbox and must be append-only. Raises ``HistoryChangedError`` if ingested rows may have been removed.
        """
        source = locate_table(spark, data_dir, TRANSACTIONS)
        replay = cls(folder / "replayed_deliveries")
        if not source.exists():
            raise SchemaError(f"{TRANSACTIONS}: nothing at {source.path}")
        files = source.files()
        manifests = (folder / "source_files").names()
        if in_place and (
            source.is_csv or not source.is_folder() or len(source.names()) != len(files)
        ):
            raise ValueError(
                f"Only a flat folder of Parquet files can be followed in place, not {source.path}."
            )
        state = {"in_place": in_place, "files": {}}
        if manifests:
            state = json.loads((folder / "source_files" / manifests[-1]).read_text())
        if state["in_place"] != in_place:
            raise ValueError(
                f"The job in {folder.path} was started with in_place={state['in_place']}."
            )

        if files != state["files"]:
            source_df = read_table(spark, data_dir, TRANSACTIONS)
            ingested_df = replay.read(*state.get("deliveries", []))
            is_rewritten = not state["files"].items() <= files.items()
            if is_rewritten and (
                in_place or not ingested_df.subtract(source_df).isEmpty()
            ):
                raise HistoryChangedError(
                    f"Delivered files of {source.path} have changed. Start again in a new folder."
                )
            if not in_place:
                replay._deal(
                    source_df.subtract(ingested_df) if manifests else source_df,
                    len(manifests),
                    num_deliveries,
                )
            manifest_json = json.dumps(
                {**state, "files": files, "deliveries": replay.deliveries()}
            )
            (folder / "source_files" / f"{len(manifests):06d}.json").publish_text(
                manifest_json
            )

        file_count = len(files if in_place else replay.folder.files())
        batch_size = min(max(file_count // num_deliveries, 1), cls.files_per_batch)
        return (
            cls(source, batch_size, batch_size)
            if in_place
            else cls(replay.folder, batch_size)
        )

    def deliveries(self) -> list[str]:
        """Return the sorted names of completed deliveries."""
        return self.folder.names()

    def read(self, *deliveries: str) -> DataFrame:
        reader = self.folder.spark.read.schema(SCHEMAS[TRANSACTIONS])
        return reader.parquet(
            *((self.folder / name).path for name in deliveries),
            recursiveFileLookup=True,
        )

    def stream(self) -> DataFrame:
        """Read all existing and future deliveries as a stream of raw payments."""
        reader = self.folder.spark.readStream.schema(SCHEMAS[TRANSACTIONS])
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
        }
        # By default Spark ignores files modified over a week before the newest one, which can include copied files.
        return reader.options(**options, maxFileAge="36500d").parquet(self.folder.path)

    def _deal(self, payments_df: DataFrame, version: int, num_deliveries: int) -> None:
        """Split rows round-robin into deliveries without a shuffle. Rerunning a version overwrites its deliveries."""
        name = format_string(
            f"{version:06d}-%d", pmod(monotonically_increasing_id(), num_deliveries)
        )
        writer = payments_df.withColumn("delivery", name).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy("delivery").parquet(self.folder.path)
