"""Writes a streaming DataFrame to a table with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysift.session import session_settings
from paysift.sources.folders import Folder
from paysift.streaming.keyed_table import KeyedTable

# Duplicate payments can arrive arbitrarily late, so state is never evicted and must be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A result table and the streaming query that maintains it. ``read`` returns the current result."""

    folder: Folder
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, stream_df: DataFrame, folder: Folder) -> LiveTable:
        """Create an append-only table. Spark's file sink exposes only committed batches to readers."""
        table = folder / "table"
        writer = stream_df.writeStream.format("parquet").option("path", table.path)
        return cls(folder, writer, lambda: table.read(stream_df.schema))

    @classmethod
    def updating(
        cls,
        stream_df: DataFrame,
        table: KeyedTable,
        commit: Callable[[str, DataFrame], None],
    ) -> LiveTable:
        """Create a table maintained by upserts. ``commit`` takes a label and a batch and commits once to ``table``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if label in table.labels():
                # This batch was committed before the restart, but must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                commit(label, batch_df)

        return cls(
            table.folder,
            stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
            table.read,
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing keyword arguments to ``DataStreamWriter.trigger``.

        The number of state partitions is fixed on the first start to the session's shuffle partition count.
        """
        spark = self.folder.spark
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        writer = self.writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        # A stream copies the session's settings when it starts.
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
