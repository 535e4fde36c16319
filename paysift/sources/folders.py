"""Path and table I/O helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysift.session import run_concurrently

# RFC 4180 with a header, no whitespace trimming, and microsecond-precision timestamps.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so keep them small to preserve read parallelism.
_CSV_ROWS_PER_FILE = 1_000_000
_OWN_CSV_MARKER = "_KEEPS_EMPTY_TEXT"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class Folder:
    """A path bound to a Spark session. ``folder / "name"`` returns a child path.

    A table is CSV if its path ends in ``.csv``, and Parquet otherwise.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def is_csv(self) -> bool:
        return self.path.rstrip("/").endswith(".csv")

    @property
    def is_raw_csv(self) -> bool:
        """Whether this is external CSV (not produced by ``write``), whose file sizes and quoting are unknown."""
        return self.is_csv and not (
            self.is_folder() and (self / _OWN_CSV_MARKER).exists()
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. In CSV, an empty field is null, ``""`` is an empty string and malformed records fail."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if not self.is_csv:
            # Spark adds partition columns even if they are not in the schema.
            df = reader.parquet(self.path)
            return (
                df if schema is None else df.drop(*set(df.columns) - set(schema.names))
            )
        # Spark reads both quoted and unquoted empty fields as null unless nullValue is a string that never occurs.
        null_sentinel = uuid.uuid4().hex
        strict_options = {
            "multiLine": True,
            "nullValue": null_sentinel,
            "mode": "FAILFAST",
            "enforceSchema": False,
        }
        return reader.options(**_CSV_DIALECT, **strict_options).csv(self.path)

    def write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        gzip: bool = False,
    ) -> DataFrame:
        """Write ``df`` to this path, overwriting by default, and return the table read back from storage."""
        writer = df.write.mode(mode).options(**_GZIP_OPTIONS if gzip else {})
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        if self.is_csv:
            writer.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(
                self.path
            )
            (self / _OWN_CSV_MARKER).write_text()
        else:
            writer.parquet(self.path)
        return self.read(df.schema)

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build tables concurrently, write each to ``<name>.parquet`` and return them read back from storage."""

        def build_and_write(name: str) -> DataFrame:
            return (self / f"{name}.parquet").write(builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )

    def read_text(self) -> str:
        """Read the text file at this path, or return an empty string if it does not exist."""
        if not self.exists():
            return ""
        file_system, path = self.resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str = "") -> None:
        """Write a small text file. An empty file cannot be partially written, so it is safe to use as a marker."""
        file_system, path = self.resolve()
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())

    def publish_text(self, text: str) -> None:
        """Atomically create a new text file by writing a temporary file and renaming it."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Folder(self.spark, f"{parent}/_{name}")
        temp_file.write_text(text)
        file_system, path = self.resolve()
        if not file_system.rename(temp_file.resolve()[1], path):
            raise OSError(f"Could not publish {self.path}.")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self.resolve()
        return file_system.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        file_system, path = self.resolve()
        entries = file_system.listStatus(path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> dict[str, str]:
        """List data files recursively, mapping each path to its size and modification time."""
        if not self.exists():
            return {}
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return dict(
            files_df.selectExpr(
                "path", "concat(length, ' ', unix_millis(modificationTime))"
            ).collect()
        )

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def in_sql(self) -> str:
        """Return the ``uri`` escaped for use in a single-quoted SQL string literal."""
        return self.uri().replace("\\", "\\\\").replace("'", "\\'")

    def absolute_path(self) -> str:
        """Return the absolute path without scheme and host."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toUri().getPath()

    def fingerprint(self) -> list[int]:
        """Return the file count, total bytes and modification time, used to detect overwrites and appends."""
        file_system, path = self.resolve()
        summary = file_system.getContentSummary(path)
        return [
            summary.getFileCount(),
            summary.getLength(),
            file_system.getFileStatus(path).getModificationTime(),
        ]

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )
