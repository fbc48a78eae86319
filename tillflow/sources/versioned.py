"""Upserts, idempotent writes and time travel on plain files, for clusters without Delta Lake.

Every write is an ordinary Spark write to a new folder. It is committed by a small numbered manifest that lists the
folders in the new table version::

    write=3fa1.../sale_date=2025-04-28/part-....parquet
    write=90c4.../sale_date=2025-04-28/part-....parquet
    _versions/0.json
    _versions/1.json

Files are never modified or deleted, so partial writes are invisible, readers need no locks and old versions
remain readable.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.schemas import to_ddl
from tillflow.sources.tables import (
    Partitions,
    Table,
    TableError,
    WriteId,
    empty_dataframe,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnknownVersionError(TableError, LookupError):
    """The requested table version does not exist."""


class ConcurrentWriteError(TableError):
    """Another writer changed partitions while they were being rewritten."""


@dataclass(frozen=True)
class _Version:
    number: int = -1
    folders: list[str] = field(default_factory=list)
    last_writes: dict[str, int] = field(default_factory=dict)

    def includes(self, write_id: WriteId | None) -> bool:
        return write_id is not None and write_id.number <= self.last_writes.get(
            write_id.writer, -1
        )

    def folders_of(self, partition_names: set[str]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _partition_name(folder) in partition_names
        ]


class VersionedTable(Table):
    """A table in which every write commits a new version, numbered from 0."""

    LOG = "_versions"
    has_stream_sink = False

    def latest_version(self) -> int | None:
        """Return the latest version number, using binary search because the commit log can be long."""
        limit = 1
        while self._has_version(limit - 1):
            limit *= 2
        count = bisect_left(
            range(limit - 1),
            True,
            lo=limit // 2,
            key=lambda number: not self._has_version(number),
        )
        return count - 1 if count else None

    def has_stored(self, write_id: WriteId) -> bool:
        """Return whether this write is already committed, in which case a retry is skipped."""
        return self._version().includes(write_id)

    def read(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        return self._rows(self._version(version), partitions)

    def append(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        apart_by: Column | None = None,
    ) -> None:
        """Append the rows atomically, writing separate files for each value of `apart_by` (a date or number)."""
        base = self._version()
        if not base.includes(write_id):
            self._publish(base, self._write(df, apart_by), write_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        write_id: WriteId | None = None,
    ) -> None:
        base = self._version()
        if not base.includes(write_id):
            self._replace(base, df, partitions, write_id)

    def rewrite(
        self,
        partitions: Partitions,
        transform: Callable[[DataFrame], DataFrame],
        write_id: WriteId | None = None,
    ) -> None:
        base = self._version()
        if not partitions:
            self._publish(base, [], write_id)
        elif not base.includes(write_id):
            self._replace(
                base, transform(self._rows(base, partitions)), partitions, write_id
            )

    def repack(
        self, folders: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the data in `folders` using `transform`. Concurrent appends are preserved."""
        base = _Version(folders=list(folders))
        self._publish(
            base,
            self._write(transform(self._rows(base, None))),
            None,
            lambda folder: folder in folders,
        )

    def files(self, version: int | None = None) -> DataFrame:
        """List each data file's `partition`, `file` id, size and modification time without opening it."""
        partitioning = self.layout.partitioning
        partition_type = partitioning.data_type if partitioning else "int"
        paths = [f"{self.path}/{folder}" for folder in self._version(version).folders]
        if not paths:
            columns = {
                "partition": partition_type,
                "file": "string",
                "bytes": "bigint",
                "modified_at": "timestamp",
            }
            return empty_dataframe(self.spark, columns)
        return self.spark.read.load(paths, "binaryFile", basePath=self.path).select(
            (F.col(partitioning.name) if partitioning else F.lit(None))
            .cast(partition_type)
            .alias("partition"),
            file_id("path").alias("file"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified_at"),
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders unreferenced by the last `keep_versions` versions. Delete them only when no writer is active."""
        latest = self._version().number
        retained_versions = range(max(0, latest - keep_versions + 1), latest + 1)
        referenced = {
            folder
            for number in retained_versions
            for folder in self._version(number).folders
        }
        return [
            f"{self.path}/{folder}"
            for folder in self._written("")
            if folder not in referenced
        ]

    def _replace(
        self,
        base: _Version,
        df: DataFrame,
        partitions: Partitions | None,
        write_id: WriteId | None,
    ) -> None:
        folders = self._write(df)
        replaced_partitions = self._partition_names(partitions or ()) | set(
            map(_partition_name, folders)
        )
        self._publish(
            base,
            folders,
            write_id,
            lambda folder: _partition_name(folder) in replaced_partitions,
        )

    def _write(self, df: DataFrame, apart_by: Column | None = None) -> list[str]:
        prefix = uuid.uuid4().hex
        if apart_by is None:
            df = self._as_stored(df)
            path = f"{self.path}/write={prefix}"
            extra_partition_columns = []
        else:
            tagged_df = df.withColumn(
                "write", F.concat_ws("-", F.lit(prefix), apart_by)
            )
            df = self._as_stored(tagged_df, "write")
            path = self.path
            extra_partition_columns = ["write"]
        df.write.save(
            path,
            self.format,
            "append",
            partitionBy=[*extra_partition_columns, *self._folder_columns],
        )
        return self._written(prefix)

    def _written(self, prefix: str) -> list[str]:
        return self._folder.glob(
            "/".join(
                [f"write={prefix}*", *(f"{name}=*" for name in self._folder_columns)]
            )
        )

    def _publish(
        self,
        base: _Version,
        added_folders: list[str],
        write_id: WriteId | None,
        is_replaced: Callable[[str], bool] = lambda folder: False,
    ) -> None:
        """Commit a new version on top of the latest, preserving non-conflicting folders committed since `base`."""
        latest = self._version()
        if latest.includes(write_id):
            return
        if set(filter(is_replaced, latest.folders)) != set(
            filter(is_replaced, base.folders)
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed meanwhile, so nothing was stored; run the job again"
            )
        retained_folders = [
            folder for folder in latest.folders if not is_replaced(folder)
        ]
        last_writes = latest.last_writes | (
            {write_id.writer: write_id.number} if write_id else {}
        )
        version = _Version(
            latest.number + 1, retained_folders + added_folders, last_writes
        )
        self._folder.make_folder(self.LOG)
        self._folder.create_text(
            f"{self.LOG}/{version.number}.json", json.dumps(asdict(version))
        )

    def _rows(self, version: _Version, partitions: Partitions | None) -> DataFrame:
        folders = (
            version.folders
            if partitions is None
            else version.folders_of(self._partition_names(partitions))
        )
        if not folders:
            return empty_dataframe(self.spark, self.layout.columns)
        paths = [f"{self.path}/{folder}" for folder in folders]
        schema = to_ddl({**self._stored_columns, "write": "string"})
        return self.spark.read.load(
            paths, self.format, schema, basePath=self.path
        ).select(*self.layout.columns)

    def _version(self, number: int | None = None) -> _Version:
        if number is None:
            number = self.latest_version()
            if number is None:
                return _Version()
        elif not self._has_version(number):
            raise UnknownVersionError(f"{self.path} has no version {number}")
        return _Version(
            **json.loads(self._folder.read_text(f"{self.LOG}/{number}.json"))
        )

    def _has_version(self, number: int) -> bool:
        return self._folder.exists(f"{self.LOG}/{number}.json")

    def _partition_names(self, partitions: Partitions) -> set[str]:
        if not self.layout.partitioning:
            return {""}
        column = self.layout.partitioning.name
        return {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }


def file_id(path_column: str) -> Column:
    """Extract a table-relative file id from a path, so the id does not depend on how the table path is written."""
    return F.substring_index(path_column, "/write=", -1)


def _partition_name(folder: str) -> str:
    """Return the folder's `column=value` suffix, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2]
