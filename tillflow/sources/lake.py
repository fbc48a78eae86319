"""Lookup of tables and job checkpoints by name under one root directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import get_date_range
from tillflow.sources.filesystem import Folder
from tillflow.sources.layouts import LAYOUTS, TableLayout
from tillflow.sources.tables import DeltaTable, SinkTable, Table, TableError
from tillflow.sources.versioned import VersionedTable
from tillflow.sources.workspace import new_scratch_path


class UnknownTableError(TableError, LookupError):
    """Raised when no table is configured with the requested name."""


@dataclass(frozen=True)
class Lake:
    """Tables stored at `<root>/<name>` in a file format such as `parquet`, or in `delta`.

    File tables are versioned to support backfills, repairs, compaction and time travel. With `versioned=False`,
    append-only tables use Spark's file sink instead. Any Spark job can read those by path, but they support none of
    these operations. An existing table keeps the table type it was created with.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    versioned: bool = True
    layouts: Mapping[str, TableLayout] = field(
        default_factory=lambda: LAYOUTS, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(self, name: str) -> Table:
        if name not in self.layouts:
            raise UnknownTableError(
                f"unknown table {name!r}; the tables are {', '.join(sorted(self.layouts))}"
            )
        layout = self.layouts[name]
        folder = Folder(self.spark, f"{self.root.rstrip('/')}/{name}")
        table_format = layout.format or self.format
        if table_format == "delta":
            table_class = DeltaTable
        elif folder.exists(SinkTable.LOG):
            table_class = SinkTable
        elif (
            self.versioned
            or not layout.append_only
            or folder.exists(VersionedTable.LOG)
        ):
            table_class = VersionedTable
        else:
            table_class = SinkTable
        return table_class(self.spark, folder.path, layout, table_format)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table as of `version`, defaulting to the latest."""
        return self.table(name).content(version=version)

    def read_dates(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read a date-partitioned table, scanning only the partitions from `start_date` to `end_date` inclusive."""
        table = self.table(name)
        if (
            table.layout.partitioning is None
            or table.layout.partitioning.data_type != "date"
        ):
            raise ValueError(f"{name} is not stored by date")
        return table.content(get_date_range(start_date, end_date))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root.rstrip('/')}/checkpoints/{job_name}"
