"""The base table interface, with implementations for Spark's file sink and Delta Lake."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillflow.schemas import Columns, to_ddl
from tillflow.sources.filesystem import Folder
from tillflow.sources.layouts import TableLayout

Partitions = Collection[date | int | str | None]
"""Partition column values, typed or as strings. Strings can also represent dates outside Python's `date` range."""


class WriteId(NamedTuple):
    """An idempotency key that lets a table skip a retried write. `number` must increase for each writer."""

    writer: str
    number: int = 0


class TableError(Exception):
    """Base class for failed or unsupported table operations."""


class AppendOnlyTableError(TableError):
    """The table is managed by Spark's file sink, which supports neither time travel nor other writers."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} is append-only; create it in a versioned lake to rewrite it or read old versions"
        )


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class Table(ABC):
    """Base class for path-based tables. Before the first write, reads return no rows but the table's schema."""

    has_stream_sink = True
    """Whether streaming writes use the format's native sink."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, format: str
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.format = format
        self._folder = Folder(spark, path)
        partitioning = layout.partitioning
        self._folder_columns = (
            {partitioning.name: partitioning.data_type} if partitioning else {}
        )
        self._stored_columns = {**layout.columns, **self._folder_columns}

    @abstractmethod
    def read(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the stored rows as of `version` (the latest by default), optionally limited to `partitions`."""

    def content(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        """Return the table's logical contents, merging appended changes on read."""
        df = self.read(partitions, version)
        for transform in filter(None, (self.layout.fold, self.layout.present)):
            df = transform(df)
        return df

    @abstractmethod
    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append the rows atomically."""

    @abstractmethod
    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        write_id: WriteId | None = None,
    ) -> None:
        """Overwrite `partitions`, which must cover every row of `df`. Defaults to the partitions present in `df`.

        An unpartitioned table is fully overwritten.
        """

    def rewrite(
        self,
        partitions: Partitions,
        transform: Callable[[DataFrame], DataFrame],
        write_id: WriteId | None = None,
    ) -> None:
        """Overwrite `partitions` with the result of applying `transform` to their rows."""
        if partitions:
            self.replace(transform(self.read(partitions)), partitions, write_id)

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        write_id: WriteId | None = None,
    ) -> Partitions:
        """Upsert `updates` and return the rewritten partitions. `combine` reduces existing and new rows to one per key.

        `updates` is evaluated twice, so cache it if it is expensive to compute.
        """
        partitions = self.partitions_of(updates)
        new_df = updates.select(*self.layout.columns)
        self.rewrite(
            partitions,
            lambda existing_df: self.clustered(
                combine(existing_df.unionByName(new_df))
            ),
            write_id,
        )
        return partitions

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values in `df`. Partitions are days or months, so the result is small."""
        if not self.layout.partitioning:
            return {None}
        values = df.select(self.layout.partitioning.value().alias("value")).distinct()
        return {
            value for (value,) in values.select(F.col("value").cast("string")).collect()
        }

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows into a few evenly sized files, coalescing small partitions and splitting large ones."""
        return self._as_stored(df).hint("rebalance", *self._folder_columns)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream using the format's native sink."""
        writer = (
            self._as_stored(df)
            .writeStream.format(self.format)
            .option("path", self.path)
        )
        return (
            writer.partitionBy(*self._folder_columns)
            if self._folder_columns
            else writer
        )

    def _as_stored(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        if partitioning := self.layout.partitioning:
            df = df.withColumn(partitioning.name, partitioning.value())
        cast_exprs = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self._stored_columns.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)

    def _restricted(self, df: DataFrame, partitions: Partitions | None) -> DataFrame:
        predicate = (
            F.lit(True) if partitions is None else F.expr(self._membership(partitions))
        )
        return df.where(predicate).select(*self.layout.columns)

    def _membership(self, partitions: Partitions) -> str:
        """Build a SQL predicate that matches rows in any of the given partitions."""
        if not self.layout.partitioning:
            return "true"
        name = self.layout.partitioning.name
        data_type = self.layout.partitioning.data_type
        values = sorted(
            f"CAST('{value}' AS {data_type})"
            for value in partitions
            if value is not None
        )
        in_clause = f"{name} IN ({', '.join(values)})" if values else "false"
        return f"{in_clause} OR {name} IS NULL" if None in partitions else in_clause


class SinkTable(Table):
    """An append-only table written by Spark's file sink. Its metadata log makes batches atomic and exactly-once."""

    LOG = "_spark_metadata"

    def read(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        if version is not None:
            raise AppendOnlyTableError(self.path)
        if not self._folder.exists(self.LOG):
            return empty_dataframe(self.spark, self.layout.columns)
        df = (
            self.spark.read.format(self.format)
            .schema(to_ddl(self._stored_columns))
            .load(self.path)
        )
        return self._restricted(df, partitions)

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        raise AppendOnlyTableError(self.path)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        write_id: WriteId | None = None,
    ) -> None:
        raise AppendOnlyTableError(self.path)


class DeltaTable(Table):
    """A Delta Lake table. Requires a session configured with the Delta package and extensions."""

    def read(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        if version is None and not self._folder.glob("_delta_log/*.json"):
            return empty_dataframe(self.spark, self.layout.columns)
        options = {} if version is None else {"versionAsOf": version}
        return self._restricted(
            self.spark.read.load(self.path, self.format, **options), partitions
        )

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        self._save(df, "append", write_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        write_id: WriteId | None = None,
    ) -> None:
        if partitions is not None:
            self._save(
                df, "overwrite", write_id, replaceWhere=self._membership(partitions)
            )
        else:
            overwrite_mode = "dynamic" if self._folder_columns else "static"
            self._save(df, "overwrite", write_id, partitionOverwriteMode=overwrite_mode)

    def _save(
        self, df: DataFrame, mode: str, write_id: WriteId | None, **options
    ) -> None:
        if write_id:
            options.update(txnAppId=write_id.writer, txnVersion=write_id.number)
        self._as_stored(df).write.save(
            self.path, self.format, mode, list(self._folder_columns), **options
        )
