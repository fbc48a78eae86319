"""Kafka and file-backed event topics. Both expose messages with the `MESSAGE_COLUMNS` schema."""

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.rows import assign_consecutive_ids
from tillflow.schemas import MESSAGE_COLUMNS
from tillflow.sources.files import EARLIEST, FileSource
from tillflow.sources.filesystem import Folder
from tillflow.sources.tables import WriteId
from tillflow.sources.workspace import cached

_SHARD_BITS = 16


@dataclass(frozen=True)
class FileTopic:
    """A topic read recursively from files. `text` has one payload per line; other formats use the message schema.

    Text files carry no ids or offsets, so these are null, and the file modification time is used as the broker time.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    can_seek: ClassVar[bool] = False

    def read(self) -> DataFrame:
        return self._as_messages(self._files().read())

    def stream(self, position: str = EARLIEST) -> DataFrame:
        return self._as_messages(self._files().stream(position))

    def publish(self, messages: DataFrame, write_id: WriteId | None = None) -> None:
        """Atomically publish the `payload` column, skipping the write if `write_id` was already published.

        Messages get consecutive ids and offsets in row order, continuing from the existing ones. Concurrent publishers
        are not supported. Each write creates a folder named after the next available id, broker time and write id.
        """
        folder = Folder(self.spark, self.path)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        write_key = (
            f"{write_id.writer}.{write_id.number}" if write_id else uuid.uuid4().hex
        )
        published = folder.glob("published-*")
        if any(name.endswith(f"-{write_key}") for name in published):
            return
        next_id, last_micros = (
            map(int, published[-1].split("-")[1:3])
            if published
            else self._end_of_capture(folder)
        )
        now_micros = max(time.time_ns() // 1000, last_micros)
        if self.format == "text":
            self._save(messages.select(F.col("payload").cast("string")), staging_dir)
        else:
            with cached(
                messages.select(
                    "payload", F.monotonically_increasing_id().alias("place")
                )
            ) as indexed_df:
                message_id, next_id = assign_consecutive_ids(
                    indexed_df, "place", next_id
                )
                columns = (
                    message_id,
                    F.lit(0),
                    message_id,
                    F.timestamp_micros(F.lit(now_micros)),
                    F.col("payload"),
                )
                self._save(
                    indexed_df.select(*columns).toDF(*MESSAGE_COLUMNS), staging_dir
                )
        folder.move(
            staging_dir, f"published-{next_id:019}-{now_micros:019}-{write_key}"
        )

    def _end_of_capture(self, folder: Folder) -> tuple[int, int]:
        """Return the next available id and latest broker time for a topic with only externally written files."""
        if self.format == "text" or not folder.exists():
            return 0, 0
        exprs = (
            "greatest(max(message_id) + 1, max(shard_offset) + 1, 0)",
            "greatest(max(unix_micros(broker_time)), 0)",
        )
        return self.read().selectExpr(*exprs).first()

    def _save(self, df: DataFrame, name: str) -> None:
        df.write.format(self.format).options(**self.options).save(f"{self.path}/{name}")

    def _files(self) -> FileSource:
        columns = {"value": "string"} if self.format == "text" else MESSAGE_COLUMNS
        return FileSource(
            self.spark,
            self.path,
            columns,
            self.format,
            {"recursiveFileLookup": "true", **self.options},
        )

    def _as_messages(self, df: DataFrame) -> DataFrame:
        if self.format != "text":
            return df
        exprs = {
            "broker_time": F.col("_metadata.file_modification_time"),
            "payload": F.col("value"),
        }
        return df.select(
            [
                exprs.get(name, F.lit(None)).cast(data_type).alias(name)
                for name, data_type in MESSAGE_COLUMNS.items()
            ]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath; `options` are passed through to it."""

    spark: SparkSession
    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    can_seek: ClassVar[bool] = True

    def read(self) -> DataFrame:
        return self._load(self.spark.read, EARLIEST)

    def stream(self, position: str = EARLIEST) -> DataFrame:
        return self._load(self.spark.readStream, position)

    def publish(self, messages: DataFrame, write_id: WriteId | None = None) -> None:
        """Publish the `payload` column as unkeyed messages. A retry may produce duplicates."""
        self._connect(messages.select(F.col("payload").alias("value")).write).option(
            "topic", self.name
        ).save()

    def _load(self, reader, position: str) -> DataFrame:
        return from_kafka_records(
            self._connect(reader)
            .options(subscribe=self.name, startingOffsets=position)
            .load()
        )

    def _connect(self, reader_or_writer):
        return reader_or_writer.format("kafka").options(
            **{"kafka.bootstrap.servers": self.servers, **self.options}
        )


Topic = FileTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. The id packs offset and partition, so it increases per partition."""
    return records.select(
        (F.shiftleft("offset", _SHARD_BITS) + F.col("partition")).alias("message_id"),
        F.col("partition").alias("topic_shard"),
        F.col("offset").alias("shard_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )
