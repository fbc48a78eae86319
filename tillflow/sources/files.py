"""File sources with an explicit schema, for batch or streaming reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import Columns, to_ddl
from tillflow.sources.filesystem import Folder

# Starting positions for a job without a checkpoint: read from the oldest data, or read only new data.
EARLIEST = "earliest"
LATEST = "latest"


class Source(Protocol):
    """An input source for a streaming job."""

    can_seek: bool
    """Whether `stream` honours `position`. If not, it starts at the oldest data and the job skips ahead."""

    def stream(self, position: str = EARLIEST) -> DataFrame: ...


@dataclass(frozen=True)
class FileSource:
    """A source backed by a single file or a directory of files."""

    spark: SparkSession
    path: str
    columns: Columns
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    can_seek: ClassVar[bool] = False

    def read(self) -> DataFrame:
        return self._load(self.spark.read, self.path)

    def stream(self, position: str = EARLIEST) -> DataFrame:
        path = self.path
        if Folder(self.spark, path).is_file():
            # Streaming reads require a directory or glob, so use a glob that matches only this file.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        return self._load(self.spark.readStream, path)

    def _load(self, reader, path: str) -> DataFrame:
        return (
            reader.format(self.format)
            .schema(to_ddl(self.columns))
            .options(**self.options)
            .load(path)
        )
