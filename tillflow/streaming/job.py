"""Streaming job definition and query lifecycle helpers."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.maintenance.compaction import compact
from tillflow.session import temporary_settings
from tillflow.sources.files import EARLIEST, LATEST, Source
from tillflow.sources.filesystem import Folder
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table, WriteId
from tillflow.sources.workspace import cached

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and stop.
DEFAULT_TRIGGER = "10 seconds"
NO_DELAY_TRIGGER = "0 seconds"
AVAILABLE_NOW = "available-now"

_WRITER_FILE = "writer"
_POLL_SECONDS = 0.1

BatchHandler = Callable[[DataFrame, WriteId], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads `source`, applies `transform` and writes each micro-batch to `sink`.

    The sink is either a table to append to or a batch handler. A handler receives the cached batch and a `WriteId`
    to pass to its table writes, which makes retries idempotent. The checkpoint is stored in the lake under the
    job's name; `position` is ignored once a checkpoint exists.
    """

    name: str
    source: Source
    lake: Lake
    transform: Callable[[DataFrame], DataFrame]
    sink: Table | BatchHandler
    output_mode: str = "append"
    trigger: str = DEFAULT_TRIGGER
    position: str = EARLIEST
    settings: Mapping[str, str] = field(default_factory=dict)
    """Spark config overrides for this job only."""
    appends_to: Sequence[Table] = ()
    """The tables that the batch handler appends to."""
    compact_every: int = 360
    """Number of batches between compactions of the tables the job appends to. Hourly with the default trigger."""

    def start(
        self,
        trigger: str | None = None,
        position: str | None = None,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. `after_batch` runs after each batch is written, before the next one is planned."""
        position = position or self.position
        if position not in (EARLIEST, LATEST):
            raise ValueError(
                f"position must be {EARLIEST!r} or {LATEST!r}, got {position!r}"
            )
        df = self.source.stream(position)
        checkpoint = Folder(self.lake.spark, self.lake.checkpoint(self.name))
        if not checkpoint.exists(_WRITER_FILE):
            writer_id = f"{self.name}-{uuid.uuid4().hex}"
            if position == LATEST and not self.source.can_seek:
                # Run an empty query to checkpoint the existing files as processed. limit(0) avoids opening them,
                # but limits are not supported in update mode.
                empty_df = (
                    df.where(F.lit(False))
                    if self.output_mode == "update"
                    else df.limit(0)
                )
                self._launch(empty_df, writer_id, AVAILABLE_NOW).awaitTermination()
            checkpoint.create_text(_WRITER_FILE, writer_id)
        return self._launch(
            df, checkpoint.read_text(_WRITER_FILE), trigger or self.trigger, after_batch
        )

    def catch_up(self, position: str | None = None) -> None:
        """Process all available data, then stop."""
        self.start(AVAILABLE_NOW, position).awaitTermination()

    def _launch(
        self,
        df: DataFrame,
        writer_id: str,
        trigger: str,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        trigger_options = (
            {"availableNow": True}
            if trigger == AVAILABLE_NOW
            else {"processingTime": trigger}
        )
        writer = (
            self._stream_writer(self.transform(df), writer_id, after_batch)
            .queryName(writer_id)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.lake.checkpoint(self.name))
            .trigger(**trigger_options)
        )
        with temporary_settings(df.sparkSession, self.settings):
            return writer.start()

    def _stream_writer(
        self, df: DataFrame, writer_id: str, after_batch: Callable[[], None] | None
    ) -> DataStreamWriter:
        if isinstance(self.sink, Table) and self.sink.has_stream_sink:
            if after_batch:
                raise ValueError(
                    f"{self.name} needs a versioned lake to run something after each batch"
                )
            return self.sink.stream_writer(df)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark only commits state when a batch is consumed, so evaluate it even if it was already written.
            write_id = WriteId(writer_id, batch_id)
            if not isinstance(self.sink, Table):
                with cached(_clear_sort_order(batch_df)) as cached_df:
                    cached_df.count()
                    self.sink(cached_df, write_id)
            elif self.sink.has_stored(write_id):
                batch_df.count()
            else:
                self.sink.append(batch_df, write_id)
            if (batch_id + 1) % self.compact_every == 0:
                for table in (
                    [self.sink] if isinstance(self.sink, Table) else self.appends_to
                ):
                    compact(table)
            if after_batch:
                after_batch()

        return df.writeStream.foreachBatch(write_batch)


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop the queries on context exit. If they are started lazily, a failed start stops those already running."""
    started = []
    try:
        started.extend(queries)
        yield started
    finally:
        for query in started:
            query.stop()


def run_concurrently(
    jobs: Iterable[StreamJob], trigger: str | None = None, position: str | None = None
) -> None:
    """Run jobs concurrently until all terminate. The first failure stops the other jobs and is re-raised."""
    with running(job.start(trigger, position) for job in jobs) as active:
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]


def _clear_sort_order(batch_df: DataFrame) -> DataFrame:
    """Clear sort order metadata. An aggregated batch can report an ordering on dropped columns, breaking caching."""
    return batch_df.select(F.inline(F.array(F.struct("*"))))
