"""Replay a captured topic in chunks to test restarts, late data and live serving against real traffic."""

from collections import deque
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.sources.files import EARLIEST
from tillflow.sources.filesystem import Folder
from tillflow.sources.topic import FileTopic
from tillflow.sources.workspace import new_scratch_path
from tillflow.streaming.job import NO_DELAY_TRIGGER, StreamJob, running


class Replay:
    """Stage messages to be replayed unchanged into an initially empty `topic`.

    Messages are partitioned into deliveries by `broker_time`, with a new delivery starting at each boundary.
    """

    def __init__(
        self,
        messages: DataFrame,
        boundaries: Sequence[datetime],
        skip_empty: bool = False,
    ):
        spark = messages.sparkSession
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._folder.make_folder("topic")
        self.topic = FileTopic(spark, f"{self._folder.path}/topic")

        delivery_index = sum(
            ((F.col("broker_time") >= boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        messages.withColumn("delivery", delivery_index).write.partitionBy(
            "delivery"
        ).parquet(f"{self._folder.path}/waiting")
        self._waiting = deque()
        for partition_dir in (
            f"delivery={index}" for index in range(len(boundaries) + 1)
        ):
            if self._folder.exists(f"waiting/{partition_dir}"):
                self._waiting.append(partition_dir)
            elif not skip_empty:
                # A file with no rows still triggers a micro-batch, which keeps batch IDs aligned with deliveries.
                messages.limit(0).write.parquet(
                    f"{self._folder.path}/waiting/{partition_dir}"
                )
                self._waiting.append(partition_dir)

    def deliver_next(self) -> None:
        """Move the next pending delivery, if any, into the topic."""
        if self._waiting:
            partition_dir = self._waiting.popleft()
            self._folder.move(f"waiting/{partition_dir}", f"topic/{partition_dir}")

    def feed(self, job: StreamJob) -> None:
        """Process all remaining deliveries in a single run of `job`, one micro-batch per delivery.

        Deliveries are moved into the topic between micro-batches, so the job never reads a partial delivery, even on
        storage where directory moves are not atomic.
        """
        self.deliver_next()
        with running(
            [job.start(NO_DELAY_TRIGGER, EARLIEST, after_batch=self.deliver_next)]
        ) as (query,):
            query.processAllAvailable()
