"""Queries that run the streaming revenue jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import HOUR
from tillflow.plans.periods import FEED_START
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.streaming.job import AVAILABLE_NOW, run_concurrently
from tillflow.streaming.replay import Replay

# Halfway through the feed, offset from the minute boundary so a window is still open when the job stops.
_FEED_MIDPOINT = FEED_START + timedelta(hours=36, seconds=30)
_HALF_DAY_STARTS = tuple(
    FEED_START + half_days * 12 * HOUR for half_days in range(1, 6)
)
