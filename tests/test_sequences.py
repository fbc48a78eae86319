"""Validate partitioned scans and exact quantiles against pure Python implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tillflow.operators.sequences import (
    Sequences,
    earlier_max,
    following,
    key_total,
    latest,
    previous,
    running_sum,
)

COLUMNS = {"key": "string", "time": "timestamp", "tag": "string", "value": "bigint"}
MEASURES = (running_sum, key_total, earlier_max, latest, previous, following)


def generate_random_rows(keys, non_null_fraction):
    rng = random.Random(5)
    timestamps = [at("00:00") + timedelta(microseconds=7 * step) for step in range(400)]
    return [
        (
            rng.choice(keys),
            time,
            tag,
            rng.randint(-9, 9) if rng.random() < non_null_fraction else None,
        )
        for time in [None, *timestamps]
        for tag in (None, "", 'é"\\')
    ]


def compute_expected_scan(rows, partition_by_key):
    partitions = defaultdict(list)
    for row in rows:
        partitions[row[0] if partition_by_key else None].append(row)
    for partition in partitions.values():
        for index, row in enumerate(partition):
            before, current, after = (
                [value for *_, value in frame if value is not None]
                for frame in (partition[:index], [row], partition[index + 1 :])
            )
            nearest_values = [
                values[0] if values else None
                for values in ((before + current)[::-1], before[::-1], after)
            ]
            yield *row, sum(before + current), sum(before + current + after), max(
                before, default=None
            ), *nearest_values


@pytest.mark.parametrize("filled", [0.8, 0.01], ids=["dense", "sparse"])
@pytest.mark.parametrize(
    ("keys", "key_values"),
    [
        (["key"], [str(i) for i in range(100)]),
        (["key"], ["hot"] * 40 + [None] * 30 + [str(i) for i in range(30)]),
        ([], ["a", "b"]),
    ],
    ids=["even keys", "hot keys", "no key"],
)
def test_scans_match_sequential_reference(spark, keys, key_values, filled):
    rows = generate_random_rows(key_values, filled)
    partitions = Sequences.of(create_df(spark, COLUMNS, rows), keys, ["time", "tag"])
    scanned = partitions.scan(
        **{measure.__name__: measure("value") for measure in MEASURES}
    )
    assert_same_rows(scanned.rows, list(compute_expected_scan(rows, bool(keys))))


def test_duplicates_are_merged_before_scan(spark):
    rows = [("a", at("10:00"), "", 1)] * 500
    rows += [("a", at("09:00"), "", 2), ("a", at("11:00"), "", 3), ("b", None, "", 4)]
    merged = Sequences.of(
        create_df(spark, COLUMNS, rows), ["key"], ["time"]
    ).merge_ties(value=F.sum("value"))
    assert collect_sorted_rows(
        merged.scan(value=running_sum("value")).rows, "value"
    ) == [(2,), (4,), (502,), (505,)]


def test_hot_key_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    scanned_df = (
        Sequences.of(skewed_df, ["key"], ["id"]).scan(place=running_sum(F.lit(1))).rows
    )
    by_task = (
        scanned_df.withColumn("task", F.spark_partition_id())
        .where("key = -1")
        .groupBy("task")
    )
    hot_key_counts, max_row_numbers = zip(
        *by_task.agg(F.count("*"), F.max("place")).drop("task").collect()
    )
    assert sum(hot_key_counts) == max(max_row_numbers) == 30_000
    assert max(hot_key_counts) < 90_000 / 8
