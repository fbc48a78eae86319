"""Compacts the small files produced by frequent appends into larger files."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.sources.tables import AppendOnlyTableError, DeltaTable, Table
from tillflow.sources.versioned import VersionedTable, file_id
from tillflow.sources.workspace import cached

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small files and merge appended changes without affecting query results.

    The result is committed atomically as one new version, so an interrupted run leaves the table unchanged, and
    streams can append concurrently. Delta tables use `OPTIMIZE`, which takes its target size from Delta's own settings.
    """
    if isinstance(table, VersionedTable):
        with cached(
            table.files().withColumn(
                "folder", F.regexp_replace("file", "^(.*)/[^/]*$", "write=$1")
            )
        ) as files:
            (_compact_changes if table.layout.fold else _compact_small_files)(
                table, files, target_bytes
            )
    elif isinstance(table, DeltaTable):
        table.spark.sql(f"OPTIMIZE delta.`{table.path.replace('`', '``')}`")
    else:
        raise AppendOnlyTableError(table.path)


def count_files_by_partition(
    table: VersionedTable, version: int | None = None
) -> DataFrame:
    """Return the number of data `files` in each `partition`."""
    return table.files(version).groupBy("partition").agg(F.count("*").alias("files"))


def _compact_small_files(
    table: VersionedTable, files: DataFrame, target_bytes: int
) -> None:
    """Group each partition's small files in write order into bins of about `target_bytes`, with one task per bin.

    This preserves data locality and parallelizes large partitions across many tasks.
    """
    is_small = F.avg("bytes").over(Window.partitionBy("folder")) < target_bytes / 2
    write_order = Window.partitionBy("partition").orderBy("modified_at", "file")
    bin_id = F.floor((F.sum("bytes").over(write_order) - F.col("bytes")) / target_bytes)
    label = F.coalesce(F.col("partition").cast("string"), F.lit(""))
    files = (
        files.withColumn("is_small", is_small)
        .where("is_small")
        .withColumns({"group": bin_id, "label": label})
    )
    file_counts = files.groupBy("label").agg(
        (F.max("group") + 1).alias("after"),
        F.count("*").alias("before"),
        F.collect_set("folder").alias("folders"),
    )
    fragmented = file_counts.where(F.col("after") < F.col("before")).collect()
    if not fragmented:
        return
    *task_offsets, task_count = accumulate((row.after for row in fragmented), initial=0)
    task_offset = F.map_from_arrays(
        F.lit([row.label for row in fragmented]), F.lit(task_offsets)
    )[F.col("label")]
    file_tasks = files.select(
        "file", (task_offset + F.col("group")).cast("int").alias("task")
    )

    def repartition_by_task(existing: DataFrame) -> DataFrame:
        assigned = existing.withColumn("file", file_id("_metadata.file_path")).join(
            file_tasks, "file", "left"
        )
        return assigned.repartitionById(task_count, F.coalesce("task", F.lit(0)))

    table.repack(
        {folder for row in fragmented for folder in row.folders}, repartition_by_task
    )


def _compact_changes(
    table: VersionedTable, files: DataFrame, target_bytes: int
) -> None:
    """Merge each partition's writes into one, skipping any large write that exceeds all smaller writes combined.

    This limits write amplification: a large table is rewritten only after a similar volume has been appended.
    """
    folder_sizes = files.groupBy("partition", "folder").agg(
        F.sum("bytes").alias("bytes")
    )
    smaller_bytes = F.sum("bytes").over(
        Window.partitionBy("partition").orderBy("bytes", "folder")
    ) - F.col("bytes")
    eligible = folder_sizes.withColumn(
        "limit", F.greatest(smaller_bytes, F.lit(target_bytes / 2))
    ).where("bytes <= limit")
    groups = (
        eligible.groupBy("partition")
        .agg(F.collect_list("folder").alias("folders"))
        .where("size(folders) > 1")
    )
    if folders_to_compact := {
        folder for row in groups.collect() for folder in row.folders
    }:
        table.repack(
            folders_to_compact,
            lambda existing: table.clustered(table.layout.fold(existing)),
        )
