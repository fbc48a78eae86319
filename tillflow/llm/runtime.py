"""Spark helpers for the corpus operators: stage materialization, Python UDFs and global row numbering."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillflow
from tillflow.functions.columns import ColumnOrName, as_column
from tillflow.operators.rows import assign_consecutive_ids
from tillflow.session import temporary_settings
from tillflow.sources.filesystem import Folder
from tillflow.sources.workspace import materialize, new_scratch_path

SLICE_BYTES = 2 << 20

_PACKAGE_ARCHIVE = "tillflow-library.zip"
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch folder and let Spark clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _STAGE_SETTINGS):
        return materialize(rows)


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a composite key that sorts by `doc_id` and disambiguates null or duplicate ids with a text hash."""
    return F.struct("doc_id", F.xxhash64(to_utf8_bytes("text")).alias("variant"))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_text_udf(
    spark: SparkSession, batch_func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF that calls `batch_func` on a few megabytes of text at a time, returning one value per row."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                yield batch_func(texts[batch_slice].to_pylist())

    return lambda text: process_batches(to_utf8_bytes(text))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `SLICE_BYTES`, so memory use scales with the longest text, not the batch."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(tillflow.__file__).parent
    # If the library was imported from an archive, `--py-files` has already distributed it.
    if not package_dir.is_dir() or any(
        path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.create(_PACKAGE_ARCHIVE, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_PACKAGE_ARCHIVE}")


def with_global_rank(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based `rank` column sorted by `order`, and return the DataFrame and its row count.

    Each task numbers its own range partition, and only the partition sizes are collected. Tied rows get consecutive
    ranks. Spark scans `rows` twice because it samples the range boundaries, so `store` expensive inputs first.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = store(sorted_df.withColumn("rank", F.monotonically_increasing_id()))
    rank, row_count = assign_consecutive_ids(numbered_df, "rank")
    return numbered_df.withColumn("rank", rank), row_count
