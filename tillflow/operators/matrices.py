"""Square block matrices stored as dense tiles, so each task holds only a few tiles regardless of matrix size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.rows import union_by_name
from tillflow.sources.workspace import materialize

TILE_SIZE = 256

_TILE_SCHEMA = "i bigint, j bigint, power binary, total binary, mass double"


def sum_of_powers(
    entries: DataFrame,
    matrix_size: int,
    tolerance: float = 1e-13,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute M + M^2 + M^3 + ... in coordinate format (`row`, `column`, `value`), with indices below `matrix_size`.

    M must be non-negative and its powers must converge to zero, as for the transient part of an absorbing Markov chain.
    Each iteration squares the highest power, doubling the term count, until that power sums to at most `tolerance`.
    """
    tile_dim = math.ceil(matrix_size / math.ceil(matrix_size / tile_size))

    def serialize_tile(
        key: tuple, power: np.ndarray, total: np.ndarray
    ) -> pa.RecordBatch:
        values = (
            key[0].as_py(),
            key[1].as_py(),
            power.tobytes(),
            total.tobytes(),
            power.sum(),
        )
        return pa.record_batch(
            [[value] for value in values], ["i", "j", "power", "total", "mass"]
        )

    def to_ndarray(tile_bytes: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(tile_bytes.as_py()).reshape(tile_dim, tile_dim)

    def entries_to_tile(key: tuple, group: pa.Table) -> pa.Table:
        values = np.zeros((tile_dim, tile_dim))
        rows, columns = (
            group[name].to_numpy() % tile_dim for name in ("row", "column")
        )
        np.add.at(values, (rows, columns), group["value"].to_numpy())
        return pa.table(serialize_tile(key, values, values))

    def multiply_tiles(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        power, total = np.zeros((2, tile_dim, tile_dim))
        for batch in batches:
            for left_power, left_total, right in zip(
                batch["power"], batch["total"], batch["right"]
            ):
                if right.is_valid:
                    power += to_ndarray(left_power) @ to_ndarray(right)
                total += (
                    to_ndarray(left_total) @ to_ndarray(right)
                    if right.is_valid
                    else to_ndarray(left_total)
                )
        yield serialize_tile(key, power, total)

    def tiles_to_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, total in zip(
                batch["i"].to_pylist(),
                batch["j"].to_pylist(),
                map(to_ndarray, batch["total"]),
            ):
                rows, columns = np.nonzero(total)
                values = total[rows, columns]
                yield pa.record_batch(
                    {
                        "row": i * tile_dim + rows,
                        "column": j * tile_dim + columns,
                        "value": values,
                    }
                )

    indexed_entries = entries.selectExpr(
        f"row div {tile_dim} AS i",
        f"column div {tile_dim} AS j",
        "row",
        "column",
        "value",
    )
    tiles = materialize(
        indexed_entries.groupBy("i", "j").applyInArrow(entries_to_tile, _TILE_SCHEMA)
    )
    while (tiles.agg(F.sum("mass")).first()[0] or 0) > tolerance:
        tile_pairs = tiles.withColumnRenamed("j", "k").join(
            tiles.selectExpr("i AS k", "j", "power AS right"), "k"
        )
        tiles = materialize(
            union_by_name(tile_pairs, tiles)
            .groupBy("i", "j")
            .applyInArrow(multiply_tiles, _TILE_SCHEMA)
        )
    return tiles.select("i", "j", "total").mapInArrow(
        tiles_to_entries, "row bigint, column bigint, value double"
    )
