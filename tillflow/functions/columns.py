"""Small helpers for building columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap a `withColumn` expression to block predicate pushdown, so downstream filters reuse its result.

    Spark pushes a filter down by inlining the expressions it references, so an expensive expression would be
    re-evaluated for every reference. Filters on a generator's output cannot be pushed below it.
    """
    return F.explode(F.array(expr))
