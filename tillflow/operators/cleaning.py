"""Deduplication and name standardization for sales data."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.rows import (
    drop_missing,
    deduplicate_events,
    union_by_name,
    nullify_non_finite,
)
from tillflow.sources.workspace import materialize

_NAME_COLUMNS = ("platform", "product_name", "region")


def clean_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the last received record per sale, standardize names, and add the catalog `category` and a `respelled` flag.

    Spellings are equivalent if they differ only in surrounding spaces, case or Unicode composition. The canonical one
    is the catalog's, or else the most frequent in sales, with ties broken in ascending order. Blank names become null.
    """
    priority_cols = ["received_at", "total"]
    order_cols = [
        *priority_cols,
        *(name for name in sales.columns if name not in ("event_id", *priority_cols)),
    ]
    cleaned = materialize(
        deduplicate_events(nullify_non_finite(sales), F.max, order_cols)
    )
    spellings = _build_canonical_spellings(cleaned, catalog)
    cleaned = cleaned.withColumn("as_sent", F.struct(*_NAME_COLUMNS))
    for name in _NAME_COLUMNS:
        extra_cols = ["category"] if name == "product_name" else []
        lookup = spellings.where(F.col("field") == name).select(
            F.col("spelling").alias(name), "standard", *extra_cols
        )
        cleaned = (
            cleaned.join(materialize(lookup), name, "left")
            .drop(name)
            .withColumnRenamed("standard", name)
        )
    return cleaned.withColumn(
        "respelled", F.struct(*_NAME_COLUMNS) != F.col("as_sent")
    ).drop("as_sent")


def _build_canonical_spellings(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a lookup from each `field` and non-blank `spelling` to its canonical form (`standard`) and `category`."""
    spelling_counts = (
        drop_missing(
            sales.unpivot([], list(_NAME_COLUMNS), "field", "spelling"), "spelling"
        )
        .groupBy("field", "spelling")
        .count()
    )
    catalog_spellings = catalog.selectExpr(
        "'product_name' AS field", "product_name AS spelling", "category"
    )
    variants = materialize(
        union_by_name(spelling_counts, catalog_spellings)
        .where(F.trim("spelling") != "")
        .withColumn("name", _normalize_spelling("spelling"))
    )
    # Catalog spellings take precedence because their count is null, which sorts first.
    preferred = F.min(
        F.struct(-F.col("count"), F.col("spelling").alias("standard"), "category")
    ).alias("best")
    canonical = variants.groupBy("field", "name").agg(preferred)
    lookup = drop_missing(variants, "count").join(canonical, ["field", "name"])
    return materialize(
        lookup.select("field", "spelling", "best.standard", "best.category")
    )


def _normalize_spelling(col_name: str) -> Column:
    """Trim, uppercase and NFC-normalize a column. Spark has no NFC built-in, so a UDF runs on distinct spellings only."""

    @F.arrow_udf("string")
    def to_uppercase_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text.upper()) for text in texts.to_pylist()],
            pa.utf8(),
        )

    return to_uppercase_nfc(F.trim(col_name))
