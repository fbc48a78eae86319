"""Data quality queries for the topic and the sales history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.maintenance.history import rebuild_clean_sales
from tillflow.maintenance.quarantine import reprocess_quarantined_messages
from tillflow.operators import pricing
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.streaming.ingest import validation_job


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the topic as a stream and return the quarantined messages with their rejection reasons."""
    lake = Lake.scratch(spark)
    validation_job(Dataset(spark, folder).topic, lake).catch_up()
    return lake.read("quarantine").drop("payload", "broker_time")


def recover_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined messages with known producer errors and add them to the accepted events."""
    lake = Lake.scratch(spark)
    validation_job(Dataset(spark, folder).topic, lake).catch_up()
    field_names = (
        "event_id",
        "event_type",
        "event_time",
        "platform",
        "product_name",
        "total",
        "stock_quantity",
    )
    recovered_columns = (
        F.when(F.col("recovered"), F.col(name)).alias(name) for name in field_names
    )
    return reprocess_quarantined_messages(lake).select(
        "message_id", "recovered", *recovered_columns
    )


def clean_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build `clean_sales` for analysts: deduplicate resent sales, normalize spellings and add the category."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    rebuild_clean_sales(lake, dataset.sales.read(), dataset.catalog.read())
    return lake.read("clean_sales")


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sale's line total as unit price times quantity, rounded to cents."""
    sales = Dataset(spark, folder).sales.read()
    return pricing.with_line_total(sales.select("event_id", "quantity", "unit_price"))


def line_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales whose total does not match unit price times quantity, or cannot be validated."""
    return pricing.audit_totals(Dataset(spark, folder).sales.read())


def price_outlier_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales priced outside the product's allowed range."""
    dataset = Dataset(spark, folder)
    return pricing.find_price_outliers(dataset.sales.read(), dataset.catalog.read())
