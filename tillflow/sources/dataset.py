"""The input dataset: captured topic messages, the event history and the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import (
    CATALOG_COLUMNS,
    PRODUCT_VIEW,
    SALE,
    STOCK_UPDATE,
    history_columns,
)
from tillflow.sources.files import FileSource
from tillflow.sources.topic import FileTopic


class Dataset:
    """Input tables for batch or streaming reads, each a file or directory at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.topic = FileTopic(spark, f"{folder}/topic_messages.parquet")
        self.sales = FileSource(
            spark, f"{folder}/sale_events.parquet", history_columns(SALE)
        )
        self.stock = FileSource(
            spark, f"{folder}/stock_events.parquet", history_columns(STOCK_UPDATE)
        )
        self.views = FileSource(
            spark, f"{folder}/view_events.parquet", history_columns(PRODUCT_VIEW)
        )
        self.catalog = FileSource(
            spark, f"{folder}/product_catalog.parquet", CATALOG_COLUMNS
        )

    def history(self) -> dict[str, DataFrame]:
        """Return the three history tables, keyed by event type."""
        return {
            SALE: self.sales.read(),
            STOCK_UPDATE: self.stock.read(),
            PRODUCT_VIEW: self.views.read(),
        }
