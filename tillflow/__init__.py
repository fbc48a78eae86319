"""Streaming and batch analytics on Spark for a seller's sale, stock and product-view events."""

from tillflow.session import build_session
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.sources.topic import FileTopic, KafkaTopic

__all__ = ["Dataset", "FileTopic", "KafkaTopic", "Lake", "build_session"]
