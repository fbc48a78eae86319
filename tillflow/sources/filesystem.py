"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._filesystem = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._filesystem.exists(self._entry(name))

    def is_file(self, name: str = "") -> bool:
        return self._filesystem.isFile(self._entry(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as `a=*/b=*`."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._filesystem.globStatus(self._entry(pattern)) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, name: str = "") -> None:
        self._filesystem.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._filesystem.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. Use only for directories this application owns."""
        self._filesystem.deleteOnExit(self._entry())

    def read_text(self, name: str) -> str:
        stream = self._filesystem.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file by writing and renaming a temporary file, so readers never see a partial write."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._filesystem.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def _entry(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")
