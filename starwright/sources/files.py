"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        path = self._new_path(self.uri)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def existing(self, *names: str) -> list[str]:
        """Return the URIs of the ``names`` that exist in the folder."""
        return [
            f"{self.uri}/{name}" for name in names if self._fs.exists(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename ``temp_name`` to ``name``. Raises ``FileExistsError`` if the target exists."""
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"{self.uri}/{name}")
