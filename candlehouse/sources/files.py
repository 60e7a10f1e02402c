"""Folder operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage. Names passed to its methods are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._locate("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether a file or subfolder exists. Defaults to this folder."""
        return self._files.exists(self._locate(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entry names in this folder or a subfolder; empty if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def make(self, name: str) -> None:
        """Create a subfolder."""
        self._files.mkdirs(self._locate(name))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.createNewFile(self._locate(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a subfolder to another path inside this folder."""
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
