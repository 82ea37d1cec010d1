"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from bisect import bisect
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._child(name))

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def highest_number(self) -> int:
        """Return the highest of the consecutively numbered entries (1, 2, ...), or 0 if none exist.

        Uses exponential search to avoid listing the directory.
        """
        upper_bound = 1
        while self.has(str(upper_bound)):
            upper_bound *= 2
        return (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda n: not self.has(str(n)),
            )
            - 1
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self._child(f"_{uuid.uuid4().hex}")
        with closing(self._files.create(staging_path, False)) as stream:
            stream.write(text.encode())
        self.move_in(staging_path.toString(), name)

    def move_in(self, staging_path: str, name: str) -> None:
        """Move the caller's staged output into this directory with a single rename."""
        if self.has(name) or not self._files.rename(
            self._path_type(staging_path), self._child(name)
        ):
            raise OSError(f"could not publish {name} in {self.address()}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry created by the caller."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_type(self._path, name)
