"""File system utilities for any path that Spark can write to: HDFS, object stores or local disk."""

import uuid
from typing import Self

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``. Handles paths and small metadata files, not table data."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size of a file, or the recursive size of a directory, in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        if not len(paths):
            return []
        # Format the array as "{path,path}" in the JVM to avoid a Py4J call per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(
                f",{paths[0].getParent().toString().rstrip('/')}/"
            )[1:]
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not rename {source} to {destination}")


class TempDirectory:
    """A uniquely named temporary directory, deleted on context exit unless ``keep`` is called.

    ``HadoopFileSystem`` has no delete method, so paths from a caller or an earlier run cannot be removed.
    """

    def __init__(self, fs: HadoopFileSystem, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._files = fs
        self._kept = False

    def keep(self) -> None:
        self._kept = True

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        if not self._kept:
            self._files._system.delete(self._files._path(self.path), True)
