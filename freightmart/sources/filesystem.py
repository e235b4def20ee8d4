"""Lightweight metadata operations on any file system that Spark is configured to access."""

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Superseded files from earlier runs are archived here, next to their replacements. The library never deletes them.
RETIRED_FOLDER = "_retired"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def arrow_location(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path. PyArrow lists a directory in one call and works inside tasks."""
    if qualified_path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub(r"^s3a:", "s3:", qualified_path), safe=":/@")
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str) -> JavaObject:
        return self._path_class(str(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def measure(self, directory: str) -> tuple[int, int]:
        """Return the file count and total bytes under a directory, or ``(0, 0)`` if it does not exist."""
        if not self.exists(directory):
            return 0, 0
        summary = self._fs.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def subfolders(self, directory: str) -> list[str]:
        statuses = self._fs.listStatus(self._path(directory))
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove_folder(self, directory: str) -> None:
        self._fs.delete(self._path(directory), True)

    def remove_on_exit(self, directory: str) -> None:
        self._fs.deleteOnExit(self._path(directory))
