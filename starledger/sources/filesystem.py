"""Hadoop file system operations that the DataFrame API does not provide."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# By default, a file stream silently skips files over a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """The Hadoop file system for `location`, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Check whether a file or folder exists at `path`."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(content))

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a small file and its parent folder, unless another writer already has.

        The file is written to a hidden staging folder, which is then renamed. A rename never
        replaces a non-empty folder, so exactly one of several concurrent writers gets True.
        """
        folder, name = posixpath.split(path)
        staging_dir = posixpath.join(posixpath.dirname(folder), f".{uuid.uuid4().hex}")
        self.write_bytes(posixpath.join(staging_dir, name), text.encode())
        self._fs.rename(self._path(staging_dir), self._path(folder))
        return self.read_text(path) == text

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named folder under `parent` and delete it on exit."""
        folder = f"{parent}/scope-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
