"""Utilities for shipping this package to executors and accessing shared storage from tasks."""

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from starledger.sources.filesystem import FileSystem
from starledger.sources.scratch import application_folder

_PACKAGE = Path(__file__).resolve().parent.parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    # If the package is not a directory, it was submitted as an archive and executors have it.
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    path = f"{application_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    sc.addPyFile(fs.qualified(path))
    _shipped_app_ids.add(sc.applicationId)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads, given a path from `FileSystem.qualified`."""
    fs, path = resolve_arrow_filesystem(location)
    return fs.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so a failed task publishes no partial file."""
    fs, path = resolve_arrow_filesystem(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as output:
        yield output
    fs.move(temp_path, path)


def resolve_arrow_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    return pyarrow.fs.FileSystem.from_uri(arrow_uri(location))


def arrow_uri(location: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow-compatible URI."""
    return re.sub(r"^s3a:", "s3:", quote(location, safe=":/@"))
