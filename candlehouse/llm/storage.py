"""Direct binary file I/O from Spark tasks, for formats that Spark has no writer for.

Tasks use PyArrow filesystems, so files can be stored on a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from candlehouse.sources.files import Folder

_SUCCESS_MARKER = "_SUCCESS"
_BUFFER_BYTES = 1 << 20


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the fully qualified URI of an empty output folder, and write a `_SUCCESS` marker if the block succeeds."""
    folder = Folder(spark, path)
    if folder.entries() or folder.exists(_SUCCESS_MARKER):
        raise FileExistsError(f"{path} already holds files.")
    folder.make("")
    yield folder.uri
    with new_file(folder.uri, _SUCCESS_MARKER):
        pass


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so that a retried task simply overwrites it."""
    filesystem, path = _locate(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> BinaryIO:
    """Open a file as a buffered input stream, decompressing it if its name ends in `.gz`."""
    filesystem, path = _locate(uri)
    return io.BufferedReader(filesystem.open_input_stream(path), _BUFFER_BYTES)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the `path` of each file in a folder that matches a glob pattern, with partitions balanced by file size."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker, meaning the job that wrote it completed."""
    return Folder(spark, folder).exists(_SUCCESS_MARKER)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
