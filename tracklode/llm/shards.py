"""Read and write binary shards on shared storage from Spark tasks.

Spark has no writer for raw bytes, so tasks use PyArrow filesystems: a shared mount, HDFS, S3, GCS or
Azure. Each shard is written to a hidden temporary file, then renamed to a deterministic, partition-based
name. Retried tasks therefore overwrite their own output, and readers never see a partial file.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tracklode.sources.files import Folder, Location

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: Folder) -> str:
    """Create the output folder and return its URI. Raises FileExistsError if the folder is not empty."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()
    return location.uri()


def shard_name(shard_index: int, suffix: str) -> str:
    """Return the file name for a shard of the current task. Names sort by partition id, then by shard index."""
    return f"part-{TaskContext.get().partitionId():07d}-{shard_index:05d}{suffix}"


@contextmanager
def create_shard(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to `name` if the block succeeds."""
    filesystem, folder = _resolve_uri(folder_uri)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to a PyArrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:([\w+.-]+):(//[^/]*)?)?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{authority}{quote(path)}"
    )
