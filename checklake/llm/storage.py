"""Executor-side file I/O for formats that Spark has no writer for.

Each task attempt writes to a unique file name and records it in rows committed by Spark's own
writer. Readers only open files listed in those rows, so output from failed attempts is never read.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from checklake.sources import files

WRITE_BUFFER_BYTES = 1 << 20


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path. Raise if it exists and is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.ensure_folders_exist(spark, folder)
    return files.qualify_path(spark, folder)


def make_part_file_name(suffix: str) -> str:
    return f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex[:12]}{suffix}"


def create(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    )


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it based on its extension."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path)


def open_seekable(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(files.to_arrow_uri(uri))
