"""Helpers for folder listings and small control files on any file system Spark can access.

Nothing here overwrites data: control files are write-once, and moves fail if the target exists.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Spark's file listing ignores names that start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _status_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths of a `FileStatus` array, fetched in bulk to avoid a JVM call per path."""
    if not statuses:
        return []
    paths = _hadoop_fs_class(spark, "FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a qualified path to a URI for Arrow file systems, which executors can use."""
    scheme, _, rest = qualified_path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"


def arrow_location(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a path, and the path within that file system."""
    return fs.FileSystem.from_uri(to_arrow_uri(qualified_path))


def arrow_reaches(qualified_path: str) -> bool:
    """Return whether Arrow can find the path. Some stores are accessible only through Spark."""
    try:
        file_system, arrow_path = arrow_location(qualified_path)
        return file_system.get_file_info(arrow_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def size_and_time(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time in epoch milliseconds."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return _status_paths(spark, file_system.globStatus(hadoop_path))


def escaped(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def ensure_folders_exist(spark: SparkSession, first: str, *others: str) -> None:
    """Create folders on a single file system, skipping paths that already exist."""
    file_system, _ = _get_fs_and_path(spark, first)
    for hadoop_path in map(_hadoop_fs_class(spark, "Path"), (first, *others)):
        if not file_system.exists(hadoop_path):
            file_system.mkdirs(hadoop_path)


def move_paths(spark: SparkSession, moves: Mapping[str, str]) -> None:
    """Move files or folders within one file system, in order. Raise at the first existing target."""
    if not moves:
        return
    (file_system, _), path_class = _get_fs_and_path(
        spark, next(iter(moves))
    ), _hadoop_fs_class(spark, "Path")
    ensure_folders_exist(
        spark, *{target.rpartition("/")[0] for target in moves.values()}
    )
    for source, target in moves.items():
        target_path = path_class(target)
        if file_system.exists(target_path) or not file_system.rename(
            path_class(source), target_path
        ):
            raise OSError(f"{source} could not be moved to {target}")


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working folder. Use only on folders the current run named and created."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        path.rpartition("/")[2]
        for path in _status_paths(spark, file_system.listStatus(hadoop_path))
    )
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values of the `column=value` subfolders of `folder`."""
    prefix = f"{column}="
    return [
        n.removeprefix(prefix)
        for n in list_names(spark, folder)
        if n.startswith(prefix)
    ]


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_binary_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a binary file. Raise if the path already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a text file atomically by renaming a temporary file. Raise if the path exists.

    This is not a lock: two concurrent writers may both succeed.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f"_draft-{uuid4().hex}"
    )
    create_binary_file(spark, temp_path.toString(), text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")
