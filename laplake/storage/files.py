"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can write."""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    # Fetch the listing as a single string: one Py4J call per path is slow for thousands of paths.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_glob(uri: str) -> str:
    """Convert a ``_metadata.file_path`` URI to a glob pattern that matches only that file."""
    return escape_glob(unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether the path is an existing folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    paths = (
        _extract_paths(spark, filesystem.listStatus(hadoop_path))
        if filesystem.exists(hadoop_path)
        else []
    )
    return sorted(path.rpartition("/")[2] for path in paths)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path)
    return _extract_paths(spark, matches) if matches else []


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    (filesystem, src), (_, dst) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    filesystem.mkdirs(dst.getParent())
    if filesystem.exists(dst) or not filesystem.rename(src, dst):
        raise OSError(f"cannot rename {path} to {new_path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    return read_tail(spark, path, math.inf).decode()


def read_tail(spark: SparkSession, path: str, size: float) -> bytes:
    """Read up to ``size`` bytes from the end of a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        stream.seek(max(0, filesystem.getFileStatus(hadoop_path).getLen() - size))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write bytes to a small file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def get_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and a path within it.

    Intended for executor tasks, which cannot access the Hadoop API.
    """
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def tasks_reach(folder: str) -> bool:
    """Check whether a qualified folder is accessible through :func:`get_arrow_filesystem`."""
    try:
        filesystem, path = get_arrow_filesystem(folder)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False
