"""Hadoop FileSystem helpers for listing folders and reading and writing small metadata files."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in a folder, skipping those Spark treats as hidden. A missing folder counts as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exceeds_split_size(spark: SparkSession, path: str) -> bool:
    """Return whether a file, or any file in a folder, is larger than ``spark.sql.files.maxPartitionBytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return any(
        status.getLen() > max_partition_bytes for status in fs.listStatus(hadoop_path)
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the partition values of a folder's ``column=value`` subfolders."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def list_int_partition_values(
    spark: SparkSession, folder: str, column: str
) -> list[int]:
    """List the integer partition values of a folder's ``column=value`` subfolders in ascending order."""
    return sorted(map(int, list_partition_values(spark, folder, column)))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an uncompressed UTF-8 file, or return ``''`` if the file is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return reader.readLine() or ""


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so that it can serve as a commit marker."""
    folder, name = path.rsplit("/", 1)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(content))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())
