"""Utilities for small metadata files stored alongside tables, using Spark's Hadoop FileSystem."""

import json
import re
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory in `parent`. Only that directory is deleted on application exit."""
    path = f"{parent}/flightlake-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make {path}")
    fs.deleteOnExit(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_new_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that must not already exist and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make {path}")
    return qualify_path(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint of the files at or under `paths`.

    It changes when any file is added, removed, renamed or rewritten.
    """
    existing_paths = [path for path in paths if exists(spark, path)]
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    digest_sql = "bit_xor(xxhash64(path, length, modificationTime))"
    return "{} files, digest {}".format(
        *files_df.selectExpr("count(*)", digest_sql).first()
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file's contents as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, or return None if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to `path`, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write JSON to `path`, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content).encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to `target`, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory names that match a glob pattern, in sorted order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]
