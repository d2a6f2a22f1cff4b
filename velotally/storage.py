"""Scratch space in the cluster's shared directory, and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_scratch_roots: WeakKeyDictionary = WeakKeyDictionary()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under paths matching a Hadoop glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def write_json_if_absent(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON file atomically, unless it already exists."""
    if exists(spark, path):
        return
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, value)
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.startswith("local"):
        return "file://" + tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    roots = _scratch_roots.setdefault(spark.sparkContext, {})
    shared_dir = get_shared_dir(spark)
    if shared_dir not in roots:
        root = qualify_path(spark, f"{shared_dir}/velotally-{uuid.uuid4().hex}")
        fs, hadoop_path = _get_filesystem_and_path(spark, root)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        roots[shared_dir] = root
    return f"{roots[shared_dir]}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory for a job's intermediate tables and delete it on exit."""
    path = new_scratch_path(spark, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread materialized inside the block."""
    with scratch_folder(spark, "scope") as scope_dir:
        token = _scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed once and survives executor loss.

    If ``path`` is omitted, the files are deleted when the enclosing ``scratch_scope`` exits, or on
    application exit if there is no scope.
    """
    spark = df.sparkSession
    scope_dir = _scratch_scope.get()
    path = path or (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "table")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
