"""Utilities for creating and tuning a SparkSession and shipping this package to executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from velotally import storage

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_to: WeakSet = WeakSet()

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Readings compress to about three bytes per row in Parquet, so even small files are worth
    # splitting, and a default-sized split would hold roughly 40 million rows.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # Jobs repeat the same stages; caching their generated classes reuses the JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Readings and hourly rows expand to about 50x their on-disk size during an aggregation or sort.
_SPLIT_BYTES = 8 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for counter data. The tuning does not affect results."""
    builder = SparkSession.builder.appName("velotally").config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def size_tasks_for_readings(spark: SparkSession, input_bytes: int) -> None:
    """Cap partition sizes so that larger inputs produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes, and readings compress very well. These settings are only
    read at execution time, so they remain set for the session. Stricter settings are preserved.
    """
    if input_bytes <= _SPLIT_BYTES:
        return
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": _SPLIT_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * _SPLIT_BYTES,
        # A Parquet row group is read by a single task, regardless of the split size.
        "parquet.block.size": _SPLIT_BYTES,
    }
    for conf_key, max_bytes in limits.items():
        if (
            not (current := spark.conf.get(conf_key, None))
            or parse_bytes(current) > max_bytes
        ):
            spark.conf.set(conf_key, max_bytes)
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (required_partitions := 2 * input_bytes // _SPLIT_BYTES) > int(
        current_partitions
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


@contextmanager
def open_files(spark: SparkSession, max_open_files: int) -> Iterator[None]:
    """Temporarily let each task write up to ``max_open_files`` partitions without sorting."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max_open_files + 1)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def heap_mb_per_task(spark: SparkSession) -> int:
    """Return the executor heap per task in MB. If executor cores are unset, assume all cores."""
    sc = spark.sparkContext
    if sc._jsc.isLocal():
        return (
            spark._jvm.Runtime.getRuntime().maxMemory() >> 20
        ) // sc.defaultParallelism
    conf = sc._jsc.getConf()
    n_cores = conf.getInt("spark.executor.cores", sc.defaultParallelism)
    return conf.getSizeAsMb("spark.executor.memory", "1g") // n_cores


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source files to the executors, once per application."""
    sc = spark.sparkContext
    # A package imported from an archive was already distributed through --py-files.
    if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    zip_path = storage.new_scratch_path(spark, _PACKAGE_DIR.name) + ".zip"
    storage.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_to.add(sc)
