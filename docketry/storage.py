"""Utilities for small files and scratch tables on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_NAME = f"docketry-{uuid4().hex}"
_scratch_roots: set[str] = set()
_rename_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden and marker files, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a path with a single rename. Raises ``FileExistsError`` instead of overwriting the target."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    with _rename_lock:
        if not fs.exists(target_path) and fs.rename(source_path, target_path):
            return
    if fs.exists(target_path):
        raise FileExistsError(target)
    raise OSError(f"could not rename {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_SCRATCH_NAME}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory under ``spark.checkpoint.dir``."""
    root = _scratch_root(spark)
    _scratch_roots.add(root)
    return f"{root}/{label}-{uuid4().hex}"


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. DataFrames that still read from them become invalid."""
    while _scratch_roots:
        _delete_scratch_path(spark, _scratch_roots.pop())


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table and reading it back.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it is columnar and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Repeat ``step`` until the ``until`` predicate holds, materializing each result and then deleting the previous one."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows = _write_and_read(rows, path)
    while not until(rows):
        previous_path = path
        path = scratch_path(spark, "rows")
        rows = _write_and_read(step(rows), path)
        _delete_scratch_path(spark, previous_path)
    return rows


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table on exit. Intended for long-running jobs."""
    path = scratch_path(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, path)
    finally:
        _delete_scratch_path(rows.sparkSession, path)
