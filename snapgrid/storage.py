"""Checkpointing, caching and file utilities for Hadoop-compatible filesystems."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COPY_BUFFER_BYTES = 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory or, in local mode only, a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="snapgrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, computing the named aggregates over all rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return checkpointed_df, observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, counting the rows that match a SQL condition in the same pass."""
    checkpointed_df, metrics = materialize_with_metrics(
        rows, count=F.count_if(F.expr(condition))
    )
    return checkpointed_df, metrics["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the default filesystem if no scheme is given."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Every JVM call and every segment of a dotted name costs a Py4J round trip, so look up classes
    # by fully qualified name and fetch all paths as one string. Paths never contain NUL.
    class_names = "org.apache.hadoop.fs.FileUtil", "scala.Predef"
    file_util, scala_predef = (getattr(spark._jvm, name) for name in class_names)
    paths = file_util.stat2Paths(fs.listStatus(hadoop_path))
    joined_paths = scala_predef.genericWrapArray(paths).mkString("\0")
    return sorted(
        entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_path(spark, path)


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Stream a file to ``target`` on any filesystem and return the copy's fully qualified path."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_conf.setInt("io.file.buffer.size", _COPY_BUFFER_BYTES)
    copy_args = *_get_filesystem_and_path(spark, source), *_get_filesystem_and_path(
        spark, target
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, hadoop_conf)
    return qualify_path(spark, target)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file."""
    write_bytes(spark, path, text.encode())


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small metadata file, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
