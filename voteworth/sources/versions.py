"""Append-only output layouts: table versions and once-per-batch writes.

Jobs never delete or overwrite an existing path. A job that is re-run
writes a new version folder ``<root>/v=<n>`` beside the old ones, and
readers take the newest version whose write completed (Spark's
``_SUCCESS`` marker), so a run that stops half-way is never read. Streaming
micro-batches write ``<root>/batch=<id>/attempt=<uuid>`` once: a replayed
batch that already completed is skipped, and readers take one completed
attempt per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def rename(spark: SparkSession, path: str, to: str) -> None:
    fs, jvm = _fs(spark, path)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"could not rename {path} to {to}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jvm = _fs(spark, path)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under ``path``, sorted; none if it does not exist."""
    fs, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    return sorted(status.getPath().getName() for status in fs.listStatus(root)) if fs.exists(root) else []


def _children(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str, bool]]:
    """(name, full path, completed) of the sub-folders named ``prefix...``."""
    fs, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS))
            out.append((name, status.getPath().toString(), done))
    return out


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, path, completed) of every version folder under ``root``."""
    found = [(int(name[2:]), path, done) for name, path, done in _children(spark, root, "v=")]
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest completed version, or None."""
    done = [path for _, path, ok in versions(spark, root) if ok]
    return done[-1] if done else None


def write_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Write a new version folder with ``write(path)`` and return its path.

    The number is one past every existing version, completed or not, so an
    unfinished earlier attempt is left alone rather than replaced.
    """
    taken = [n for n, _, _ in versions(spark, root)]
    path = f"{root.rstrip('/')}/v={(max(taken) if taken else 0) + 1}"
    write(path)
    return path


def write_parquet_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new Parquet version under ``root``; return it read back."""
    spark = df.sparkSession
    path = write_version(spark, root, lambda p: df.write.parquet(p))
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no completed version under {root}")
    return spark.read.parquet(path)


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless an attempt of it already completed."""
    spark = df.sparkSession
    batch_root = f"{root.rstrip('/')}/batch={batch_id}"
    if any(done for _, _, done in _children(spark, batch_root, "attempt=")):
        return
    df.write.parquet(f"{batch_root}/attempt={uuid.uuid4().hex}")


def completed_batches(spark: SparkSession, root: str) -> list[str]:
    """One completed attempt folder per batch id (the first by name)."""
    paths = []
    for _, batch_path, _ in sorted(_children(spark, root, "batch=")):
        done = sorted(path for _, path, ok in _children(spark, batch_path, "attempt=") if ok)
        if done:
            paths.append(done[0])
    return paths


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All completed micro-batch outputs under ``root`` as one table."""
    paths = completed_batches(spark, root)
    if not paths:
        raise FileNotFoundError(f"no completed batch under {root}")
    return spark.read.parquet(*paths)
