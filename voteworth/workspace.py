"""Where jobs put intermediate and output tables.

Jobs that cut lineage or land tables write under the cluster's shared
checkpoint folder, read from the session (``spark.checkpoint.dir`` or the
context's checkpoint directory). Only a local-mode session with neither set
gets a fresh temporary folder; on a cluster that is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that do not expose one."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_root(spark: SparkSession) -> str | None:
    sc = _context(spark)
    root = sc.getConf().get("spark.checkpoint.dir", None) if sc else spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir() if sc else None
    if current:
        return current.rstrip("/")
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and job tables."""
    root = _configured_root(spark)
    sc = _context(spark)
    if root is None:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="voteworth-")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/voteworth/{job}/{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Used where later steps must see exactly the same rows in the same
    partitions (positions, partition ids) and where a long lineage should
    not be recomputed after an executor is lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
