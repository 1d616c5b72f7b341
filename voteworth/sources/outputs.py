"""Replacing tables and reports at fixed paths, several of them as one.

A run writes its outputs to ``<folder>/_staging/<run>``, where readers of the folder do
not look. Once all are complete they take their places: what an earlier run left there
moves to ``<folder>/_replaced/<run>``, and the new output takes its name. A run that
stops before all outputs are complete changes nothing; one that stops while they move in
is finished by the next. Nothing is deleted, and files that no run wrote stay as they are.

One run at a time may write to a folder. What is under ``_replaced``, and the staging
folders of stopped runs, can be given any retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from voteworth.sources.versions import child_names, exists, make_folder, rename

STAGING, REPLACED, COMPLETE = "_staging", "_replaced", "_COMPLETE"


class OutputFolder:
    """Outputs of one run below a folder, each at ``<folder>/<name>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for run in child_names(spark, f"{self.folder}/{STAGING}"):
            if exists(spark, f"{self.folder}/{STAGING}/{run}/{COMPLETE}"):
                self._move_in(run)
        self.run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        """Where readers find an output."""
        return f"{self.folder}/{name}"

    def staged(self, name: str) -> str:
        """Where this run writes an output, and can read it back before it is published."""
        return f"{self.folder}/{STAGING}/{self.run}/{name}"

    def publish(self) -> None:
        """Puts all staged outputs in their places."""
        make_folder(self.spark, self.staged(COMPLETE))
        self._move_in(self.run)

    def _move_in(self, run: str) -> None:
        staging, replaced = f"{self.folder}/{STAGING}/{run}", f"{self.folder}/{REPLACED}/{run}"
        make_folder(self.spark, replaced)
        for name in child_names(self.spark, staging):
            if name == COMPLETE:
                continue
            if exists(self.spark, self.path(name)):
                rename(self.spark, self.path(name), f"{replaced}/{name}")
            rename(self.spark, f"{staging}/{name}", self.path(name))
        rename(self.spark, staging, f"{replaced}/{STAGING}")


def replace(spark: SparkSession, target: str, write: Callable[[str], None]) -> str:
    """Replaces one table or report by what ``write(path)`` writes; returns its path."""
    folder, _, name = target.rstrip("/").rpartition("/")
    out = OutputFolder(spark, folder)
    write(out.staged(name))
    out.publish()
    return out.path(name)


def replace_parquet(df: DataFrame, target: str) -> DataFrame:
    """Replaces a Parquet table, which ``df`` may itself read; returns it read back."""
    return df.sparkSession.read.parquet(replace(df.sparkSession, target, df.write.parquet))
