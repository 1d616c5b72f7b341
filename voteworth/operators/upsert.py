"""Merging arriving review rows into a review table keyed by review id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = "review_id", order: str = "ingested_at") -> DataFrame:
    """One row per key: the incoming row replaces the current one only when
    its ``order`` value is later; new keys are inserted.

    Because "latest wins" is associative, merging several batches at once
    gives the same table as merging them one after another in order. The
    winner per key is a ``max`` over (order, source, row): a partial
    aggregate, with current rows winning ties.
    """
    cols = current.columns
    row = F.struct(*[F.col(c) for c in cols])
    cur = current.select(F.col(key).alias("_k"), F.struct(F.col(order), F.lit(1).alias("_src"), row.alias("_row")).alias("_v"))
    new = incoming.select(*cols).select(
        F.col(key).alias("_k"), F.struct(F.col(order), F.lit(0).alias("_src"), row.alias("_row")).alias("_v")
    )
    best = cur.unionByName(new).groupBy("_k").agg(F.max("_v").alias("_v"))
    return best.select(*[F.col(f"_v._row.{c}").alias(c) for c in cols])
