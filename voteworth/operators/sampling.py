"""Exact, seeded sampling of distinct reviews.

Each review id gets a pseudo-random number ``u`` in [0, 1) from a hash of
(seed, id); the sample of size n is the n ids with the smallest (u, id).
Because u is uniform, the ids with u below a threshold t number about
t * N: the sampler keeps only those candidates (a filter on the narrow id
column), widens t until at least n distinct ids qualify, and ranks the
candidates alone. Every id outside the candidates has a larger u than all
of them, so the result is exactly the n smallest; the work after the filter
grows with n, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators.ranking import with_rank

SAMPLE_SALT = "sample"


def sample_ids(rows: DataFrame, n: int, seed: int = 42, key: str = "review_id") -> DataFrame:
    """The ``n`` distinct keys with the smallest seeded hash (all keys when
    there are fewer), as a one-column DataFrame."""
    keyed = rows.select(key).where(F.col(key).isNotNull()).withColumn("_u", C.unit_hash(key, seed, SAMPLE_SALT))
    estimate = keyed.agg(F.approx_count_distinct(key, 0.05)).first()[0] or 0
    # Aim a little above n: a 10% margin plus a few hundred ids.
    share = 1.0 if estimate <= n else min(1.0, (n * 1.1 + 300) / estimate)
    while True:
        candidates = keyed.where(F.col("_u") < F.lit(share)).distinct()
        if share >= 1.0 or candidates.count() >= n:
            break
        share = min(1.0, share * 2)
    ranked = with_rank(candidates, ["_u", key], rank_col="_r", size_col="_n")
    return ranked.where(F.col("_r") <= n).select(key)


def sample_rows(rows: DataFrame, n: int, seed: int = 42, key: str = "review_id") -> DataFrame:
    """One input row for each of the ``n`` sampled keys."""
    chosen = sample_ids(rows, n, seed, key)
    return rows.join(chosen, key, "left_semi").dropDuplicates([key])
