"""Exact ranks, equal-count tiers and running totals without a global window.

``Window.orderBy`` with no partition key moves every row into one task.
These operators give the same answers with work spread over all tasks:

1. range-partition the rows on the sort key (Spark samples the key, so a
   heavily repeated leading value is split on the later sort columns) and
   sort inside each partition;
2. record each row's partition and position in that same stage, then
   checkpoint so those positions can never change on recomputation;
3. total the rows (or values) per partition, a table with one row per
   partition, and turn the totals into offsets;
4. add each row's partition offset to its position.

The only data that meets in one place is the table of per-partition totals,
whose size is the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteworth.workspace import freeze

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _range_partitioned(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort ``df`` on ``keys``.

    Without an explicit count the session's shuffle partitions apply and
    adaptive execution may merge neighbouring small ranges, which keeps
    each partition a contiguous, sorted key range.
    """
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def with_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str = "group_size",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row rank within each group and the group's row count.

    Equivalent to ``row_number()`` and ``count(*)`` over
    ``Window.partitionBy(group_by).orderBy(order_by)``, but distributed and
    safe for very large or very skewed groups. Rows tied on every sort
    column are ranked in an arbitrary order, as ``row_number`` does.
    """
    keys = _as_cols(list(group_by)) + _as_cols(order_by)
    ranged = _range_partitioned(df, keys, partitions)
    frozen = freeze(ranged.withColumn("_rowpos", F.monotonically_increasing_id()))

    pid = F.shiftright(F.col("_rowpos"), _POSITION_BITS)
    local = F.col("_rowpos") - F.shiftleft(pid, _POSITION_BITS)
    located = frozen.withColumns({"_pid": pid, "_local": local}).drop("_rowpos")

    # One row per (partition, group) present: at most partitions + groups - 1 rows.
    runs = located.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_run_rows"), F.min("_local").alias("_run_start")
    )
    by_group = Window.partitionBy(*group_by).orderBy("_pid")
    runs = runs.select(
        "_pid",
        *group_by,
        "_run_start",
        F.coalesce(
            F.sum("_run_rows").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_run_rows").over(Window.partitionBy(*group_by)).alias(size_col),
    )
    if not group_by:
        # Without groups the table has one row per partition: a proven bound.
        runs = F.broadcast(runs)
        cond = ["_pid"]
    else:
        cond = [located["_pid"] == runs["_pid"]] + [
            located[g].eqNullSafe(runs[g]) for g in group_by
        ]
    joined = located.join(runs, cond, "inner")
    if group_by:
        joined = joined.drop(runs["_pid"])
        for g in group_by:
            joined = joined.drop(runs[g])
    rank = F.col("_before") + (F.col("_local") - F.col("_run_start")) + F.lit(1)
    return joined.withColumn(rank_col, rank).drop("_pid", "_local", "_run_start", "_before")


def tier_of_rank(rank: Column, size: Column, tiers: int) -> Column:
    """Tier (1..tiers) of a 1-based rank when ``size`` rows are cut into
    ``tiers`` consecutive tiers whose sizes differ by at most one, larger
    tiers first. This is what ``ntile(tiers)`` gives.
    """
    q = F.floor(size / F.lit(tiers)).cast("long")
    m = size - q * F.lit(tiers)
    big_rows = m * (q + 1)
    first = F.floor((rank - 1) / (q + 1)).cast("long") + 1
    rest = m + F.floor((rank - 1 - big_rows) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(rank <= big_rows, first).otherwise(rest).cast("int")


def equal_count_tiers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    tiers: int = 4,
    tier_col: str = "tier",
    group_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Cut rows into ``tiers`` consecutive equal-count tiers by ``order_by``.

    Within each group of ``group_by`` (or over all rows), tier sizes differ
    by at most one and larger tiers come first.
    """
    ranked = with_rank(df, order_by, group_by, "_rank", "_size", partitions)
    return ranked.withColumn(
        tier_col, tier_of_rank(F.col("_rank"), F.col("_size"), tiers)
    ).drop("_rank", "_size")


def equal_count_tiers_by_value(
    df: DataFrame, value: str, then: Sequence[str | Column], tiers: int = 4, tier_col: str = "tier"
) -> DataFrame:
    """``equal_count_tiers`` ordered by ``value`` and ``then``, for values that many rows share.

    Rows are counted per value, and running totals over the values tell which
    tier each one falls in. Only the rows of a value that a boundary cuts, at most
    ``tiers`` - 1 values, are ranked one by one. ``value`` may not be NULL.
    """
    rows = freeze(df)
    placed = with_running_totals(rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n")), [value], ["_n"])
    before, size = F.col("_n_cum") - F.col("_n"), F.col("_n_total")
    placed = placed.select(
        value, before.alias("_before"), "_n_total",
        tier_of_rank(before + 1, size, tiers).alias("_first"), tier_of_rank(F.col("_n_cum"), size, tiers).alias("_last"),
    )
    # One row per tier that a value starts in; a tier's last value is the only one that can reach beyond it.
    cut = F.max(F.when(F.col("_first") < F.col("_last"), F.struct(value, "_before")))
    starts = placed.groupBy("_first").agg(F.min(value).alias("start"), cut.alias("cut"), F.max("_n_total").alias("size")).orderBy("_first").collect()
    if not starts:
        return rows.withColumn(tier_col, F.lit(None).cast("int"))
    tier = F.lit(starts[0]["_first"])
    for start in starts[1:]:
        tier = F.when(F.col(value) >= F.lit(start["start"]), F.lit(start["_first"])).otherwise(tier)
    cuts = {start["cut"][value]: start["cut"]["_before"] for start in starts if start["cut"]}
    if not cuts:
        return rows.withColumn(tier_col, tier)
    on_cut = F.col(value).isin(*cuts)
    ranked = with_rank(rows.where(on_cut), then, [value], "_rank", "_size")
    earlier = F.coalesce(*[F.when(F.col(value) == F.lit(v), F.lit(n)) for v, n in cuts.items()])
    own = tier_of_rank(F.col("_rank") + earlier, F.lit(starts[0]["size"]), tiers)
    cut_rows = ranked.withColumn(tier_col, own).drop("_rank", "_size")
    return rows.where(~on_cut).withColumn(tier_col, tier).unionByName(cut_rows)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    values: Sequence[str],
    suffix: str = "_cum",
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order_by`` order, and
    each value's grand total as ``<value>_total``.

    Rows should be unique on ``order_by`` (aggregate ties first); tied rows
    would get running sums in an arbitrary order among themselves.
    """
    keys = _as_cols(order_by)
    ranged = _range_partitioned(df, keys, partitions)
    frozen = freeze(ranged.withColumn("_pid", F.spark_partition_id()))

    within = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    local = frozen.select("*", *[F.sum(v).over(within).alias(f"_local_{v}") for v in values])

    totals = frozen.groupBy("_pid").agg(*[F.sum(v).alias(f"_part_{v}") for v in values])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_pid",
        *[F.coalesce(F.sum(f"_part_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_part_{v}").over(everything).alias(f"{v}_total") for v in values],
    )
    # One row per partition: a proven bound.
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({f"{v}{suffix}": F.col(f"_local_{v}") + F.col(f"_off_{v}") for v in values})
    return out.drop("_pid", *[f"_local_{v}" for v in values], *[f"_off_{v}" for v in values])
