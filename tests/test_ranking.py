"""Exact distributed ranks and tiers agree with a single-task window."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voteworth.operators.ranking import equal_count_tiers, equal_count_tiers_by_value, with_rank, with_running_totals


def _ntile(df, order, groups=()):
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return df.withColumn("expected", F.ntile(4).over(w))


def test_tiers_match_ntile_on_skewed_prices(spark):
    # A third of the rows share one price, as a hot product would cause.
    rows = [(i, 19.99 if i % 3 == 0 else float(i % 97)) for i in range(3001)]
    df = spark.createDataFrame(rows, "review_id long, price double").repartition(5)
    got = equal_count_tiers(df, ["price", "review_id"], 4, "tier", partitions=6)
    got = _ntile(got, ["price", "review_id"])
    assert got.where(F.col("tier") != F.col("expected")).count() == 0
    sizes = [r["count"] for r in got.groupBy("tier").count().orderBy("tier").collect()]
    assert sizes == [751, 750, 750, 750]


def test_equal_prices_split_by_id_and_tiny_inputs(spark):
    ten = spark.createDataFrame([(i, 5.0) for i in range(10)], "review_id long, price double")
    got = equal_count_tiers(ten, ["price", "review_id"], 4, "tier").orderBy("review_id")
    assert [r.tier for r in got.collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    three = spark.createDataFrame([(i, float(i)) for i in range(3)], "review_id long, price double")
    got = equal_count_tiers(three, ["price", "review_id"], 4, "tier").orderBy("review_id")
    assert [r.tier for r in got.collect()] == [1, 2, 3]


def test_reference_case_four_prices(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, 40.0)], "review_id long, price double")
    got = equal_count_tiers(df, ["price"], 4, "tier").orderBy("price")
    assert [r.tier for r in got.collect()] == [1, 2, 3, 4]


def test_group_ranks_match_row_number(spark):
    rows = [(i, f"c{i % 3 if i % 10 else 0}", float((i * 7) % 13)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, grp string, v double").repartition(4)
    got = with_rank(df, ["v", "id"], group_by=["grp"], partitions=5)
    w = Window.partitionBy("grp").orderBy("v", "id")
    got = got.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("grp")))
    assert got.where((F.col("rank") != F.col("rn")) | (F.col("group_size") != F.col("n"))).count() == 0


def test_running_totals_match_window(spark):
    rows = [(float(i), i % 2, 1 - i % 2) for i in range(500)]
    df = spark.createDataFrame(rows, "score double, pos long, neg long")
    got = with_running_totals(df, [F.col("score").desc()], ["pos", "neg"], partitions=7)
    w = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    got = got.withColumn("ep", F.sum("pos").over(w)).withColumn("en", F.sum("neg").over(w))
    assert got.where((F.col("pos_cum") != F.col("ep")) | (F.col("neg_cum") != F.col("en"))).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 3, 10, 3001])
@pytest.mark.parametrize("price", ["5.0", "id % 97", "IF(id % 3 = 0, 19.99, id % 97)", "id * 1.5"])
def test_tiers_from_counts_per_price_match_ntile(spark, rows, price):
    df = spark.range(rows).select((F.col("id") * 7 % 3001).alias("review_id"), F.expr(price).cast("double").alias("price"))
    got = equal_count_tiers_by_value(df.repartition(5), "price", ["review_id"])
    assert got.count() == rows
    assert _ntile(got, ["price", "review_id"]).where(F.col("tier") != F.col("expected")).count() == 0
