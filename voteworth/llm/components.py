"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteworth.workspace import freeze


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Ties the neighbours of every node to the smallest node among them and itself."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = turned if larger_only else links.unionByName(turned)
    # ``turned`` leads from larger to smaller nodes, so there a node's neighbours are the smaller ones.
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(least, "a")
    own = least.select(F.col("m").alias("a"), F.col("a").alias("b"))
    kept = moved if larger_only else moved.where(F.col("b") > F.col("a"))
    out = kept.select(F.col("m").alias("a"), "b")
    return (out.unionByName(own) if larger_only else out).where("a < b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each larger node has one link only, to a node that has no smaller one."""
    ends = F.array(*[F.struct(F.col(end).alias("node"), F.lit(smaller).alias("smaller")) for end, smaller in (("a", 0), ("b", 1))])
    around = links.select(F.explode(ends).alias("_end")).select("_end.*").groupBy("node")
    found = around.agg(F.sum("smaller").alias("smaller"), F.count("*").alias("all"))
    return found.where((F.col("smaller") > 0) & (F.col("all") > 1)).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each linked node ``a`` or ``b`` can reach.

    Alternates large and small stars until every component is one star; the
    links get fewer with each step and no step gathers a component in one task.
    """
    links = freeze(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    while not _settled(links):
        links = freeze(_stars(_stars(links, larger_only=False), larger_only=True))
    roots = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
