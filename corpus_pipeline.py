"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, as a written table,
so a lost executor costs one stage at most. Tables may be empty and may have
columns of their own, which all stages but the last keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.llm import decontamination, jaccard_join, packing, substrings, toxicity
from voteworth.llm.native import sent_if_small
from voteworth.workspace import freeze, new_run_folder

#: Column of scores within a stage; tables may have their own column ``toxicity``.
SCORE = "_toxicity_score"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the toxicity network does not reject.

    Null and empty texts are not toxic. Repeated rows get the same verdict.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score(docs, toxicity.train_on(docs, labels), SCORE)
    return scored.where(F.col(SCORE) < toxicity.TOXIC_FROM).drop(SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group.

    Documents without a doc_id stay. Rows that share a doc_id stand or fall
    together, but equal ones are kept once.
    """
    groups = freeze(jaccard_join.near_duplicates(docs.where(F.col("doc_id").isNotNull())))
    copies = freeze(groups.where("doc_id != component_id").select("doc_id").distinct())
    kept = docs.join(sent_if_small(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = freeze(groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    single = kept.join(sent_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(sent_if_small(repeated), "doc_id", "left_anti").unionByName(single).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that an earlier document holds too.

    All rows stay, also null texts and those of which nothing is left.
    """
    return substrings.without_passages(docs, substrings.repeated_passages(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that hold no benchmark item.

    Null and empty texts hold none; rows that share a doc_id stand or fall together.
    """
    found = decontamination.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    contaminated = freeze(found.select("doc_id").distinct())
    return docs.join(sent_if_small(contaminated), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences; a null text is packed as an empty one."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
