"""Writing tables, reports and metrics.

Writers return a small DataFrame describing what they wrote, counted from
the written files rather than by re-running the plan that produced them.
A re-run replaces an earlier result (see ``voteworth.sources.outputs``).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voteworth.sources.outputs import OutputFolder, replace, replace_parquet
from voteworth.sources.tables import (
    REQUIRED_PRODUCT_COLUMNS,
    REQUIRED_REVIEW_COLUMNS,
    check_columns,
)
from voteworth.sources.versions import exists


def land_table(
    df: DataFrame, target: str, required: dict | None = None, table: str = "table", overwrite: bool = False
) -> DataFrame:
    """Write a raw table to Parquet once, keeping every row and value.

    Required columns are checked before anything is written. Rows are staged
    beside the target, which gets its name once it is complete, so a target
    that exists is whole: it is left as it is unless ``overwrite`` is set.
    Returns the landed table read back.
    """
    if required:
        check_columns(df, required, table, strict=True)
    if exists(df.sparkSession, target) and not overwrite:
        return df.sparkSession.read.parquet(target)
    return replace_parquet(df, target)


def land_reviews(reviews: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    """Land the review dump unchanged; skip when the target exists."""
    return land_table(reviews, target, REQUIRED_REVIEW_COLUMNS, "reviews", overwrite)


def land_products(products: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    """Land the catalogue dump unchanged; skip when the target exists."""
    return land_table(products, target, REQUIRED_PRODUCT_COLUMNS, "product_meta", overwrite)


def _write_csv(df: DataFrame, order_by: list, path: str) -> None:
    # Summary reports hold a handful of rows: one sorted file each.
    df.coalesce(1).sortWithinPartitions(*order_by).write.option("header", True).csv(path)


def write_report_csv(report: DataFrame, target: str, order_by: list) -> int:
    """Write a small summary report as one sorted CSV file with a header.

    Replaces an earlier report at ``target``. Booleans are written as
    true/false and counts as integers. Returns the data rows written, read
    back from the file.
    """
    spark = report.sparkSession
    path = replace(spark, target, lambda p: _write_csv(report, order_by, p))
    return spark.read.option("header", True).csv(path).count()


def stage_reports_csv(reports: list[tuple[str, Callable[[], DataFrame], list]], out: OutputFolder, parallel: int = 4) -> list[str]:
    """Write several small reports as headed CSV files to a run's staging folder.

    Each report is ``(name, build, order)`` where ``build()`` returns its
    DataFrame. Reports are built and written from a few driver threads, so
    their small Spark jobs (and any eager steps inside ``build``) overlap
    instead of queueing. Returns their names.
    """

    def write(item):
        name, build, order = item
        _write_csv(build(), order, out.staged(name))
        return name

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(write, reports))


def csv_row_counts(spark: SparkSession, folder: str, names: list[str]) -> dict[str, int]:
    """Data rows of the headed one-file CSV reports ``<folder>/<name>``, counted in one job."""
    lines = spark.read.text([f"{folder}/{name}" for name in names]).select(
        F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]+$", 1).alias("report")
    )
    counts = {r["report"]: r["count"] - 1 for r in lines.groupBy("report").count().collect()}
    return {name: counts.get(name, 0) for name in names}


def write_json_row(row_df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one JSON object."""
    row_df.coalesce(1).write.json(path)


REPORT_ROW_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())]
)
