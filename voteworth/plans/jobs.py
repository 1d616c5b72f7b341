"""Jobs that read tables, run several operators and write their results.

Each job takes DataFrames and output folders as arguments and returns a
small DataFrame describing what it wrote, read back from the written files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voteworth.operators import metrics as M
from voteworth.operators import model as ML
from voteworth.operators import reports as R
from voteworth.operators import trends as TR
from voteworth.operators.catalogue import catalogue_from_dump, current_rows, merge_changes
from voteworth.operators.cleaning import ENRICHED_COLUMNS, clean_reviews, dedupe_reviews, enrich_reviews, training_rows
from voteworth.operators.joins import priced_reviews
from voteworth.operators.quality import invalid_reason
from voteworth.operators.ranking import equal_count_tiers_by_value
from voteworth.operators.upsert import merge_latest
from voteworth.sources.outputs import OutputFolder, replace, replace_parquet
from voteworth.sources.sinks import REPORT_ROW_SCHEMA, csv_row_counts, stage_reports_csv, write_json_row
from voteworth.sources.tables import REVIEW_SCHEMA
from voteworth.sources.versions import exists, read_latest, versions, write_parquet_version
from voteworth.workspace import freeze

PRICE_ORDER = ["price_numeric", "review_id"]

METRIC_COLUMNS = [
    "train_rows", "test_rows", "tp", "tn", "fp", "fn", "accuracy",
    "weighted_precision", "weighted_recall", "f1", "auc_roc", "auc_pr",
]
METRIC_SCHEMA = (
    "train_rows bigint, test_rows bigint, tp bigint, tn bigint, fp bigint, fn bigint, accuracy double, "
    "weighted_precision double, weighted_recall double, f1 double, auc_roc double, auc_pr double"
)
#: What the dashboard reports read of an enriched review.
REPORT_COLUMNS = [
    "review_id", "parent_asin", "rating", "helpful_vote", "is_helpful", "verified_purchase",
    "review_date", "review_year", "review_month", "text_length", "text_length_bin", "has_images",
]
PRICED_ORDER = ["price_numeric", "review_id", "product_title", "price"]


def price_tiers(
    clean: DataFrame,
    products: DataFrame,
    keep: list[str],
    order=PRICED_ORDER,
    extra=None,
    tiers: int = 4,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Priced review rows cut into equal-count price tiers (``price_quartile``).

    ``order`` starts with the price, which many rows share: tiers follow from
    counts per price, and only rows whose price lies on a boundary are ranked.
    Only the sort columns and ``keep`` are carried into that step, which
    checkpoints its input: everything else is projected away first.
    """
    priced = priced_reviews(clean, products, extra, key_source)
    priced = priced.select(*dict.fromkeys([*order, *keep]))
    price, *then = order
    return equal_count_tiers_by_value(priced, price, [F.col(c).asc_nulls_first() for c in then], tiers, "price_quartile")


def build_enriched_reviews(reviews: DataFrame, target: str) -> DataFrame:
    """Write the cleaned, enriched review table and return it read back."""
    enriched = enrich_reviews(clean_reviews(reviews)).select(*ENRICHED_COLUMNS)
    return replace_parquet(enriched, target)


def build_priced_reviews(reviews: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Write priced review rows with their price tier and return them read back."""
    tiered = price_tiers(
        clean_reviews(reviews), products, keep=["parent_asin", "is_helpful", "helpful_vote"], key_source=reviews
    )
    rows = tiered.select(
        "review_id", "parent_asin", "product_title", "price", "price_numeric",
        "price_quartile", "is_helpful", "helpful_vote",
    )
    return replace_parquet(rows, target)


def write_deduplicated_reviews(reviews: DataFrame, target: str) -> DataFrame:
    """Write one row per review id and return the table read back."""
    return replace_parquet(dedupe_reviews(reviews), target)


def validate_reviews(reviews: DataFrame, folder: str) -> DataFrame:
    """Split reviews into ``<folder>/clean`` and ``<folder>/quarantine`` with reasons.

    Copies of a review are equal, so each has one reason and lands in exactly
    one of the tables. Both are replaced together: a run that stops and is
    repeated leaves each review once. Returns the quarantine.
    """
    out = OutputFolder(reviews.sparkSession, folder)
    known = F.coalesce(invalid_reason(), F.lit("valid"))
    valid = reviews.where(known == "valid").select(*[f.name for f in REVIEW_SCHEMA.fields if f.name in reviews.columns])
    dedupe_reviews(valid).write.parquet(out.staged("clean"))
    invalid = reviews.select("review_id", known.alias("reason")).where("reason != 'valid'")
    dedupe_reviews(invalid).write.parquet(out.staged("quarantine"))
    out.publish()
    return reviews.sparkSession.read.parquet(out.path("quarantine"))


class VersionedTable:
    """A Parquet table updated by writing whole new versions.

    Version ``n`` lives in ``<path>/v=<n>``; readers take the newest version
    whose write completed. Writing a new version never touches the one being
    read, so an update that stops half-way leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> int | None:
        done = [n for n, _, ok in versions(self.spark, self.path) if ok]
        return done[-1] if done else None

    def read(self) -> DataFrame:
        return read_latest(self.spark, self.path)

    def write(self, df: DataFrame) -> None:
        write_parquet_version(df, self.path)


def upsert_product_catalogue(products: DataFrame, changes: DataFrame, catalogue_path: str) -> DataFrame:
    """Merge a change feed into the catalogue table and return its new rows.

    The table at ``catalogue_path`` holds the current listings alone. The state
    they come from, with records of deleted products, lies beside it as
    ``<catalogue_path>_state``, and both are replaced together. The state starts
    from the dump the first time; a feed that is applied again changes nothing.
    """
    spark = products.sparkSession
    folder, _, name = catalogue_path.rstrip("/").rpartition("/")
    out, state = OutputFolder(spark, folder), f"{name}_state"
    known = exists(spark, out.path(state))
    before = spark.read.parquet(out.path(state)) if known else catalogue_from_dump(products)
    merge_changes(before, changes).write.parquet(out.staged(state))
    current_rows(spark.read.parquet(out.staged(state))).write.parquet(out.staged(name))
    out.publish()
    return spark.read.parquet(out.path(name))


def merge_review_batches(
    table: "VersionedTable", batches: DataFrame, batch_col: str, log_path: str, initial: DataFrame | None = None
) -> DataFrame:
    """Merge pending arrival batches into a versioned review table.

    ``batches`` holds review rows tagged with their batch id in
    ``batch_col``. Batches already listed in the merge log at ``log_path``
    are skipped, the rest are merged by review id (later ``ingested_at``
    wins) into a new table version, and only then added to the log. A run
    that stops before the log is written repeats its merge harmlessly on
    restart; a repeated batch changes nothing. Returns the table.
    """
    spark = batches.sparkSession
    if table.latest() is None:
        if initial is None:
            raise ValueError("an empty table needs its initial rows")
        table.write(dedupe_reviews(initial))
    pending = batches
    if exists(spark, log_path):
        # With a given schema, a log whose first write was interrupted reads as empty.
        done = spark.read.schema(batches.select(batch_col).schema).parquet(log_path)
        pending = batches.join(done, batch_col, "left_anti")
    pending_ids = pending.select(batch_col).distinct()
    if pending_ids.isEmpty():
        return table.read()
    merged = merge_latest(table.read(), pending.drop(batch_col))
    table.write(merged)
    pending_ids.write.mode("append").parquet(log_path)
    return table.read()


def dashboard_reports(enriched: DataFrame, products: DataFrame, reviews: DataFrame) -> list[tuple]:
    """Name, builder and row order of each of the seven dashboard reports."""

    def tiers():
        tiered = price_tiers(
            enriched, products, keep=["is_helpful", "helpful_vote"], order=PRICE_ORDER, key_source=reviews
        )
        return R.helpfulness_by_price_tier(tiered)

    return [
        ("rating_by_verified", lambda: R.rating_by_verified(enriched), ["verified_purchase", "rating"]),
        ("helpfulness_by_price_tier", tiers, ["price_quartile"]),
        ("temporal_trends", lambda: TR.temporal_trends(enriched), ["year_month"]),
        ("helpfulness_by_text_length", lambda: R.helpfulness_by_text_length(enriched), ["avg_text_length"]),
        ("helpfulness_by_rating", lambda: R.helpfulness_by_rating(enriched), ["rating"]),
        ("photo_impact", lambda: R.photo_impact(enriched).drop("avg_text_length"), ["has_images"]),
        ("yearly_satisfaction", lambda: R.yearly_satisfaction(enriched).drop("helpful_rate"), ["review_year"]),
    ]


def export_dashboard_reports(reviews: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Write the seven dashboard reports as headed CSV files ``<folder>/<report>``.

    Reviews are cleaned and enriched once and written to the shared checkpoint
    folder with the columns that the reports use. A further run replaces the
    reports. Returns one row per report with the data rows written.
    """
    spark, out = reviews.sparkSession, OutputFolder(reviews.sparkSession, folder)
    enriched = freeze(enrich_reviews(clean_reviews(reviews)).select(*REPORT_COLUMNS))
    names = stage_reports_csv(dashboard_reports(enriched, products, reviews), out)
    out.publish()
    return spark.createDataFrame(list(csv_row_counts(spark, folder, names).items()), REPORT_ROW_SCHEMA)


def evaluate_classifier(clean: DataFrame, seed: int = ML.SPLIT_SEED, extra_cols: list[str] | None = None) -> DataFrame:
    """Train on 80% of clean reviews and score the held-out 20%: one row of metrics."""
    rows = training_rows(clean)
    if extra_cols:
        rows = ML.with_extra_features(rows)
    # Each review's part is a hash of its id. The tagged rows are written to
    # the shared checkpoint folder once: cleaning then runs once for the
    # vocabulary, the model and scoring, the passes of the fit read
    # partitions sized by adaptive execution, and a lost executor costs a
    # re-read rather than a re-clean.
    tagged = freeze(rows.withColumn("_part", ML.split_part("review_id", seed)))
    train = tagged.where(F.col("_part") == "train").drop("_part")
    test = tagged.where(F.col("_part") == "test").drop("_part")
    model = ML.train_classifier(train, extra_cols)
    scored = ML.score_reviews(model, test).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = M.metrics_from_counts(M.confusion_counts(scored)).first().asDict()
        auc = M.auc_metrics(scored, score="probability").first().asDict()
        test_rows = counts["tp"] + counts["tn"] + counts["fp"] + counts["fn"]
        # Three one-row results, put side by side.
        values = {"train_rows": train.count(), "test_rows": test_rows, **counts, **auc}
        return clean.sparkSession.createDataFrame([tuple(values[c] for c in METRIC_COLUMNS)], METRIC_SCHEMA)
    finally:
        scored.unpersist()


def train_evaluate_classifier(
    reviews: DataFrame, metrics_target: str, seed: int = ML.SPLIT_SEED, extra_cols: list[str] | None = None
) -> DataFrame:
    """Evaluate the classifier and save the metrics as one JSON object.

    Returns that object, read back, as a one-row table.
    """
    spark = reviews.sparkSession
    metrics = evaluate_classifier(clean_reviews(reviews), seed, extra_cols)
    return spark.read.schema(METRIC_SCHEMA).json(replace(spark, metrics_target, lambda path: write_json_row(metrics, path)))


def surface_unvoted_reviews(reviews: DataFrame, target: str, n: int = 3) -> DataFrame:
    """For every product, the ``n`` reviews without votes that look most helpful.

    Writes the probability and label of every review with text to the table ``target``,
    each scored by a model that never saw it. Returns the best reviews of each product
    among those nobody has voted for, ties by review id, with their rating, title and
    text. Reviews without a product take no part in that.
    """
    clean = clean_reviews(reviews)
    rows = clean.where(F.length("text") > 0).select(
        "review_id", "parent_asin", "text", F.col("is_helpful").cast("double").alias("label")
    )
    scores = replace_parquet(ML.cross_scores(freeze(rows), ["review_id", "parent_asin"]), target)
    # Ranked without their texts; each task keeps its own best of a product before the shuffle.
    likeliest = Window.partitionBy("parent_asin").orderBy(F.desc("probability"), "review_id")
    unvoted = scores.where((F.col("label") == 0) & F.col("parent_asin").isNotNull())
    best = unvoted.withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= n)
    shown = clean.select("review_id", "rating", "title", "text")
    return best.join(shown, "review_id").select("parent_asin", "rank", "review_id", "probability", "rating", "title", "text")


def refresh_output_folder(reviews: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Everything a dashboard reads, written below one folder in one run.

    Writes the tables ``reviews``, ``metadata`` and ``reviews_clean`` as Parquet,
    the seven dashboard reports as CSV files with headers, and the classifier's
    ``classification_metrics`` as one JSON object. All of them replace those of the
    last run together, once all are complete; other files in the folder stay. The
    clean table is written first, and reports and classifier read it back.

    Returns ``output``, ``path`` relative to the folder, and ``row_count`` read
    back from there.
    """
    spark, out = reviews.sparkSession, OutputFolder(reviews.sparkSession, folder)
    reviews.write.parquet(out.staged("reviews"))
    products.write.parquet(out.staged("metadata"))
    raw, listed = (spark.read.parquet(out.staged(name)) for name in ("reviews", "metadata"))
    enrich_reviews(clean_reviews(raw)).select(*ENRICHED_COLUMNS).write.parquet(out.staged("reviews_clean"))
    clean = spark.read.parquet(out.staged("reviews_clean"))
    reports = stage_reports_csv(dashboard_reports(clean, listed, raw), out)
    write_json_row(evaluate_classifier(clean), out.staged("classification_metrics"))
    out.publish()
    counts = {name: spark.read.parquet(out.path(name)).count() for name in ("reviews", "metadata", "reviews_clean")}
    counts |= csv_row_counts(spark, folder, reports)
    counts["classification_metrics"] = spark.read.schema(METRIC_SCHEMA).json(out.path("classification_metrics")).count()
    return spark.createDataFrame([(name, name, n) for name, n in counts.items()], "output string, path string, row_count long")
