"""Ready-to-run analyses over a folder of review tables.

Each function takes a session and the folder holding ``reviews.parquet``,
``product_meta.parquet`` and ``product_changes.parquet`` and returns the
analysis as a DataFrame. Jobs that write tables or reports put them below
``output``, where a further run replaces them, and return what they wrote, read
back. Without ``output`` they use a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteworth.functions import columns as C
from voteworth.operators import drivers as D
from voteworth.operators import keywords as K
from voteworth.operators import metrics as M
from voteworth.operators import model as ML
from voteworth.operators import quality as Q
from voteworth.operators import reports as R
from voteworth.operators import sketches as S
from voteworth.operators import trends as TR
from voteworth.operators import tuning as TU
from voteworth.operators.catalogue import apply_changes, catalogue_from_dump, product_prices as parse_prices
from voteworth.operators.cleaning import clean_reviews, enrich_reviews, training_rows as fit_rows
from voteworth.operators.joins import join_products, priced_reviews
from voteworth.operators.ranking import equal_count_tiers
from voteworth.operators.sampling import sample_rows
from voteworth.plans import jobs as J
from voteworth.sources import sinks
from voteworth.sources.outputs import replace
from voteworth.sources.tables import read_changes, read_products, read_reviews, table_path
from voteworth.streaming import reviews as ST
from voteworth.streaming import scoring as SC
from voteworth.workspace import freeze, new_run_folder


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_reviews(spark, table_path(folder, "reviews"))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_products(spark, table_path(folder, "product_meta"))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, table_path(folder, "product_changes"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_reviews(_reviews(spark, folder))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_reviews(_clean(spark, folder))


# Landing, cleaning and building tables


def _output(spark: SparkSession, output: str | None, job: str) -> str:
    return output or new_run_folder(spark, job)


def land_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land the raw review dump as a Parquet table, once."""
    return sinks.land_reviews(_reviews(spark, folder), f"{_output(spark, output, 'land')}/reviews")


def land_products(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land the catalogue dump as a Parquet table, once."""
    return sinks.land_products(_products(spark, folder), f"{_output(spark, output, 'land')}/product_meta")


def dedupe_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the review table with one row per review id."""
    return J.write_deduplicated_reviews(_reviews(spark, folder), f"{_output(spark, output, 'dedupe')}/reviews")


def build_enriched_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the clean, enriched review table."""
    return J.build_enriched_reviews(_reviews(spark, folder), f"{_output(spark, output, 'enriched')}/reviews")


def build_priced_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write priced review rows with equal-count price tiers."""
    return J.build_priced_reviews(
        _reviews(spark, folder), _products(spark, folder), f"{_output(spark, output, 'priced')}/reviews"
    )


def validate_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Split reviews into clean and quarantined tables; return the quarantine."""
    return J.validate_reviews(_reviews(spark, folder), _output(spark, output, "validate"))


def upsert_product_catalogue(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply the change feed to the catalogue; return the merged catalogue."""
    target = f"{_output(spark, output, 'catalogue')}/catalogue"
    merged = J.upsert_product_catalogue(_products(spark, folder), _changes(spark, folder), target)
    return merged.select("parent_asin", "title", "price", "updated_at")


def export_dashboard_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the seven dashboard CSV reports; one row per report."""
    return J.export_dashboard_reports(_reviews(spark, folder), _products(spark, folder), _output(spark, output, "dashboard"))


def train_evaluate_classifier(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train, score and evaluate the text classifier; save the metrics as JSON."""
    return J.train_evaluate_classifier(_reviews(spark, folder), f"{_output(spark, output, 'classifier')}/metrics")


def refresh_output_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write tables, dashboard reports and model metrics below one folder; list where each lies."""
    return J.refresh_output_folder(_reviews(spark, folder), _products(spark, folder), _output(spark, output, "refresh"))


def surface_unvoted_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The three reviews of every product that nobody has voted on yet and that look most helpful."""
    return J.surface_unvoted_reviews(_reviews(spark, folder), f"{_output(spark, output, 'unvoted')}/scores")


# Reports over clean reviews


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw, catalogue, clean, joined and priced tables with verified, helpful and priced shares."""
    return R.dataset_profile(_reviews(spark, folder), _products(spark, folder))


def rating_by_verified(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews per (verified flag, rating); a NULL flag is its own group."""
    return R.rating_by_verified(_clean(spark, folder))


def rating_by_purchase_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews per purchase-type label (Verified / Unverified) and rating."""
    return R.rating_by_purchase_type(_clean(spark, folder))


def helpfulness_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful rate, mean votes and count per star rating."""
    return R.helpfulness_by_rating(_clean(spark, folder))


def helpfulness_by_verified(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful rate, mean votes, mean rating and count per purchase type."""
    return R.helpfulness_by_verified(_clean(spark, folder))


def helpfulness_by_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful rate, mean votes, mean length and count per text-length bin."""
    return R.helpfulness_by_text_length(_enriched(spark, folder))


def helpfulness_by_rating_and_length(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful rate, mean votes and count per (rating, text-length bin)."""
    return R.helpfulness_by_rating_and_length(_enriched(spark, folder))


def photo_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful rate, mean votes, mean length and count with photos against text only."""
    return R.photo_impact(_enriched(spark, folder))


def yearly_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating, count and helpful rate per review year from 2013."""
    return R.yearly_satisfaction(_enriched(spark, folder))


def photo_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per review year: share with photos and helpful rates with and without photos."""
    return R.photo_share_by_year(_enriched(spark, folder))


def rating_distribution_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each rating within each (review year, purchase type)."""
    return R.rating_distribution_by_year(_enriched(spark, folder))


def text_length_percentiles_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th percentile and maximum text length per rating."""
    return R.text_length_percentiles_by_rating(_enriched(spark, folder))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: volume, helpfulness, votes, mean rating, verified share and active dates."""
    return R.reviewer_activity(_enriched(spark, folder))


def reviewer_helpfulness_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Whether frequent reviewers write more helpful reviews: ten groups of reviewers by volume."""
    return R.reviewer_helpfulness_deciles(_clean(spark, folder))


def top_reviews_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The three most helpful reviews of every product."""
    return R.top_reviews_per_product(_clean(spark, folder))


def helpfulness_by_review_order(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a product's early reviews collect the helpful votes."""
    return R.helpfulness_by_review_order(_clean(spark, folder))


def helpfulness_by_rating_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether reviews that disagree with a product's other reviews are more helpful."""
    return R.helpfulness_by_rating_deviation(_clean(spark, folder))


def product_rating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose ratings of a year are clearly worse than their earlier ones."""
    return R.product_rating_alerts(_clean(spark, folder))


def top_products_by_helpful_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products whose clean reviews gathered the most helpful votes."""
    return R.top_products_by_helpful_votes(_clean(spark, folder))


def product_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: volume, rating, helpfulness, photos, review dates and catalogue presence."""
    return R.product_review_summary(_enriched(spark, folder), _products(spark, folder))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products named by clean reviews but missing from the catalogue, with counts and dates."""
    return R.unmatched_products(_enriched(spark, folder), _products(spark, folder))


def monthly_running_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts with the previous month's count and the cumulative mean."""
    return TR.monthly_running_trend(_enriched(spark, folder))


def temporal_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and helpful rate, previous month's count and 3-month moving mean."""
    return TR.temporal_trends(_enriched(spark, folder))


def monthly_trends_by_purchase_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trends computed separately for verified and unverified reviews."""
    return TR.monthly_trends_by_purchase_type(_enriched(spark, folder))


def yearly_helpfulness_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful rate, mean votes and count per (main category, review year)."""
    return R.yearly_helpfulness_by_category(_enriched(spark, folder), _products(spark, folder))


# Price tiers


def _tiers(spark: SparkSession, folder: str, keep: list[str], products: DataFrame | None = None) -> DataFrame:
    products = products if products is not None else _products(spark, folder)
    return J.price_tiers(
        _enriched(spark, folder), products, keep=keep, order=J.PRICE_ORDER, key_source=_reviews(spark, folder)
    )


def helpfulness_by_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Does helpfulness vary with price? Measures per equal-count price tier."""
    return R.helpfulness_by_price_tier(_tiers(spark, folder, ["is_helpful", "helpful_vote"]))


def helpfulness_by_tier_and_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Helpfulness measures per (price tier, photo flag)."""
    return R.helpfulness_by_tier_and_photos(_tiers(spark, folder, ["is_helpful", "helpful_vote", "has_images"]))


def price_tier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Price range, review rows and distinct products of each price tier."""
    return R.price_tier_bounds(_tiers(spark, folder, ["parent_asin"]))


def helpfulness_by_current_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Price-tier helpfulness with the change feed applied to the catalogue."""
    current = apply_changes(catalogue_from_dump(_products(spark, folder)), _changes(spark, folder))
    return R.helpfulness_by_price_tier(_tiers(spark, folder, ["is_helpful", "helpful_vote"], products=current))


def category_price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Price quartiles cut within each main category."""
    priced = priced_reviews(
        _clean(spark, folder), _products(spark, folder), extra=["main_category"], key_source=_reviews(spark, folder)
    )
    priced = priced.where(F.col("main_category").isNotNull()).select(
        "main_category", "price_numeric", "review_id", "is_helpful", "helpful_vote"
    )
    tiered = equal_count_tiers(priced, ["price_numeric", "review_id"], 4, "price_quartile", group_by=["main_category"])
    return R.category_tier_report(tiered)


def product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue listing with its free-form price parsed to a number."""
    return parse_prices(_products(spark, folder))


# Data quality


def duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids delivered more than once, with copies, row versions and delivery times."""
    return Q.duplicate_reviews(_reviews(spark, folder))


def duplicate_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue keys listed more than once and how their listings differ."""
    return Q.duplicate_product_keys(_products(spark, folder))


def late_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews that arrived more than 30 days after they were written, with the delay."""
    return Q.late_reviews(_reviews(spark, folder))


def sample_reviews(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Exact seeded sample of ``n`` distinct reviews: the ids with the
    smallest hash of (seed, id), each with one of its rows."""
    return sample_rows(_reviews(spark, folder), n, seed)


# Keywords


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("review_id", "text", "is_helpful", "rating")


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-word-free tokens of each clean review, order and repeats kept."""
    return K.review_tokens(_docs(spark, folder))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary (5,000 most frequent terms) with total count, document frequency and IDF."""
    return K.idf_weights(_docs(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean review, the count of each vocabulary term."""
    return K.term_counts(_docs(spark, folder))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Raw count times IDF for each (clean review, vocabulary term)."""
    return K.tfidf(_docs(spark, folder))


def term_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Per vocabulary term: documents using it, helpful share and lift."""
    return K.term_helpfulness(_docs(spark, folder))


def keyword_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-IDF vocabulary terms of all, helpful and unhelpful reviews."""
    return K.keyword_report(_docs(spark, folder))


def top_terms_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most used terms per star rating, with document frequencies."""
    return K.top_terms_by(_docs(spark, folder), "rating")


def top_terms_by_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most used terms in the reviews of each price tier.

    Tiers are cut on the narrow (price, review id) rows; review text joins
    back on the review id, where the clean reviews are already partitioned,
    so only the narrow side moves. A review joined to two listings counts
    twice.
    """
    clean = _clean(spark, folder)
    tiers = J.price_tiers(clean, _products(spark, folder), keep=[], key_source=_reviews(spark, folder))
    rows = tiers.select("review_id", "price_quartile").join(clean.select("review_id", "text"), "review_id")
    return K.top_terms_by(rows, "price_quartile").drop("doc_freq")


# Classifier


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews with text, labelled 0.0 / 1.0 for the classifier."""
    return fit_rows(_clean(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 train/test assignment of each training row."""
    return ML.train_test_split(training_rows(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero feature-vector entries: TF-IDF weights, then text length and word count."""
    return ML.feature_entries(training_rows(spark, folder))


def _parts(spark: SparkSession, folder: str, extra_cols: list[str] | None = None):
    """Train and test parts of the training rows, read from one checkpoint
    so the fit's passes neither re-clean the reviews nor depend on how the
    cleaning shuffle was partitioned."""
    rows = training_rows(spark, folder)
    if extra_cols:
        rows = ML.with_extra_features(rows)
    tagged = freeze(rows.withColumn("_part", ML.split_part("review_id")))
    train = tagged.where(F.col("_part") == "train").drop("_part")
    test = tagged.where(F.col("_part") == "test").drop("_part")
    return train, test


def _scored(spark: SparkSession, folder: str, extra_cols: list[str] | None = None) -> DataFrame:
    train, test = _parts(spark, folder, extra_cols)
    model = ML.train_classifier(train, extra_cols)
    return ML.score_reviews(model, test)


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the keyword-weight classifier fitted on the training part."""
    train, _ = _parts(spark, folder)
    model = ML.train_classifier(train)
    return spark.createDataFrame(ML.coefficients(model), "feature string, coefficient double")


def score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out reviews scored by the keyword classifier: margin, probability, prediction."""
    return _scored(spark, folder)


def score_reviews_with_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores from a classifier that also uses text length and word count."""
    return _scored(spark, folder, ["text_length", "word_count"])


def tune_classifier(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Choose the classifier's penalty and features on the training part, save it, and measure it on the rest."""
    train, test = _parts(spark, folder)
    choice = TU.choose_classifier(train)
    replace(spark, f"{_output(spark, output, 'tuning')}/model", choice.model.save)
    return TU.tuning_report(choice, test)


#: Reviews that arrived before this moment train the model that scores the later ones.
SCORED_FROM = "2023-01-01 00:00:00 UTC"


def score_arriving_reviews(spark: SparkSession, folder: str, output: str | None = None, scored_from: str = SCORED_FROM) -> DataFrame:
    """Train on the reviews at hand, save the model, and score later arrivals with it as they come in."""
    run = _output(spark, output, "arrival-scores")
    later = F.col("ingested_at") >= F.lit(scored_from).cast("timestamp")
    model = SC.saved_classifier(clean_reviews(_reviews(spark, folder).where(~later)), f"{run}/model")
    stream = ST.review_stream(spark, table_path(folder, "reviews")).where(later)
    SC.score_arrivals(stream, model, f"{run}/scores", f"{run}/_checkpoint")
    return SC.arrival_scores(spark, f"{run}/scores")


def helpfulness_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What makes a review helpful: the separate effect of length, rating, photos and verified purchase."""
    return D.helpfulness_drivers(_clean(spark, folder))


def helpfulness_model_metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and accuracy of the held-out model per length bin and photo flag."""
    segment = ["text_length_bin", "has_images"]
    rows = _enriched(spark, folder).where(F.length("text") > 0).select(
        "review_id", "text", F.col("is_helpful").cast("double").alias("label"), F.struct(*segment).alias("segment")
    )
    train, test = ML.split(freeze(rows))
    scored = ML.score_reviews(ML.train_classifier(train), test, key="segment")
    return M.confusion_by_segment(scored.select("segment.*", "label", "prediction"), segment)


# Approximate statistics


def approx_distinct_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: exact review count and approximate distinct products."""

    rows = _enriched(spark, folder).withColumn("year_month", C.year_month("review_date"))
    return S.approx_distinct_by(rows, "year_month", "parent_asin", "distinct_products")


def approx_distinct_reviewers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: exact review count and approximate distinct reviewers."""
    return S.approx_distinct_by(_enriched(spark, folder), "review_year", "user_id", "distinct_reviewers")


def approx_price_tier_cutpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartile cut points of review-weighted prices."""

    priced = priced_reviews(_clean(spark, folder), _products(spark, folder), key_source=_reviews(spark, folder))
    return S.approx_quantiles(priced, "price_numeric", [0.25, 0.5, 0.75])


def approx_text_length_quantiles_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating: approximate median and 90th percentile text length."""
    return S.approx_quantiles_by(
        _enriched(spark, folder), "rating", "text_length", {"median_length": 0.5, "p90_length": 0.9}
    )


def approx_top_products_by_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 0.5% of clean reviews, counts overstated by at
    most 0.1% of them, from a bounded frequent-items sketch."""
    return S.heavy_hitters(_clean(spark, folder), "parent_asin", 0.005, S.summary_size(0.001) - 1)


# Streaming


def _stream_run(spark: SparkSession, job: str) -> str:
    return new_run_folder(spark, job)


def stream_ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the review files as a stream; return the clean table."""
    run = _stream_run(spark, "stream-ingest")
    stream = ST.review_stream(spark, table_path(folder, "reviews"))
    ST.ingest_reviews(stream, f"{run}/clean", f"{run}/quarantine", f"{run}/_checkpoint")
    return ST.ingested_table(spark, f"{run}/clean")


def stream_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming monthly counts and helpful rate; late rows set aside."""
    run = _stream_run(spark, "stream-monthly")
    stream = ST.review_stream(spark, table_path(folder, "reviews"))
    ST.monthly_counts(stream, f"{run}/partials", f"{run}/late", f"{run}/_checkpoint")
    return ST.merged_monthly_counts(spark, f"{run}/partials")


def stream_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of clean reviews per (verified flag, rating)."""
    run = _stream_run(spark, "stream-ratings")
    stream = ST.review_stream(spark, table_path(folder, "reviews"))
    ST.rating_counts(stream, f"{run}/partials", f"{run}/_checkpoint")
    return ST.merged_rating_counts(spark, f"{run}/partials")


def stream_product_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-product counts, helpful votes and latest review time."""
    run = _stream_run(spark, "stream-products")
    stream = ST.review_stream(spark, table_path(folder, "reviews"))
    ST.product_counts(stream, f"{run}/partials", f"{run}/_checkpoint")
    return ST.merged_product_counts(spark, f"{run}/partials")


# Single operators, for inspection and reuse


def scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review table as delivered, after the required-column check."""
    return _reviews(spark, folder)


def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue table as delivered, after the required-column check."""
    return _products(spark, folder)


def clean_reviews_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews: one per id, NULL text or rating dropped, votes filled, label added."""
    return _clean(spark, folder).select(
        "review_id", "parent_asin", "rating", "text", "helpful_vote", "is_helpful", "verified_purchase", "timestamp"
    )


def review_dates(spark: SparkSession, folder: str) -> DataFrame:
    """UTC review date, year and month of each clean review."""
    return _enriched(spark, folder).select("review_id", "review_date", "review_year", "review_month")


def text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Text length in code points per clean review."""
    return _enriched(spark, folder).select("review_id", "text_length")


def text_length_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Text-length bin per clean review."""
    return _enriched(spark, folder).select("review_id", "text_length", "text_length_bin")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-run word count per clean review."""
    return _enriched(spark, folder).select("review_id", "word_count")


def photo_flag(spark: SparkSession, folder: str) -> DataFrame:
    """With Photos / Text Only per clean review."""
    return _enriched(spark, folder).select("review_id", "has_images")


def join_products_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reviews left-joined to catalogue listings, with parsed prices."""
    joined = join_products(_clean(spark, folder), _products(spark, folder), key_source=_reviews(spark, folder))
    return joined.select("review_id", "parent_asin", "product_title", "price", "price_numeric")


def price_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Priced review rows with their equal-count price tier (not written)."""
    tiered = J.price_tiers(
        _clean(spark, folder), _products(spark, folder), keep=["parent_asin"], key_source=_reviews(spark, folder)
    )
    return tiered.select("review_id", "parent_asin", "price_numeric", "price_quartile")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased whitespace tokens of each clean review, stop words kept."""
    return _clean(spark, folder).select("review_id", C.tokens("text").alias("words"))


def top_idf_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rarest vocabulary terms (highest IDF) over all clean reviews."""
    report = K.keyword_report(_docs(spark, folder))
    return report.where(F.col("scope") == "all").select("rank", "term", "idf").orderBy("rank")


def top_terms_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-IDF terms of helpful and of unhelpful reviews, each
    scope with its own vocabulary and document count."""
    report = K.keyword_report(_docs(spark, folder)).where(F.col("scope") != "all")
    label = F.when(F.col("scope") == "helpful", 1).otherwise(0)
    return report.select(label.alias("label"), "rank", "term", "idf").orderBy("label", "rank")


def helpfulness_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful rate, mean votes and count per catalogue store (brand or shop).

    Reviews count once per listing of their product, as in the other
    catalogue reports; reviews without a listing or store form the NULL
    store.
    """
    return R.helpfulness_by_store(_clean(spark, folder), _products(spark, folder))


def model_coefficients_top_terms(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` vocabulary terms that push the classifier hardest towards
    helpful and towards unhelpful, with their coefficients."""
    train, _ = _parts(spark, folder)
    model = ML.train_classifier(train)
    coefs = spark.createDataFrame(ML.coefficients(model)[:-1], "term string, coefficient double")
    return ML.top_coefficients(coefs, n)
