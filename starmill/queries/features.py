"""Queries that derive model features and training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from starmill.operators import drift, examples, features
from starmill.operators.messages import clean_messages
from starmill.operators.skew import repeat_rows
from starmill.plans import maintenance
from starmill.plans.features import build_feature_table, refresh_feature_table
from starmill.queries.shared_sql import (
    ALL_REVIEWS,
    EXAMPLES,
    MESSAGE_REVIEWS,
    with_features,
)
from starmill.schemas import FEATURE_TABLE_COLUMNS, FEATURES
from starmill.sources.scratch import Scratch
from starmill.sources.tables import load, load_stream, table_path
from starmill.streaming.runner import await_queries
from starmill.streaming.scoring import start_feature_extraction

_FEATURES = ", ".join(FEATURES)


def build_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table that is written for the stored reviews."""
    features_path = Scratch(spark).path("features")
    build_feature_table(spark, table_path(data_dir, "reviews"), features_path)
    return spark.read.parquet(features_path)


FEATURE_TABLE_SQL = f"SELECT star_rating, {_FEATURES} FROM {with_features('reviews')}"


def refresh_gold_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, built for the stored reviews and refreshed in place after the topic's were added.

    New reviews move the mean word count, so the refresh also changes the long-review flag of old ones.
    """
    scratch = Scratch(spark)
    reviews_path = scratch.path("reviews")
    features_path = scratch.path("features")
    maintenance.copy_reviews(load(spark, data_dir, "reviews"), reviews_path)
    build_feature_table(spark, reviews_path, features_path)
    maintenance.backfill(load(spark, data_dir, "review_messages"), reviews_path)
    refresh_feature_table(spark, reviews_path, features_path)
    return spark.read.parquet(features_path)


REFRESHED_FEATURE_TABLE_SQL = (
    f"SELECT star_rating, {_FEATURES} FROM {with_features(ALL_REVIEWS)}"
)


def stream_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from the stream, using the stored reviews' mean word count as the long-review threshold."""
    scratch = Scratch(spark)
    features_path = scratch.path("features")
    mean_word_count = features.mean_word_count(
        features.measure(load(spark, data_dir, "reviews"))
    )
    stream_df = load_stream(spark, data_dir, "review_messages")
    await_queries(
        start_feature_extraction(
            stream_df, mean_word_count, features_path, scratch.path("checkpoint")
        )
    )
    return spark.read.parquet(features_path)


INCOMING_FEATURES_SQL = f"""
    SELECT msg_partition, msg_offset, review_id, star_rating, {_FEATURES}
    FROM {with_features(MESSAGE_REVIEWS, judged_against="reviews")}"""


def feature_stats_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per feature and star rating to show which features separate the ratings."""
    return features.stats_by_rating(
        features.feature_rows(load(spark, data_dir, "reviews"), Scratch(spark))
    )


FEATURE_STATS_SQL = f"""
    SELECT star_rating, feature, count(*) AS count, avg(amount) AS mean, stddev_samp(amount) AS stddev,
           min(amount) AS min, max(amount) AS max
    FROM (UNPIVOT ({FEATURE_TABLE_SQL}) ON {_FEATURES} INTO NAME feature VALUE amount) GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rating and feature drift between stored and incoming reviews, as a signal for retraining."""
    scratch = Scratch(spark)
    stored_df = features.aggregate_feature_weights(
        load(spark, data_dir, "reviews"), scratch
    )
    new_df = features.measure(
        clean_messages(
            load(spark, data_dir, "review_messages"), features.MEASURED_COLUMNS
        )
    )
    return drift.feature_drift(
        stored_df,
        features.flag_long_reviews(new_df, features.mean_word_count(stored_df)),
        scratch,
    )


FEATURE_DRIFT_SQL = f"""
    WITH sides AS (
        SELECT true AS is_stored, star_rating, {_FEATURES} FROM {with_features("reviews")}
        UNION ALL SELECT false, star_rating, {_FEATURES} FROM {with_features(MESSAGE_REVIEWS, "reviews")}
    ), gaps AS (
        SELECT *, sum(is_stored::INT) OVER up_to / nullif(sum(is_stored::INT) OVER whole, 0)
                  - sum(1 - is_stored::INT) OVER up_to / nullif(sum(1 - is_stored::INT) OVER whole, 0) AS gap
        FROM (UNPIVOT sides ON star_rating, {_FEATURES} INTO NAME column_name VALUE amount)
        WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY amount))
    SELECT column_name, count(*) FILTER (is_stored) AS stored_count, count(*) FILTER (NOT is_stored) AS new_count,
           avg(amount) FILTER (is_stored) AS stored_mean, avg(amount) FILTER (NOT is_stored) AS new_mean,
           max(abs(gap)) AS distance
    FROM (SELECT unnest({list(FEATURE_TABLE_COLUMNS)}) AS column_name) LEFT JOIN gaps USING (column_name)
    GROUP BY column_name"""


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature rows that are valid for training, and log counts of the excluded rows."""
    features_df = features.feature_rows(
        load(spark, data_dir, "reviews"), Scratch(spark), keep=["review_id"]
    )
    examples.log_exclusions(features_df)
    return examples.to_labelled_examples(features_df).withColumn(
        "features", array(*FEATURES)
    )


TRAINING_EXAMPLES_SQL = f"""
    SELECT review_id, star_rating, {_FEATURES}, label, [{_FEATURES}]::DOUBLE[] AS features FROM {EXAMPLES}"""


def training_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews used for training and those excluded, by reason."""
    features_df = features.measure(load(spark, data_dir, "reviews"))
    # The long-review flag is valid for any threshold, so skip the extra scan to compute the actual mean.
    return examples.count_exclusions(features.flag_long_reviews(features_df, 0.0))


TRAINING_EXCLUSIONS_SQL = f"""
    SELECT CASE WHEN star_rating IS NULL THEN 'no_rating'
                WHEN star_rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
                WHEN helpfulness_ratio < 0 THEN 'invalid_feature' ELSE 'used' END AS outcome, count(*) AS count
    FROM {with_features("reviews")} GROUP BY ALL"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to the train or test set using a deterministic 80/20 split."""
    return repeat_rows(
        examples.split_reviews(load(spark, data_dir, "reviews"), Scratch(spark)),
        "weight",
    )
