"""Compute the five features used by the rating models from reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmill.functions import features
from starmill.functions.generators import explode_rows
from starmill.operators.profile import STATISTICS
from starmill.operators.tallies import aggregate_weights, row_weight
from starmill.schemas import FEATURES
from starmill.sources.scratch import Scratch

# Input columns required by ``measure``.
MEASURED_COLUMNS = (
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_headline",
    "review_body",
)


def measure(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the four row-level features, passing through the rating and the columns in ``keep``."""
    return reviews.select(
        *keep,
        "star_rating",
        features.review_word_count().alias("review_word_count"),
        features.helpfulness_ratio().alias("helpfulness_ratio"),
        features.headline_length().alias("headline_length"),
        features.is_verified().alias("is_verified"),
    )


def mean_word_count(features_df: DataFrame) -> float:
    """Return the mean word count, used as the long-review threshold, or 0 if there are no reviews."""
    weight = row_weight(features_df)
    return (
        features_df.agg(
            F.sum(col("review_word_count") * weight) / F.sum(weight)
        ).first()[0]
        or 0.0
    )


def flag_long_reviews(features_df: DataFrame, mean_word_count: float) -> DataFrame:
    return features_df.withColumn(
        "is_long_review", features.is_long_review(mean_word_count)
    )


def with_long_review_flag(features_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``is_long_review``, using the input's mean word count as the threshold.

    This takes two passes. The numeric features are materialized first, so the review text is read only once.
    """
    materialized = scratch.keep(features_df)
    return flag_long_reviews(materialized, mean_word_count(materialized))


def feature_rows(
    reviews: DataFrame, scratch: Scratch, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the columns in ``keep``, the rating and all five features for each review."""
    return with_long_review_flag(measure(reviews, keep), scratch)


def aggregate_feature_weights(
    reviews: DataFrame, scratch: Scratch, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``feature_rows`` aggregated into distinct weighted rows. Only the aggregate is materialized."""
    features_df = measure(reviews, keep)
    return with_long_review_flag(
        aggregate_weights(features_df, *features_df.columns), scratch
    )


def stats_by_rating(features_df: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum of each feature per star rating."""
    stat_names = ("mean", "stddev", "min", "max")
    per_rating = features_df.groupBy("star_rating").agg(
        count("*").alias("rows"),
        *[
            STATISTICS[stat_name](name).cast("double").alias(f"{stat_name}_{name}")
            for name in FEATURES
            for stat_name in stat_names
        ],
    )
    return per_rating.select(
        "star_rating",
        explode_rows(
            {"feature": name, "count": col("rows")}
            | {stat_name: col(f"{stat_name}_{name}") for stat_name in stat_names}
            for name in FEATURES
        ),
    )
