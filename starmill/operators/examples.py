"""Build labelled examples for the rating models and split them into train and test sets."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starmill.functions.features import has_valid_features, has_valid_rating
from starmill.functions.generators import explode_rows
from starmill.operators.features import aggregate_feature_weights
from starmill.operators.tallies import aggregate_weights
from starmill.schemas import FEATURES
from starmill.sources.scratch import Scratch

log = logging.getLogger(__name__)

LABEL_DEFINITION = "label = star_rating - 1.0"
TEST_FRACTION = 0.2
SEED = 42


def is_valid_example() -> Column:
    return has_valid_rating() & has_valid_features()


def to_labelled_examples(features_df: DataFrame) -> DataFrame:
    """Filter to valid training examples and add the ``label`` column."""
    return features_df.where(is_valid_example()).withColumn(
        "label", col("star_rating") - 1.0
    )


def count_exclusions(features_df: DataFrame) -> DataFrame:
    """Count the rows excluded from training by reason, along with the rows used."""
    outcome = (
        when(col("star_rating").isNull(), "no_rating")
        .when(~has_valid_rating(), "rating_out_of_range")
        .when(~has_valid_features(), "invalid_feature")
        .otherwise("used")
    )
    return aggregate_weights(features_df, outcome.alias("outcome")).withColumnRenamed(
        "weight", "count"
    )


def log_exclusions(features_df: DataFrame) -> None:
    excluded = {
        outcome: count
        for outcome, count in sorted(count_exclusions(features_df).collect())
        if outcome != "used"
    }
    log.info(
        "Left out %d rows that cannot be examples: %s", sum(excluded.values()), excluded
    )


def split(
    weighted_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Divide each row's weight between the 'train' and 'test' values of a new ``split`` column.

    A weight w yields floor(w * test_fraction + u) test examples, where u in [0, 1) is a hash of the row. Every
    example is equally likely to be in the test set, and a large group of duplicates cannot skew the ratio. Unlike
    ``randomSplit``, the result does not depend on partitioning, row order or task retries.
    """
    data_columns = [name for name in weighted_df.columns if name != "weight"]
    uniform = shiftrightunsigned(xxhash64(lit(seed), *data_columns), 11) / float(2**53)
    test_weight = floor(col("weight") * test_fraction + uniform)
    splits = explode_rows(
        [
            {"split": "train", "weight": col("weight") - test_weight},
            {"split": "test", "weight": test_weight},
        ]
    )
    return weighted_df.select(*data_columns, splits).where(col("weight") > 0)


def split_reviews(reviews: DataFrame, scratch: Scratch) -> DataFrame:
    """Convert ``reviews`` to weighted examples with ``review_id``, the features, ``label`` and ``split``."""
    return split_features(
        aggregate_feature_weights(reviews, scratch, keep=["review_id"])
    )


def split_features(weighted_df: DataFrame) -> DataFrame:
    """Label and split weighted rating and feature rows, as in ``split_reviews``. ``review_id`` is optional."""
    key_columns = ["review_id"] if "review_id" in weighted_df.columns else []
    return split(
        to_labelled_examples(weighted_df).select(
            *key_columns, *FEATURES, "label", "weight"
        )
    )


def assign_folds(weighted_df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Distribute each row's weight round-robin across 1-based ``fold`` numbers, offset by a hash of the row."""
    data_columns = [name for name in weighted_df.columns if name != "weight"]
    exploded = weighted_df.withColumn("fold", explode(sequence(lit(1), lit(num_folds))))
    start_offset = pmod(xxhash64(lit(seed), *data_columns), lit(num_folds))
    with_offset = exploded.withColumn("turn", (start_offset + col("fold")) % num_folds)
    folds_df = with_offset.select(
        *data_columns,
        "fold",
        expr(f"(weight + turn) div {num_folds:d}").alias("weight"),
    )
    return folds_df.where(col("weight") > 0)


def select_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.where(col("split") == split_name).drop("split")
