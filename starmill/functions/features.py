"""Per-review model features. These expressions never return null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, length, lit, nanvl, trim, when

from starmill.functions.text import word_count
from starmill.schemas import FEATURES


def review_word_count() -> Column:
    return word_count(col("review_body"))


def helpfulness_ratio() -> Column:
    """Return helpful votes / total votes, or 0 with no votes. Not clamped: invalid counts can fall outside [0, 1]."""
    ratio = when(col("total_votes") > 0, col("helpful_votes") / col("total_votes"))
    return coalesce(ratio, lit(0.0))


def headline_length() -> Column:
    return coalesce(length("review_headline"), lit(0))


def is_verified() -> Column:
    return coalesce(trim("verified_purchase").isin("Y", "y").cast("int"), lit(0))


def is_long_review(mean_word_count: float) -> Column:
    return (col("review_word_count") > mean_word_count).cast("int")


def has_valid_rating() -> Column:
    return coalesce(col("star_rating").between(1, 5), lit(False))


def has_valid_features() -> Column:
    """Check that none of the five features is null, NaN or negative, as the models require."""
    return (
        least(*[coalesce(nanvl(col(name), lit(-1)), lit(-1)) for name in FEATURES]) >= 0
    )
