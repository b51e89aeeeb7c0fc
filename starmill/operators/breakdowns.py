"""Review profile breakdowns by category, product, customer, month and purchase flags.

Every aggregate uses map-side partial aggregation, and distinct counts shuffle on the grouping key plus the
counted id. A skewed product or category (say, a third of all reviews) is therefore spread across the cluster.
Window functions run only on aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from starmill.functions import features
from starmill.functions.aggregates import count_distinct_with_null
from starmill.functions.text import fingerprint
from starmill.operators.profile import DISTINCT_METRICS, TOP_N, cells
from starmill.schemas import LABELS, NUMERIC_COLUMNS, REVIEW_COLUMNS


def _mean_valid_rating() -> Column:
    return avg(when(features.has_valid_rating(), col("star_rating"))).alias(
        "avg_star_rating"
    )


def _share_within(*keys: str) -> Column:
    return (col("count") / F.sum("count").over(Window.partitionBy(*keys))).alias(
        "share"
    )


def category_summary(reviews: DataFrame) -> DataFrame:
    """Compute the row count, distinct id counts and numeric column means for each category."""
    return reviews.groupBy("product_category").agg(
        count("*").alias("total_records"),
        *[
            count_distinct_with_null(name).alias(metric)
            for name, metric in DISTINCT_METRICS.items()
        ],
        *[avg(name).alias(f"avg_{name}") for name in NUMERIC_COLUMNS],
    )


def product_summary(reviews: DataFrame) -> DataFrame:
    """Compute review and customer counts, rating distribution, vote totals and date range for each product."""
    star_counts = [
        count_if(col("star_rating") == label + 1).alias(f"stars_{label + 1}")
        for label in LABELS
    ]
    return reviews.groupBy("product_id").agg(
        count("*").alias("count"),
        count_distinct_with_null("customer_id").alias("distinct_customers"),
        *star_counts,
        count_if(~features.has_valid_rating()).alias("stars_other"),
        _mean_valid_rating(),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("helpful_votes", "total_votes")
        ],
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def customer_activity(reviews: DataFrame) -> DataFrame:
    """Count each customer's reviews, products and verified purchases; average rating, word count and helpfulness."""
    return reviews.groupBy("customer_id").agg(
        count("*").alias("count"),
        count_distinct_with_null("product_id").alias("distinct_products"),
        F.sum(features.is_verified()).alias("verified_count"),
        _mean_valid_rating(),
        avg(features.review_word_count()).alias("avg_word_count"),
        avg(features.helpfulness_ratio()).alias("avg_helpfulness_ratio"),
    )


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    """Compute each rating's count and share within each month."""
    counts = cells(reviews, ["review_month", "star_rating"])
    return counts.select(
        "review_month", "star_rating", "count", _share_within("review_month")
    )


def top_products_per_category(reviews: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` most reviewed products in each category, breaking ties by ascending id.

    Spark pushes the rank filter below the window's shuffle, so no single task receives all the products of a
    large category.
    """
    rank = row_number().over(
        Window.partitionBy("product_category").orderBy(desc("count"), "product_id")
    )
    counts = reviews.groupBy("product_category", "product_id").count()
    ranked = counts.select(
        "product_category", rank.alias("rank"), "product_id", "count"
    )
    return ranked.where(col("rank") <= top_n)


def rating_by_purchase_flags(reviews: DataFrame) -> DataFrame:
    """Compute the rating distribution and mean helpfulness for each combination of ``is_verified`` and ``vine``."""
    group_stats = reviews.groupBy(
        features.is_verified().alias("is_verified"), "vine", "star_rating"
    ).agg(
        count("*").alias("count"),
        avg(features.helpfulness_ratio()).alias("avg_helpfulness_ratio"),
    )
    share = _share_within("is_verified", "vine")
    return group_stats.select(
        "is_verified", "vine", "star_rating", "count", share, "avg_helpfulness_ratio"
    )


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Return duplicate review ids with their row and distinct version counts, without shuffling review text."""
    versions = reviews.groupBy(
        "review_id", fingerprint(REVIEW_COLUMNS).alias("version")
    ).count()
    counts_by_id = versions.groupBy("review_id").agg(
        F.sum("count").alias("row_count"), count("*").alias("versions")
    )
    return counts_by_id.where(col("row_count") > 1)
