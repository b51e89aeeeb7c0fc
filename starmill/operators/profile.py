"""Data profiling for the review table.

Three aggregations scan the table: ``column_totals``, ``cells`` and ``id_counts``. All ten reports are derived
from these, so generating every report takes three passes. A single report reads only the columns it
needs, because Catalyst prunes the unused parts of its aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    lit,
    row_number,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from starmill.functions.generators import explode_rows
from starmill.schemas import NUMERIC_COLUMNS, REVIEW_COLUMNS

TOP_N = 10
DISTINCT_METRICS = {
    "review_id": "distinct_reviews",
    "product_id": "distinct_products",
    "customer_id": "distinct_customers",
}
STATISTICS = {
    "count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}
AVERAGED_COLUMNS = ("helpful_votes", "total_votes", "review_length")
DIMENSIONS = ("star_rating", "verified_purchase", "vine", "review_month")


def null_count(name: str) -> Column:
    return count_if(col(name).isNull()).alias(f"nulls_{name}")


def column_totals(reviews: DataFrame) -> DataFrame:
    """Return a single row with null counts for all columns and summary statistics for the numeric ones."""
    # Review bodies make up most of the table. A filter can use Parquet null-count statistics to skip reading them.
    null_body_count = (
        reviews.where(col("review_body").isNull()).agg(count("*")).scalar()
    )
    totals = reviews.agg(
        *[null_count(name) for name in REVIEW_COLUMNS if name != "review_body"],
        *[
            agg_func(name).cast("double").alias(f"{stat_name}_{name}")
            for stat_name, agg_func in STATISTICS.items()
            for name in NUMERIC_COLUMNS
        ],
    )
    return totals.withColumn("nulls_review_body", null_body_count)


def numeric_stats(totals: DataFrame) -> DataFrame:
    """Return one row per statistic: count, mean, sample standard deviation, minimum and maximum."""
    return totals.select(
        explode_rows(
            {"summary": stat_name}
            | {name: col(f"{stat_name}_{name}") for name in NUMERIC_COLUMNS}
            for stat_name in STATISTICS
        )
    )


def missing_values(totals: DataFrame, *also: str) -> DataFrame:
    """Return null counts for each review column and the month, plus the ``totals`` columns named in ``also``."""
    sources = {name: name for name in REVIEW_COLUMNS} | {"review_month": "review_date"}
    rows = [
        {"column_name": name, "missing_count": col(f"nulls_{source}")}
        for name, source in sources.items()
    ]
    return totals.select(explode_rows(rows), *also)


def cells(reviews: DataFrame, by: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Group by the dimensions in ``by`` and compute the row count and the sum and count of votes and length."""
    group_keys = [
        trunc("review_date", "month").alias(name) if name == "review_month" else name
        for name in by
    ]
    aggregated = reviews.groupBy(*group_keys).agg(
        count("*").alias("count"),
        *[
            F.sum(name).alias(f"sum_{name}")
            for name in AVERAGED_COLUMNS
            if name in reviews.columns
        ],
        *[
            count(name).alias(f"count_{name}")
            for name in AVERAGED_COLUMNS
            if name in reviews.columns
        ],
    )
    if "review_month" not in by:
        return aggregated
    # Date formatting is slow, so do it once per group instead of once per review.
    return aggregated.withColumn("review_month", date_format("review_month", "yyyy-MM"))


def _counts_by_dimension(cells: DataFrame, dimension: str) -> DataFrame:
    return cells.groupBy(dimension).agg(F.sum("count").alias("count"))


def counts_by_value(cells: DataFrame, dimension: str) -> DataFrame:
    """Count reviews per dimension value, sorted by ascending value with nulls first."""
    return _counts_by_dimension(cells, dimension).orderBy(dimension)


def counts_by_frequency(cells: DataFrame, dimension: str) -> DataFrame:
    """Count reviews per dimension value, sorted by descending count."""
    return _counts_by_dimension(cells, dimension).orderBy(desc("count"), dimension)


def averages_by_rating(cells: DataFrame) -> DataFrame:
    """Compute mean votes and review length per star rating, rounded to two decimals."""
    means = [
        F.round(try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")), 2).alias(
            f"avg_{name}"
        )
        for name in AVERAGED_COLUMNS
    ]
    return cells.groupBy("star_rating").agg(*means).orderBy("star_rating")


def id_counts(
    reviews: DataFrame, columns: Sequence[str] = tuple(DISTINCT_METRICS)
) -> DataFrame:
    """Count reviews per value of each id column, including null, as ``id_column``, ``id`` and ``count``.

    Review ids are set to null after counting, since no report lists them and they would dominate the output size.
    """
    counts = (
        reviews.unpivot([], list(columns), "id_column", "id")
        .groupBy("id_column", "id")
        .count()
    )
    return counts.withColumn("id", when(col("id_column") != "review_id", col("id")))


def summary_metrics(id_counts: DataFrame) -> DataFrame:
    """Return the total row count and exact distinct counts of reviews, products and customers."""
    id_column = col("id_column")
    totals = id_counts.agg(
        coalesce(F.sum(when(id_column == "review_id", col("count"))), lit(0)).alias(
            "total_records"
        ),
        *[
            count_if(id_column == name).alias(metric)
            for name, metric in DISTINCT_METRICS.items()
        ],
    )
    return totals.unpivot([], totals.columns, "metric", "value")


def busiest(id_counts: DataFrame, column: str, top: int = TOP_N) -> DataFrame:
    """Return the top ids by review count. Ties are broken deterministically by ascending id, nulls first."""
    counts = id_counts.where(col("id_column") == column).select(
        col("id").alias(column), "count"
    )
    return counts.orderBy(desc("count"), column).limit(top)


def rating_series(distribution: DataFrame, averages: DataFrame) -> DataFrame:
    """Combine two per-rating reports into bar chart data, numbered by ascending rating with nulls last."""
    measures = ("count", "avg_review_length", "avg_helpful_votes")
    # Union and group instead of joining, so that null ratings in the two reports are matched.
    combined = distribution.unionByName(averages, allowMissingColumns=True)
    per_rating = combined.groupBy("star_rating").agg(
        *[F.max(name).alias(name) for name in measures]
    )
    position = row_number().over(Window.orderBy(asc_nulls_last("star_rating")))
    return per_rating.select("star_rating", position.alias("position"), *measures)


def verified_shares(distribution: DataFrame) -> DataFrame:
    """Compute percentages for the verified-purchase pie chart. Only an exact 'Y' is labelled as verified."""
    label = when(col("verified_purchase") == "Y", "verified").otherwise("not verified")
    percent = F.round(100 * col("count") / distribution.agg(F.sum("count")).scalar(), 1)
    return distribution.select(
        "verified_purchase", label.alias("label"), "count", percent.alias("percent")
    )
