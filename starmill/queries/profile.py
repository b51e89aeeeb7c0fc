"""Queries for the ten profiling reports on the stored ``reviews``, their CSV export and their chart series."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import profile
from starmill.plans import reports
from starmill.queries.shared_sql import id_summary, rounded_mean, null_counts
from starmill.schemas import NUMERIC_COLUMNS
from starmill.sources.scratch import Scratch
from starmill.sources.tables import load, table_path


def _load_profile_cells(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    return profile.cells(load(spark, data_dir, "reviews"), [dimension])


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total reviews and the distinct review, product and customer ids."""
    return profile.summary_metrics(profile.id_counts(load(spark, data_dir, "reviews")))


SUMMARY_METRICS_SQL = f"SELECT * FROM {id_summary('reviews')}"


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of ratings, votes and review lengths."""
    return profile.numeric_stats(
        profile.column_totals(load(spark, data_dir, "reviews"))
    )


NUMERIC_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{stat}' AS summary, {', '.join(f'{stat}({name})::DOUBLE AS {name}' for name in NUMERIC_COLUMNS)}"
    " FROM reviews"
    for stat in ("count", "mean", "stddev", "min", "max")
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column. Empty strings do not count as missing."""
    return profile.missing_values(
        profile.column_totals(load(spark, data_dir, "reviews"))
    )


MISSING_VALUES_SQL = f"SELECT * FROM {null_counts('reviews')}"


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per star rating, sorted by rating ascending with nulls first."""
    return profile.counts_by_value(
        _load_profile_cells(spark, data_dir, "star_rating"), "star_rating"
    )


RATING_DISTRIBUTION_SQL = "SELECT star_rating, count(*) AS count FROM reviews GROUP BY ALL ORDER BY 1 NULLS FIRST"


def verified_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per raw ``verified_purchase`` value, sorted by count descending."""
    return profile.counts_by_frequency(
        _load_profile_cells(spark, data_dir, "verified_purchase"), "verified_purchase"
    )


VERIFIED_DISTRIBUTION_SQL = """
    SELECT verified_purchase, count(*) AS count FROM reviews GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST"""


def vine_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per raw ``vine`` (invited reviewer) value, sorted by count descending."""
    return profile.counts_by_frequency(
        _load_profile_cells(spark, data_dir, "vine"), "vine"
    )


VINE_DISTRIBUTION_SQL = "SELECT vine, count(*) AS count FROM reviews GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST"


def monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per calendar month, sorted chronologically with nulls first."""
    return profile.counts_by_value(
        _load_profile_cells(spark, data_dir, "review_month"), "review_month"
    )


MONTHLY_REVIEWS_SQL = """
    SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS count
    FROM reviews GROUP BY ALL ORDER BY 1 NULLS FIRST"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products."""
    return profile.busiest(
        profile.id_counts(load(spark, data_dir, "reviews"), ["product_id"]),
        "product_id",
    )


TOP_PRODUCTS_SQL = "SELECT product_id, count(*) AS count FROM reviews GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10"


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most reviews. Null customer ids are ranked as a single group."""
    return profile.busiest(
        profile.id_counts(load(spark, data_dir, "reviews"), ["customer_id"]),
        "customer_id",
    )


TOP_CUSTOMERS_SQL = """
    SELECT customer_id, count(*) AS count FROM reviews GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"""


def avg_votes_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean helpful votes, total votes and review length per star rating."""
    return profile.averages_by_rating(
        _load_profile_cells(spark, data_dir, "star_rating")
    )


AVG_VOTES_BY_RATING_SQL = f"""
    SELECT star_rating,
           {rounded_mean("helpful_votes")}, {rounded_mean("total_votes")}, {rounded_mean("review_length")}
    FROM reviews GROUP BY star_rating ORDER BY 1 NULLS FIRST"""


def eda_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten reports as CSV files and return the metrics read back from them."""
    reports_dir = Scratch(spark).path("reports")
    reports.write_reports(spark, table_path(data_dir, "reviews"), reports_dir)
    return reports.read_report_metrics(spark, reports_dir)


REPORT_FIGURES_SQL = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, item, measure, amount
        FROM (SELECT {key}::VARCHAR AS item, COLUMNS(* EXCLUDE ({key}))::DOUBLE FROM ({statement}))
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (item))))"""
    for report, key, statement in [
        ("summary_metrics", "metric", SUMMARY_METRICS_SQL),
        ("numeric_stats", "summary", NUMERIC_STATS_SQL),
        ("missing_values", "column_name", MISSING_VALUES_SQL),
        ("rating_distribution", "star_rating", RATING_DISTRIBUTION_SQL),
        ("verified_distribution", "verified_purchase", VERIFIED_DISTRIBUTION_SQL),
        ("vine_distribution", "vine", VINE_DISTRIBUTION_SQL),
        ("monthly_reviews", "review_month", MONTHLY_REVIEWS_SQL),
        ("top_products", "product_id", TOP_PRODUCTS_SQL),
        ("top_customers", "customer_id", TOP_CUSTOMERS_SQL),
        ("avg_votes_by_rating", "star_rating", AVG_VOTES_BY_RATING_SQL),
    ]
)


def rating_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two per-rating reports and return the data series for their three bar charts."""
    reports_dir = Scratch(spark).path("reports")
    reports.write_reports(
        spark,
        table_path(data_dir, "reviews"),
        reports_dir,
        reports.RATING_CHART_REPORTS,
    )
    return reports.rating_chart_series(spark, reports_dir)


RATING_CHART_SERIES_SQL = f"""
    SELECT star_rating, row_number() OVER (ORDER BY star_rating NULLS LAST)::INT AS position, count(*) AS count,
           {rounded_mean("review_length")}, {rounded_mean("helpful_votes")}
    FROM reviews GROUP BY star_rating"""


def verified_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels and percentages for the verified-purchase chart."""
    return profile.verified_shares(verified_distribution(spark, data_dir))


VERIFIED_SHARE_SQL = """
    SELECT verified_purchase, CASE WHEN verified_purchase = 'Y' THEN 'verified' ELSE 'not verified' END AS label,
           count, ((2000 * count + total) // (2 * total))::DOUBLE / 10 AS percent
    FROM (SELECT verified_purchase, count(*) AS count, sum(count(*)) OVER () AS total FROM reviews GROUP BY 1)"""
