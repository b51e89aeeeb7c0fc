"""Queries that aggregate the ``reviews`` table by category, product, customer, month and purchase flags."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import breakdowns
from starmill.queries.shared_sql import (
    COLUMNS,
    HELPFULNESS_RATIO,
    IS_VERIFIED,
    WORD_COUNT,
)
from starmill.sources.tables import load


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct id counts, and mean rating, votes and review length per category."""
    return breakdowns.category_summary(load(spark, data_dir, "reviews"))


CATEGORY_SUMMARY_SQL = """
    SELECT product_category, count(*) AS total_records, count(DISTINCT [review_id]) AS distinct_reviews,
           count(DISTINCT [product_id]) AS distinct_products, count(DISTINCT [customer_id]) AS distinct_customers,
           avg(star_rating) AS avg_star_rating, avg(helpful_votes) AS avg_helpful_votes,
           avg(total_votes) AS avg_total_votes, avg(review_length) AS avg_review_length
    FROM reviews GROUP BY product_category"""


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review and customer counts, rating distribution, vote totals and review date range per product."""
    return breakdowns.product_summary(load(spark, data_dir, "reviews"))


PRODUCT_RATING_SUMMARY_SQL = """
    SELECT product_id, count(*) AS count, count(DISTINCT [customer_id]) AS distinct_customers,
           count(*) FILTER (star_rating = 1) AS stars_1, count(*) FILTER (star_rating = 2) AS stars_2,
           count(*) FILTER (star_rating = 3) AS stars_3, count(*) FILTER (star_rating = 4) AS stars_4,
           count(*) FILTER (star_rating = 5) AS stars_5,
           count(*) FILTER (star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5) AS stars_other,
           avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS avg_star_rating,
           coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes,
           coalesce(sum(total_votes), 0)::BIGINT AS total_votes,
           min(review_date) AS first_date, max(review_date) AS last_date
    FROM reviews GROUP BY product_id"""


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review, product and verified-purchase counts, and mean rating, word count and helpfulness per customer."""
    return breakdowns.customer_activity(load(spark, data_dir, "reviews"))


CUSTOMER_ACTIVITY_SQL = f"""
    SELECT customer_id, count(*) AS count, count(DISTINCT product_id) AS distinct_products,
           sum({IS_VERIFIED})::BIGINT AS verified_count,
           avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS avg_star_rating,
           avg({WORD_COUNT}) AS avg_word_count, avg({HELPFULNESS_RATIO}) AS avg_helpfulness_ratio
    FROM reviews GROUP BY customer_id"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star rating distribution for each month."""
    return breakdowns.monthly_rating_trend(load(spark, data_dir, "reviews"))


MONTHLY_RATING_TREND_SQL = """
    SELECT *, count / sum(count) OVER (PARTITION BY review_month) AS share
    FROM (SELECT strftime(review_date, '%Y-%m') AS review_month, star_rating, count(*) AS count
          FROM reviews GROUP BY ALL)"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products in each category."""
    return breakdowns.top_products_per_category(load(spark, data_dir, "reviews"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
    SELECT product_category,
           row_number() OVER (PARTITION BY product_category ORDER BY count(*) DESC, product_id)::INT AS rank,
           product_id, count(*) AS count
    FROM reviews GROUP BY product_category, product_id QUALIFY rank <= 10"""


def rating_by_purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating distribution and mean helpfulness, grouped by the verified-purchase and Vine flags."""
    return breakdowns.rating_by_purchase_flags(load(spark, data_dir, "reviews"))


RATING_BY_PURCHASE_FLAGS_SQL = f"""
    SELECT is_verified, vine, star_rating, count,
           count / sum(count) OVER (PARTITION BY is_verified, vine) AS share, avg_helpfulness_ratio
    FROM (SELECT {IS_VERIFIED} AS is_verified, vine, star_rating, count(*) AS count,
                 avg({HELPFULNESS_RATIO}) AS avg_helpfulness_ratio
          FROM reviews GROUP BY ALL)"""


def repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review ids that occur more than once, as exact duplicates or as different versions."""
    return breakdowns.repeated_reviews(load(spark, data_dir, "reviews"))


REPEATED_REVIEWS_SQL = f"""
    SELECT review_id, count(*) AS row_count, count(DISTINCT row({COLUMNS})) AS versions
    FROM reviews GROUP BY review_id HAVING count(*) > 1"""
