"""Queries that run a streaming monitor over all available data and return its latest published result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.queries.shared_sql import (
    IS_COMPLETE,
    MESSAGE_FIELDS,
    MESSAGE_REVIEWS,
    rounded_mean,
    null_counts,
)
from starmill.sources.scratch import Scratch
from starmill.sources.tables import load_stream
from starmill.streaming import monitors
from starmill.streaming.runner import await_queries


def _run_monitor_to_completion(
    start: Callable[[DataFrame, str], StreamingQuery], stream_df: DataFrame
) -> DataFrame:
    monitor_dir = Scratch(stream_df.sparkSession).path("monitor")
    await_queries(start(stream_df, monitor_dir))
    return monitors.read_latest_result(stream_df.sparkSession, monitor_dir)


def live_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of incoming reviews per star rating."""
    return _run_monitor_to_completion(
        monitors.start_rating_counts, load_stream(spark, data_dir, "review_messages")
    )


INCOMING_RATING_COUNTS_SQL = (
    f"SELECT star_rating, count(*) AS count FROM {MESSAGE_REVIEWS} GROUP BY ALL"
)


def stream_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of incoming reviews per month of ``review_date``."""
    return _run_monitor_to_completion(
        monitors.start_monthly_reviews, load_stream(spark, data_dir, "review_messages")
    )


INCOMING_MONTHLY_REVIEWS_SQL = f"""
    SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS count FROM {MESSAGE_REVIEWS} GROUP BY ALL"""


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the most incoming reviews."""
    return _run_monitor_to_completion(
        monitors.start_top_products, load_stream(spark, data_dir, "review_messages")
    )


INCOMING_TOP_PRODUCTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id, count(*) AS count
    FROM {MESSAGE_REVIEWS} GROUP BY product_id ORDER BY rank LIMIT 10"""


def stream_avg_votes_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean votes and length of incoming reviews per star rating."""
    return _run_monitor_to_completion(
        monitors.start_averages_by_rating,
        load_stream(spark, data_dir, "review_messages"),
    )


INCOMING_AVERAGES_SQL = f"""
    SELECT star_rating, count(*) AS count,
           {rounded_mean("helpful_votes")}, {rounded_mean("total_votes")}, {rounded_mean("review_length")}
    FROM {MESSAGE_REVIEWS} GROUP BY star_rating"""


def stream_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running null count per column of the incoming reviews."""
    return _run_monitor_to_completion(
        monitors.start_missing_values, load_stream(spark, data_dir, "review_messages")
    )


INCOMING_MISSING_VALUES_SQL = f"""
    SELECT *, (SELECT count(*) FROM {MESSAGE_REVIEWS}) AS total_records FROM {null_counts(MESSAGE_REVIEWS)}"""


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, accepted and dropped messages per UTC hour of the message timestamp."""
    return _run_monitor_to_completion(
        monitors.start_hourly_intake, load_stream(spark, data_dir, "review_messages")
    )


HOURLY_INTAKE_SQL = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(msg_time))) AS hour_start, count(*) AS messages,
           count(*) FILTER ({IS_COMPLETE}) AS kept, count(*) FILTER (NOT ({IS_COMPLETE})) AS dropped
    FROM {MESSAGE_FIELDS} GROUP BY ALL"""


def stream_approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of incoming reviews and approximate distinct id counts, using bounded state."""
    return _run_monitor_to_completion(
        monitors.start_estimated_summary,
        load_stream(spark, data_dir, "review_messages"),
    )


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running confusion matrix counts per run, label and prediction."""
    return _run_monitor_to_completion(
        monitors.start_confusion_counts, load_stream(spark, data_dir, "run_predictions")
    )


INCOMING_CONFUSION_COUNTS_SQL = """
    SELECT run_id, label, prediction, count(*) AS count FROM run_predictions GROUP BY ALL"""
