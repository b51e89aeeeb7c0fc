"""Streaming aggregations that keep reports up to date as rows arrive.

Each monitor has its own directory containing a ``checkpoint`` and a ``result``, which is replaced after every
micro-batch. There is no watermark, so late rows are never dropped. Each new result is also logged at INFO level.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, row_number
from pyspark.sql.streaming import StreamingQuery

from starmill.operators import estimates, evaluation, profile
from starmill.operators.messages import clean_messages, hourly_intake
from starmill.schemas import REVIEW_COLUMNS
from starmill.sources.snapshots import Snapshots
from starmill.streaming.runner import (
    create_checkpointed_writer,
    large_state,
    small_state,
)

log = logging.getLogger(__name__)

MAX_RETAINED_RESULTS = 10
MAX_LOGGED_ROWS = 20


def read_latest_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest result snapshot written by the monitor in ``folder``."""
    return _get_result_snapshots(spark, folder).read()


def _get_result_snapshots(spark: SparkSession, folder: str) -> Snapshots:
    return Snapshots(spark, f"{folder}/result", keep=MAX_RETAINED_RESULTS)


def _write_result(results: Snapshots, result: DataFrame, batch_id: int) -> None:
    results.write(result, batch_id)
    if log.isEnabledFor(logging.INFO):
        preview_df = (
            results.read(batch_id).orderBy(result.columns[0]).limit(MAX_LOGGED_ROWS)
        )
        formatted_df = preview_df.select(
            [col(name).cast("string") for name in result.columns]
        ).fillna("null")
        log.info(
            "%s after batch %d:\n%s",
            results.folder,
            batch_id,
            formatted_df.toPandas().to_string(index=False),
        )


def _start_monitor(
    report_df: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    spark = report_df.sparkSession
    writer = create_checkpointed_writer(
        report_df, f"{folder}/checkpoint", interval
    ).outputMode("complete")
    with small_state(spark):
        return writer.foreachBatch(
            partial(_write_result, _get_result_snapshots(spark, folder))
        ).start()


def start_rating_counts(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the review count per star rating."""
    return _start_monitor(
        clean_messages(messages, ["star_rating"]).groupBy("star_rating").count(),
        folder,
        interval,
    )


def start_monthly_reviews(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the review count per month of ``review_date``."""
    return _start_monitor(
        profile.cells(clean_messages(messages, ["review_date"]), ["review_month"]),
        folder,
        interval,
    )


def start_averages_by_rating(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the review count, mean votes and mean length per star rating."""
    reviews = clean_messages(messages, ["star_rating", *profile.AVERAGED_COLUMNS])
    avg_exprs = [
        F.round(avg(name), 2).alias(f"avg_{name}") for name in profile.AVERAGED_COLUMNS
    ]
    return _start_monitor(
        reviews.groupBy("star_rating").agg(count("*").alias("count"), *avg_exprs),
        folder,
        interval,
    )


def start_missing_values(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the null count per column after type casting, along with the total review count."""
    totals_df = clean_messages(messages, REVIEW_COLUMNS).agg(
        count("*").alias("total_records"), *map(profile.null_count, REVIEW_COLUMNS)
    )
    return _start_monitor(
        profile.missing_values(totals_df, "total_records"), folder, interval
    )


def start_hourly_intake(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track received, kept and dropped message counts per hour of the message timestamp."""
    return _start_monitor(hourly_intake(messages), folder, interval)


def start_estimated_summary(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the review count and approximate distinct ID counts. State is bounded to three sketches."""
    return _start_monitor(
        estimates.summary_metrics(
            clean_messages(messages, list(profile.DISTINCT_METRICS))
        ),
        folder,
        interval,
    )


def start_confusion_counts(
    predictions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the number of scored rows per run, label and prediction."""
    return _start_monitor(evaluation.confusion_counts(predictions), folder, interval)


def start_top_products(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the ten most reviewed products.

    Counts only increase, so the only candidates are the previous top ten and the products updated in this batch.
    The cost of a micro-batch therefore scales with its size, not with the total number of products.
    """
    spark = messages.sparkSession
    results = _get_result_snapshots(spark, folder)
    sort_order = [desc("count"), asc("product_id")]

    def write_top_products(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = updates_df.orderBy(*sort_order).limit(profile.TOP_N)
        if previous_versions := [
            version for version in results.versions() if version < batch_id
        ]:
            candidates_df = candidates_df.unionByName(
                results.read(previous_versions[-1]).drop("rank")
            )
        # At most twenty rows remain, so a single partition is enough.
        latest_counts_df = (
            candidates_df.coalesce(1)
            .groupBy("product_id")
            .agg(F.max("count").alias("count"))
        )
        ranked_df = latest_counts_df.select(
            row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
        )
        _write_result(results, ranked_df.where(col("rank") <= profile.TOP_N), batch_id)

    counts_df = clean_messages(messages, ["product_id"]).groupBy("product_id").count()
    writer = create_checkpointed_writer(
        counts_df, f"{folder}/checkpoint", interval
    ).outputMode("update")
    with large_state(spark):
        return writer.foreachBatch(write_top_products).start()
