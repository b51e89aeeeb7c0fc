"""Upsert reviews from the topic into the stored reviews, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, struct

from starmill.operators.skew import is_broadcastable
from starmill.schemas import POSITION_COLUMNS, REVIEW_COLUMNS, REVIEW_MESSAGES
from starmill.sources.scratch import Scratch

# Columns that order the versions of a review, highest precedence first.
VERSION_COLUMNS = ("msg_time", *POSITION_COLUMNS)
# Any id outside this many most frequent ids accounts for at most 1/10,000 of the stored rows.
MAX_HOT_KEYS = 10_000


def with_message_columns(
    reviews: DataFrame, message_columns: Sequence[str]
) -> DataFrame:
    """Select the review columns followed by ``message_columns``, filling missing message columns with nulls."""
    types = {field.name: field.dataType for field in REVIEW_MESSAGES} | {
        "msg_topic": "string"
    }
    missing_columns = {
        name: lit(None).cast(types[name])
        for name in message_columns
        if name not in reviews.columns
    }
    return reviews.withColumns(missing_columns).select(
        *REVIEW_COLUMNS, *message_columns
    )


def get_latest_versions(reviews: DataFrame) -> DataFrame:
    """Deduplicate by review id, keeping the most recently sent row.

    Spark applies the rank filter in each task before the shuffle, so a heavily duplicated id shuffles only
    one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy("review_id").orderBy(*map(desc, VERSION_COLUMNS))
    )
    return (
        reviews.withColumn("recency", row_number)
        .where(col("recency") == 1)
        .drop("recency")
    )


def drop_stale_versions(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Drop rows from ``updates`` whose review already has a newer version in ``target``.

    Merged rows retain their ``VERSION_COLUMNS`` for this check, which makes the result independent of merge order.
    Target rows without them are treated as older than any message.
    """
    versioned = with_message_columns(target, VERSION_COLUMNS).where(
        col("msg_time").isNotNull()
    )
    versions = versioned.select(
        col("review_id").alias("stored_id"),
        struct(*VERSION_COLUMNS).alias("stored_version"),
    )
    is_stale = (col("review_id") == col("stored_id")) & (
        struct(*VERSION_COLUMNS) < col("stored_version")
    )
    return updates.join(versions, is_stale, "left_anti")


def upsert_by_id(target: DataFrame, updates: DataFrame, scratch: Scratch) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all existing rows with a matching review id.

    Target rows are not shuffled if the ids to replace can be broadcast. Otherwise this falls back to a sort-merge
    join, which the ``MAX_HOT_KEYS`` most frequent ids bypass to avoid skew.
    """
    updates = scratch.keep(updates)
    existing = with_message_columns(target, VERSION_COLUMNS)
    ids = updates.select("review_id")
    if not is_broadcastable(ids):
        # Most rows are inserts. Narrowing to existing ids shuffles only ids and may avoid shuffling the review text.
        id_counts = scratch.keep(target.groupBy("review_id").count())
        ids = scratch.keep(
            id_counts.select("review_id").join(
                ids.hint("merge"), "review_id", "left_semi"
            )
        )
        if not is_broadcastable(ids):
            hot_keys = scratch.keep(
                id_counts.where(col("count") > 1)
                .orderBy(desc("count"))
                .limit(MAX_HOT_KEYS)
            )
            unmatched_hot_keys = hot_keys.join(
                ids.hint("merge"), "review_id", "left_anti"
            )
            hot_rows = existing.join(
                broadcast(unmatched_hot_keys), "review_id", "left_semi"
            )
            cold_rows = existing.join(broadcast(hot_keys), "review_id", "left_anti")
            return updates.unionByName(hot_rows).unionByName(
                cold_rows.join(ids.hint("merge"), "review_id", "left_anti")
            )
    return updates.unionByName(existing.join(broadcast(ids), "review_id", "left_anti"))
