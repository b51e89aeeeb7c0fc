"""Queries that ingest ``review_messages`` into tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.conversions import CONVERSIONS
from starmill.operators import messages
from starmill.plans import maintenance
from starmill.queries.shared_sql import (
    ALL_REVIEWS,
    COLUMNS,
    IS_COMPLETE,
    MESSAGE_FIELDS,
    MESSAGE_REVIEWS,
    cast_column,
)
from starmill.schemas import POSITION_COLUMNS, REVIEW_COLUMNS, REVIEW_FIELDS, REVIEWS
from starmill.sources.scratch import Scratch
from starmill.sources.snapshots import Snapshots
from starmill.sources.tables import load, load_stream, table_path
from starmill.sources.topics import FolderTopic
from starmill.streaming import ingest
from starmill.streaming.product_counts import ProductCounts
from starmill.streaming.runner import await_queries

FIRST_START = datetime(2025, 3, 2, tzinfo=timezone.utc)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into its fifteen raw string fields, without cleaning."""
    return messages.decode(load(spark, data_dir, "review_messages")).select(
        *POSITION_COLUMNS, *REVIEW_FIELDS
    )


PARSED_MESSAGES_SQL = (
    f"SELECT * EXCLUDE (msg_time, msg_value, is_object) FROM {MESSAGE_FIELDS}"
)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages with their raw payloads, and return each rejection reason and payload size."""
    quarantine_path = Scratch(spark).path("rejected_messages")
    maintenance.quarantine_messages(
        load(spark, data_dir, "review_messages"), quarantine_path
    )
    return spark.read.parquet(quarantine_path).drop("msg_value")


REJECTED_MESSAGES_SQL = f"""
    SELECT msg_partition, msg_offset,
           CASE WHEN NOT is_object THEN 'unreadable'
                WHEN review_id IS NULL THEN 'missing_review_id'
                WHEN product_id IS NULL THEN 'missing_product_id'
                WHEN review_body IS NULL THEN 'missing_review_body'
                ELSE 'missing_star_rating' END AS reason,
           octet_length(msg_value)::INT AS value_bytes
    FROM {MESSAGE_FIELDS} WHERE NOT ({IS_COMPLETE})"""


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw rating, vote and date value that fails to cast and is ingested as null."""
    return messages.conversion_failures(load(spark, data_dir, "review_messages"))


CONVERSION_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS raw_text, count(*) AS count FROM {MESSAGE_FIELDS}
        WHERE {IS_COMPLETE} AND {name} IS NOT NULL AND {cast_column(name)} IS NULL GROUP BY {name}"""
    for name in CONVERSIONS
)


def ingest_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest, publishing live counts per rating, and return the review table."""
    scratch = Scratch(spark)
    output_path = scratch.path("reviews")
    stream_df = load_stream(spark, data_dir, "review_messages")
    await_queries(
        *ingest.start_monitored_ingest(
            stream_df, output_path, scratch.path("checkpoint"), scratch.path("counts")
        )
    )
    return spark.read.schema(REVIEWS).parquet(output_path)


INGESTED_REVIEWS_SQL = f"SELECT {COLUMNS} FROM {MESSAGE_REVIEWS}"


def ingest_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_START
) -> DataFrame:
    """Ingest from the latest offsets as of ``first_start``, skipping the earlier backlog."""
    scratch = Scratch(spark)
    output_path = scratch.path("reviews")
    checkpoint = scratch.path("checkpoint")
    stream_df = FolderTopic(table_path(data_dir, "review_messages")).stream_from(
        spark, first_start, checkpoint
    )
    await_queries(ingest.start_ingest(stream_df, output_path, checkpoint))
    return spark.read.parquet(output_path).select(
        *POSITION_COLUMNS, "review_id", "product_id", "review_length"
    )


REVIEWS_SINCE_START_SQL = f"""
    SELECT msg_partition, msg_offset, review_id, product_id, review_length FROM {MESSAGE_REVIEWS} r
    WHERE msg_offset >= (SELECT min(m.msg_offset) FROM review_messages m
                         WHERE m.msg_partition = r.msg_partition AND m.msg_time >= TIMESTAMPTZ '{FIRST_START}')"""


def ingest_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream, deduplicating on all review columns after casting."""
    scratch = Scratch(spark)
    output_path = scratch.path("reviews")
    stream_df = load_stream(spark, data_dir, "review_messages")
    await_queries(
        ingest.start_distinct_ingest(stream_df, output_path, scratch.path("checkpoint"))
    )
    return spark.read.schema(REVIEWS).parquet(output_path)


DISTINCT_REVIEWS_SQL = f"SELECT DISTINCT {COLUMNS} FROM {MESSAGE_REVIEWS}"


def backfill_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's backlog to a copy of the stored reviews in one batch."""
    output_path = Scratch(spark).path("reviews")
    maintenance.copy_reviews(load(spark, data_dir, "reviews"), output_path)
    maintenance.backfill(load(spark, data_dir, "review_messages"), output_path)
    return spark.read.schema(REVIEWS).parquet(output_path).select(*REVIEW_COLUMNS)


BACKFILLED_REVIEWS_SQL = f"SELECT * FROM {ALL_REVIEWS}"


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message per review id into a copy of the stored reviews, replacing all matching rows."""
    snapshots = Snapshots(spark, Scratch(spark).path("reviews"))
    maintenance.upsert(
        load(spark, data_dir, "reviews"),
        load(spark, data_dir, "review_messages"),
        snapshots,
    )
    return snapshots.read().select(*REVIEW_COLUMNS)


UPSERTED_REVIEWS_SQL = f"""
    WITH winners AS (
        SELECT * FROM {MESSAGE_REVIEWS}
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)
    SELECT {COLUMNS} FROM winners
    UNION ALL SELECT {COLUMNS} FROM reviews WHERE review_id NOT IN (SELECT review_id FROM winners)"""


def update_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews per product, then update the counts incrementally from the message stream."""
    counts = ProductCounts(spark, Scratch(spark).path("product_counts"))
    counts.initialise(load(spark, data_dir, "reviews"))
    await_queries(counts.follow(load_stream(spark, data_dir, "review_messages")))
    return counts.read()


PRODUCT_COUNTS_SQL = f"""
    SELECT product_id, count(*) FILTER (is_stored) AS stored_count,
           count(*) FILTER (NOT is_stored) AS added_count, count(*) AS count
    FROM (SELECT product_id, true AS is_stored FROM reviews
          UNION ALL SELECT product_id, false FROM {MESSAGE_REVIEWS})
    GROUP BY product_id"""
