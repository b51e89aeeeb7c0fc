"""Queries on the export files in ``review_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.operators import exports
from starmill.operators.messages import decode
from starmill.plans.publish import publish_exports
from starmill.queries.shared_sql import LINE_FIELDS, SPLIT_LINES
from starmill.schemas import REVIEW_FIELDS
from starmill.session import create_local_df
from starmill.sources.scratch import Scratch
from starmill.sources.tables import load, table_path
from starmill.sources.topics import TOPIC_SETTING, FolderTopic, get_configured_topic


def publish_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files to a ``FolderTopic`` and return each message with its file name and fifteen decoded fields."""
    topic = FolderTopic(Scratch(spark).path("topic"))
    publish_exports(spark, table_path(data_dir, "review_lines"), topic)
    messages = decode(spark.read.parquet(topic.path))
    return messages.select(
        "file_name", col("msg_value").cast("string").alias("message"), *REVIEW_FIELDS
    )


# Omits the message column, whose exact serialization depends on Spark.
PUBLISHED_FIELDS_SQL = f"SELECT * FROM {LINE_FIELDS}"


def publish_to_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files as compressed messages in file order and return a one-row delivery summary.

    The topic is read from the session config ``spark.starmill.topic``, as ``kafka://host:port/name``. If it is unset,
    no broker is contacted: the same messages go to a scratch folder, as reported in the ``destination`` column.
    """
    topic_uri = spark.conf.get(TOPIC_SETTING, None)
    topic = get_configured_topic(spark, Scratch(spark).path("topic"))
    result = publish_exports(spark, table_path(data_dir, "review_lines"), topic)
    summary_row = (
        topic_uri or "scratch folder",
        result.data_lines,
        result.sent_lines,
        result.skipped_lines,
    )
    schema = (
        "destination string, data_lines bigint, sent_lines bigint, skipped_lines bigint"
    )
    return create_local_df(spark, [summary_row], schema)


DELIVERY_RECEIPT_SQL = f"""
    SELECT 'scratch folder' AS destination, count(*) AS data_lines,
           count(*) FILTER (len(fields) = len(header)) AS sent_lines, data_lines - sent_lines AS skipped_lines
    FROM {SPLIT_LINES} WHERE is_data"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of lines that publishing skips because their field count differs from the header's."""
    scratch = Scratch(spark)
    parsed_lines = exports.split_lines(load(spark, data_dir, "review_lines"), scratch)
    return scratch.keep(exports.malformed_lines(parsed_lines))


REJECTED_LINES_SQL = f"""
    SELECT file_name, line_no, len(fields)::INT AS field_count, len(header)::INT AS expected_count, line_text
    FROM {SPLIT_LINES} WHERE len(fields) <> len(header)"""


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's sent and skipped line counts, and the review fields missing from its header."""
    return exports.load_summary(load(spark, data_dir, "review_lines"))


FILE_LOAD_SUMMARY_SQL = f"""
    SELECT file_name, len(header)::INT AS header_fields,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_data AND len(fields) = len(header)) AS sent_lines,
           count(*) FILTER (len(fields) <> len(header)) AS skipped_lines,
           coalesce(array_to_string(
               [name FOR name IN {sorted(REVIEW_FIELDS)} IF NOT list_contains(header, name)], ','), ''
           ) AS missing_fields
    FROM {SPLIT_LINES} GROUP BY file_name, header"""
