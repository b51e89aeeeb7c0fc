"""Parse review messages into typed reviews. Parsing needs no shuffle, so it works in both batch and streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    octet_length,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from starmill.functions.conversions import CONVERSIONS
from starmill.functions.generators import evaluate_once
from starmill.functions.json_objects import parse_json_object
from starmill.schemas import POSITION_COLUMNS, REQUIRED_FIELDS, REVIEW_FIELDS


def decode(messages: DataFrame, fields: Sequence[str] = REVIEW_FIELDS) -> DataFrame:
    """Add ``is_object`` and the given JSON fields of ``msg_value`` as string columns; missing fields are null.

    Numbers and booleans are read as strings. All fields are null unless the value is a single, complete JSON object.
    """
    review = parse_json_object(col("msg_value").cast("string"), fields)
    parsed = messages.withColumn("review", evaluate_once(review))
    return parsed.select(
        *messages.columns, col("review").isNotNull().alias("is_object"), "review.*"
    )


def is_complete() -> Column:
    """Check that all required fields of a decoded review are non-null. Empty strings count as present."""
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_FIELDS))


def to_reviews(decoded: DataFrame) -> DataFrame:
    """Drop incomplete reviews, then convert column types and add ``review_length``.

    Filtering first means a review with an unparseable rating such as 'five' is kept, with a null rating.
    """
    typed_columns = {
        name: convert(col(name))
        for name, convert in CONVERSIONS.items()
        if name in decoded.columns
    }
    return decoded.where(is_complete()).withColumns(
        typed_columns | {"review_length": length("review_body")}
    )


def clean_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per complete message, with the given review and message columns.

    Only the requested fields and those needed for the completeness check are decoded.
    """
    fields = [
        name for name in REVIEW_FIELDS if name in columns or name in REQUIRED_FIELDS
    ]
    return to_reviews(decode(messages, fields)).select(*columns)


def lineage_columns(messages: DataFrame) -> list[str]:
    """List the columns that trace a stored review to its source message: position and, if present, topic."""
    return [
        name for name in (*POSITION_COLUMNS, "msg_topic") if name in messages.columns
    ]


def rejected(messages: DataFrame) -> DataFrame:
    """Return the messages that ``clean_messages`` drops, with the rejection reason and raw payload."""
    reason = coalesce(
        when(~col("is_object"), "unreadable"),
        *[when(col(name).isNull(), f"missing_{name}") for name in REQUIRED_FIELDS],
    )
    invalid_messages = decode(messages, REQUIRED_FIELDS).where(~is_complete())
    return invalid_messages.select(
        *POSITION_COLUMNS,
        reason.alias("reason"),
        octet_length("msg_value").alias("value_bytes"),
        "msg_value",
    )


def conversion_failures(messages: DataFrame) -> DataFrame:
    """Count failed rating, vote and date conversions in complete messages, by column and raw value."""
    failures = [
        when(convert(col(name)).isNull(), col(name)).alias(name)
        for name, convert in CONVERSIONS.items()
    ]
    decoded = decode(messages, list(dict.fromkeys([*REQUIRED_FIELDS, *CONVERSIONS])))
    unpivoted = (
        decoded.where(is_complete())
        .select(*failures)
        .unpivot([], list(CONVERSIONS), "column_name", "raw_text")
    )
    return (
        unpivoted.where(col("raw_text").isNotNull())
        .groupBy("column_name", "raw_text")
        .count()
    )


def hourly_intake(messages: DataFrame) -> DataFrame:
    """Count received, kept and dropped messages by the UTC hour they were sent."""
    # Use epoch arithmetic because date_trunc depends on the session time zone.
    sent_micros = unix_micros("msg_time")
    hour_start = timestamp_micros(sent_micros - pmod(sent_micros, lit(3_600_000_000)))
    return (
        decode(messages, REQUIRED_FIELDS)
        .groupBy(hour_start.alias("hour_start"))
        .agg(count("*").alias("messages"), count_if(is_complete()).alias("kept"))
        .withColumn("dropped", col("messages") - col("kept"))
    )
