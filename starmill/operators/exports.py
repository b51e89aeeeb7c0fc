"""Parse the lines of tab-separated export files into review messages.

The first line of each file is a header that names its fields, so columns may differ between files. A data line is
well formed if its field count matches its file's header.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    reverse,
    size,
    transform,
    when,
)

from starmill.functions.generators import evaluate_once
from starmill.functions.json_objects import to_json_object
from starmill.functions.text import split_line
from starmill.operators.skew import join_lookup
from starmill.schemas import REVIEW_FIELDS
from starmill.sources.scratch import Scratch


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as ``header_no`` and ``header_text``."""
    if "kind" in lines.columns:
        headers = lines.where(col("kind") == "header")
        return headers.select(
            "file_name",
            col("line_no").alias("header_no"),
            col("line_text").alias("header_text"),
        )
    # Files almost always start at line 1. Checking the line numbers first lets the scan skip most of the text.
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    max_header_no = first_lines.agg(F.max("line_no")).first()[0]
    return (
        lines.where(col("line_no") <= lit(max_header_no))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("header_text"),
        )
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header's line number, field count, distinct ``names`` and field indices.

    Indices are zero-based. A duplicate name maps to its last occurrence, and a missing name to an out-of-bounds
    index. ``slots`` holds the indices of ``names``, and ``review_slots`` those of the fifteen review fields.
    """

    def get_field_index(name: Column) -> Column:
        return (size("header") - array_position(reverse("header"), name)).cast("int")

    headers = get_header_lines(lines).withColumn(
        "header", split_line(col("header_text"))
    )
    field_names = array_distinct("header")
    return headers.select(
        "file_name",
        "header_no",
        size("header").alias("expected_count"),
        field_names.alias("names"),
        transform(field_names, get_field_index).alias("slots"),
        transform(lit(list(REVIEW_FIELDS)), get_field_index).alias("review_slots"),
    )


def split_lines(
    lines: DataFrame, scratch: Scratch, headers: DataFrame | None = None
) -> DataFrame:
    """Split each line after the header into ``fields`` and join its file's row from ``parse_file_headers``."""
    headers = parse_file_headers(lines) if headers is None else headers
    with_headers = join_lookup(
        lines, headers, ["file_name"], spread_by="line_no", scratch=scratch
    )
    data_lines = with_headers.where(col("line_no") > col("header_no"))
    return data_lines.withColumn("fields", evaluate_once(split_line(col("line_text"))))


def file_number() -> Column:
    """Return a non-negative hash of the file name."""
    return F.hash("file_name").bitwiseAND(2**31 - 1)


def partition_and_sort_by_file(lines: DataFrame) -> DataFrame:
    """Repartition by ``file_number`` and sort by file and line. Pass a bounded number of lines per file."""
    return lines.repartition(file_number()).sortWithinPartitions("file_name", "line_no")


def is_well_formed() -> Column:
    return size("fields") == col("expected_count")


def line_counts() -> list[Column]:
    """Return aggregate expressions that count the total, sent and skipped lines from ``split_lines``."""
    return [
        count("*").alias("data_lines"),
        count_if(is_well_formed()).alias("sent_lines"),
        count_if(~is_well_formed()).alias("skipped_lines"),
    ]


def observe_line_counts(parsed: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports ``line_counts`` after the write. Retried tasks are counted only once."""
    observation = Observation()
    is_unmarked = col("kind") != "odd" if "kind" in parsed.columns else lit(True)
    unmarked_count = count_if(~is_well_formed() & is_unmarked).alias("unmarked_lines")
    return parsed.observe(observation, *line_counts(), unmarked_count), observation


def skipped_lines(parsed: DataFrame, observation: Observation) -> DataFrame:
    """Return the ``malformed_lines``, scanning only lines of kind 'odd' if none were observed elsewhere."""
    return malformed_lines(
        parsed
        if observation.get["unmarked_lines"]
        else parsed.where(col("kind") == "odd")
    )


def to_messages(parsed: DataFrame) -> DataFrame:
    """Serialize each well-formed line as a UTF-8 JSON object mapping every header name to its raw value."""
    values = when(size("names") == col("expected_count"), col("fields")).otherwise(
        transform("slots", lambda index: get("fields", index))
    )
    message = to_json_object(col("names"), values).cast("binary")
    return parsed.where(is_well_formed()).select(
        "file_name", "line_no", message.alias("msg_value")
    )


def to_review_fields(parsed: DataFrame) -> DataFrame:
    """Extract the review fields of each well-formed line as strings. Fields missing from the header are null."""
    fields = [
        get("fields", col("review_slots")[i]).alias(name)
        for i, name in enumerate(REVIEW_FIELDS)
    ]
    return parsed.where(is_well_formed()).select("file_name", *fields)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines whose field count does not match the header, with their original text."""
    return parsed.where(~is_well_formed()).select(
        "file_name",
        "line_no",
        size("fields").alias("field_count"),
        "expected_count",
        "line_text",
    )


def load_summary(lines: DataFrame) -> DataFrame:
    """Report, per file, how many lines would be sent or skipped and which review fields the header is missing."""
    # Pre-aggregate by field count so the join handles only a few rows per file, regardless of file size.
    field_counts = lines.groupBy(
        "file_name", size(split_line(col("line_text"))).alias("field_count")
    ).count()
    missing_fields = array_join(array_except(lit(sorted(REVIEW_FIELDS)), "names"), ",")
    headers = parse_file_headers(lines).select(
        "file_name",
        col("expected_count").alias("header_fields"),
        missing_fields.alias("missing_fields"),
    )
    # Subtract the header line, which is included in the counts and always has the expected field count.
    data_lines = F.sum("count") - 1
    sent_lines = (
        F.sum(when(col("field_count") == col("header_fields"), col("count"))) - 1
    )
    return (
        field_counts.join(headers, "file_name")
        .groupBy("file_name", "header_fields", "missing_fields")
        .agg(
            data_lines.alias("data_lines"),
            sent_lines.alias("sent_lines"),
            (data_lines - sent_lines).alias("skipped_lines"),
        )
        .select(
            "file_name",
            "header_fields",
            "data_lines",
            "sent_lines",
            "skipped_lines",
            "missing_fields",
        )
    )
