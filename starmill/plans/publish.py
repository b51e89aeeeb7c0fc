"""Publish export files as messages to the review topic."""

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from starmill.operators import exports
from starmill.sources import files
from starmill.sources.exports import read_export_lines
from starmill.sources.scratch import Scratch
from starmill.sources.topics import Topic

log = logging.getLogger(__name__)

# Maximum number of lines per file that a task sorts and sends at a time.
LINES_PER_CHUNK = 1_000_000
CHECKPOINT_SCHEMA = "file_name string, sent_through bigint"
_END_OF_FILE = 2**63 - 1


@dataclass(frozen=True)
class PublishResult:
    """Line counts for a publish run, excluding headers."""

    data_lines: int = 0
    sent_lines: int = 0
    skipped_lines: int = 0


def publish_exports(
    spark: SparkSession,
    source: str,
    topic: Topic,
    quarantine: str | None = None,
    ledger: str | None = None,
    stretch_lines: int = LINES_PER_CHUNK,
) -> PublishResult:
    """Send one message per well-formed line. Malformed lines are counted and appended to ``quarantine``.

    If the topic requires file order, it is preserved for files of any size: each batch holds one chunk of every
    file and is acknowledged before the next is sent. After each batch, the checkpoint table ``ledger`` records
    progress by file name, so later calls skip lines already sent. After a crash, only the in-flight batch is resent.
    """
    totals = Counter()
    with Scratch(spark) as scratch:
        lines = read_export_lines(spark, source, scratch)
        headers = _skip_sent_lines(exports.parse_file_headers(lines), ledger)
        batches = (
            _iter_line_batches(lines, stretch_lines, scratch)
            if topic.wants_file_order
            else [(lines, _END_OF_FILE)]
        )
        if ledger or topic.wants_file_order:
            headers = scratch.keep(headers)
        for batch, last_line_no in batches:
            totals.update(
                _publish_batch(
                    exports.split_lines(batch, scratch, headers), topic, quarantine
                )
            )
            if ledger:
                progress = headers.select(
                    "file_name", lit(last_line_no).cast("bigint").alias("sent_through")
                )
                progress.write.mode("append").parquet(ledger)
    if totals["skipped_lines"]:
        log.warning(
            "Skipped %d lines with a wrong field count", totals["skipped_lines"]
        )
    log.info("Sent %d messages", totals["sent_lines"])
    return PublishResult(
        totals["data_lines"], totals["sent_lines"], totals["skipped_lines"]
    )


def _skip_sent_lines(headers: DataFrame, checkpoint_path: str | None) -> DataFrame:
    """Advance each file's ``header_no`` to its last checkpointed line, so lines already sent are skipped."""
    spark = headers.sparkSession
    if not checkpoint_path or not files.exists(spark, checkpoint_path):
        return headers
    checkpoints = spark.read.schema(CHECKPOINT_SCHEMA).parquet(checkpoint_path)
    last_sent = checkpoints.groupBy("file_name").agg(
        F.max("sent_through").alias("sent_through")
    )
    updated = headers.join(last_sent, "file_name", "left").withColumn(
        "header_no", greatest("header_no", "sent_through")
    )
    return updated.drop("sent_through")


def _iter_line_batches(
    lines: DataFrame, stretch_lines: int, scratch: Scratch
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``(batch, last_line_no)`` in line order, where the nth batch holds the nth chunk of every file."""
    staged = lines.withColumn("wave", expr(f"line_no div {stretch_lines:d}"))
    batch_ids = sorted(
        batch_id for (batch_id,) in staged.select("wave").distinct().collect()
    ) or [0]
    if len(batch_ids) > 1:
        staged = scratch.keep(staged, partition_by="wave")
    for batch_id in batch_ids:
        last_line_no = (
            _END_OF_FILE
            if batch_id == batch_ids[-1]
            else batch_id * stretch_lines + (stretch_lines - 1) * (batch_id >= 0)
        )
        yield staged.where(col("wave") == batch_id), last_line_no


def _publish_batch(
    batch: DataFrame, topic: Topic, quarantine: str | None
) -> dict[str, int]:
    observed, counts = exports.observe_line_counts(
        exports.partition_and_sort_by_file(batch) if topic.wants_file_order else batch
    )
    topic.send(exports.to_messages(observed))
    if quarantine and counts.get.get("skipped_lines"):
        exports.skipped_lines(batch, counts).write.mode("append").parquet(quarantine)
    return counts.get
