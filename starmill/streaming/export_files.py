"""Ingest export files from a watched directory directly into the review table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.operators import exports
from starmill.operators.messages import to_reviews
from starmill.sources.exports import number_lines, stream_export_text
from starmill.sources.scratch import Scratch
from starmill.streaming.runner import create_checkpointed_writer

log = logging.getLogger(__name__)


def start_file_ingest(
    spark: SparkSession,
    input_dir: str,
    table: str,
    checkpoint: str,
    quarantine_dir: str | None = None,
    line_end: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each new file using its own header. Malformed lines are counted and written to ``quarantine_dir`` if set.

    Each micro-batch overwrites its own table partition, so replaying it after a crash is idempotent.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new checkpoint cannot overwrite an old one's partitions.
        partition_dir = f"batch={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        with Scratch(spark) as scratch:
            split_df = exports.split_lines(number_lines(batch_df, scratch), scratch)
            observed_df, line_counts = exports.observe_line_counts(split_df)
            to_reviews(exports.to_review_fields(observed_df)).write.mode(
                "overwrite"
            ).parquet(f"{table}/{partition_dir}")
            if skipped_count := line_counts.get.get("skipped_lines"):
                log.warning(
                    "Batch %d: skipped %d lines with a wrong field count",
                    batch_id,
                    skipped_count,
                )
                if quarantine_dir:
                    exports.skipped_lines(split_df, line_counts).write.mode(
                        "overwrite"
                    ).parquet(f"{quarantine_dir}/{partition_dir}")

    return (
        create_checkpointed_writer(
            stream_export_text(spark, input_dir, line_end), checkpoint, interval
        )
        .foreachBatch(ingest_batch)
        .start()
    )
