"""Ingest a stream of messages into the review table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.text import fingerprint
from starmill.operators.messages import clean_messages, lineage_columns
from starmill.operators.skew import deduplicate_within_batches
from starmill.schemas import REVIEW_COLUMNS
from starmill.streaming.monitors import start_rating_counts
from starmill.streaming.runner import append_to_table, large_state


def _clean_reviews(messages: DataFrame) -> DataFrame:
    return clean_messages(messages, [*REVIEW_COLUMNS, *lineage_columns(messages)])


def start_ingest(
    messages: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append one typed row per complete message. The query is stateless and needs no shuffle."""
    return append_to_table(_clean_reviews(messages), table, checkpoint, interval)


def start_distinct_ingest(
    messages: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated typed reviews, dropping duplicates no matter how late they arrive.

    The state store holds only a digest per review. Streaming ``dropDuplicates`` runs after the shuffle, so rows are
    partially deduplicated first; otherwise a producer that keeps resending one message would overload a single task.
    """
    reviews = _clean_reviews(messages).withColumn("digest", fingerprint(REVIEW_COLUMNS))
    deduplicated_df = (
        deduplicate_within_batches(reviews, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with large_state(messages.sparkSession):
        return append_to_table(deduplicated_df, table, checkpoint, interval)


def start_monitored_ingest(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    counts_dir: str,
    interval: str | None = None,
    distinct: bool = False,
) -> list[StreamingQuery]:
    """Start the ingest query and a monitor of counts per rating on the same source. Both resume after a restart."""
    ingest_query = (start_distinct_ingest if distinct else start_ingest)(
        messages, table, checkpoint, interval
    )
    try:
        return [ingest_query, start_rating_counts(messages, counts_dir, interval)]
    except Exception:
        ingest_query.stop()
        raise
