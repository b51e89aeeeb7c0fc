"""Helpers for starting and awaiting streaming queries.

Every job accepts a trigger ``interval``, such as ``"10 seconds"``, to run until stopped. Without one, it uses
the ``availableNow`` trigger to process all available data and then terminates.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmill.session import temporary_settings

STATE_STORE = "spark.sql.streaming.stateStore"
SMALL_STATE_PARTITIONS = 2


def create_checkpointed_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def append_to_table(
    df: DataFrame, table: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append to a Parquet table with exactly-once semantics: readers see only files committed to the sink's log."""
    return (
        create_checkpointed_writer(df, checkpoint, interval)
        .format("parquet")
        .start(table)
    )


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Limit shuffle partitions for small-state queries started in this context, as each writes a file per batch."""
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": SMALL_STATE_PARTITIONS}
    ):
        yield


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB with changelog checkpointing for queries with unbounded state started in this context.

    State is kept on disk and only changes are uploaded. Existing session settings take precedence.
    """
    defaults = {
        f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_settings(spark, missing_settings):
        yield


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails or the wait is interrupted, stop the remaining queries."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
