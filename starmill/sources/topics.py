"""The review topic, backed by either Kafka or a directory of Parquet files.

Both backends return ``msg_partition``, ``msg_offset``, ``msg_time``, ``msg_value`` and their address as ``msg_topic``,
and both accept ``file_name``, ``line_no`` and ``msg_value``, so jobs are backend-agnostic. If ``wants_file_order``
is set, each file's lines are sent in order to a single partition, which requires a shuffle.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starmill.errors import ConfigurationError
from starmill.operators.exports import file_number
from starmill.operators.skew import broadcast_if_small
from starmill.schemas import REVIEW_MESSAGES
from starmill.sources import files
from starmill.sources.snapshots import Snapshots
from starmill.sources.tables import BATCH_BYTES, stream_table

TOPIC_SETTING = "spark.starmill.topic"
# Compress, require acks from all replicas and retry three times. A single in-flight request preserves ordering.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, for deployments without a broker and for replaying a dump."""

    path: str
    batch_bytes: int = BATCH_BYTES
    wants_file_order: bool = False
    compression: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        files.require_path(spark, self.path, "the topic")
        return self._named(spark.read.schema(REVIEW_MESSAGES).parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        files.require_path(spark, self.path, "the topic")
        return self._named(
            stream_table(spark, self.path, REVIEW_MESSAGES, self.batch_bytes)
        )

    def stream_from(
        self, spark: SparkSession, start_time: datetime | None, checkpoint: str
    ) -> DataFrame:
        """Stream each partition from its first message sent at or after ``start_time``, skipping the backlog.

        If ``start_time`` is None or no such message exists, the partition starts at its end offset. Starting offsets
        are persisted in ``checkpoint`` on the first run; restarts ignore ``start_time``.
        """
        starting_offsets = Snapshots(spark, f"{checkpoint}/starting_offsets")
        if not starting_offsets.versions():
            offset_for_time = F.min(
                when(col("msg_time") >= lit(start_time), col("msg_offset"))
            )
            first_offset = coalesce(offset_for_time, F.max("msg_offset") + 1).alias(
                "first_offset"
            )
            starting_offsets.write(
                self.read(spark).groupBy("msg_partition").agg(first_offset)
            )
        joined_df = self.stream(spark).join(
            broadcast_if_small(starting_offsets.read()), "msg_partition", "left"
        )
        # Partitions added after the first run have no backlog to skip.
        is_in_range = col("first_offset").isNull() | (
            col("msg_offset") >= col("first_offset")
        )
        return joined_df.where(is_in_range).drop("first_offset")

    def send(self, messages: DataFrame) -> None:
        """Append messages after the highest offset, with one partition per task (per file if ``wants_file_order``)."""
        spark = messages.sparkSession
        first_offset = 0
        if files.exists(spark, self.path):
            first_offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
        task_row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records = messages.select(
            (file_number() if self.wants_file_order else spark_partition_id()).alias(
                "msg_partition"
            ),
            (task_row_index + first_offset).alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "msg_value",
            "file_name",
            "line_no",
        )
        records.write.parquet(self.path, mode="append", compression=self.compression)

    def _named(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "msg_topic", lit(files.qualify_path(messages.sparkSession, self.path))
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Writes distribute files across the topic's first ``partitions`` partitions; reads consume all partitions.
    """

    brokers: str
    name: str
    partitions: int = 1
    batch_messages: int = 500_000_000
    wants_file_order: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return self._consume(
            spark.read, startingOffsets="earliest", endingOffsets="latest"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._consume(
            spark.readStream,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.batch_messages,
        )

    def stream_from(
        self, spark: SparkSession, start_time: datetime | None, checkpoint: str
    ) -> DataFrame:
        """See ``FolderTopic.stream_from``. The Kafka connector checkpoints the starting offsets itself."""
        start_options = {"startingOffsets": "latest"}
        if start_time is not None:
            start_options = {
                "startingTimestamp": int(start_time.timestamp() * 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return self._consume(
            spark.readStream, **start_options, maxOffsetsPerTrigger=self.batch_messages
        )

    def send(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery: a retried task resends its lines."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }
        to_producer_records(messages, self.partitions).write.format("kafka").options(
            **options
        ).save()

    def _consume(self, reader, **options) -> DataFrame:
        options |= {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        records = reader.format("kafka").options(**options).load()
        messages = records.select("partition", "offset", "timestamp", "value").toDF(
            *REVIEW_MESSAGES.names
        )
        return messages.withColumn("msg_topic", lit(f"kafka:{self.name}"))


def to_producer_records(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Build keyless Kafka records, partitioned by source file, with the file name and line number as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("file_name", "line_no")
    ]
    partition = (file_number() % num_partitions).alias("partition")
    return messages.select(
        col("msg_value").alias("value"), array(*headers).alias("headers"), partition
    )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return the topic at ``kafka://host:port[,host:port]/name[?partitions=N]``; any other address is a directory."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    topic_name = url.path.strip("/")
    num_partitions = parse_qs(url.query).get("partitions", ["1"])[-1]
    if (
        not url.netloc
        or not topic_name
        or not num_partitions.isdecimal()
        or not int(num_partitions)
    ):
        raise ConfigurationError(
            f"Expected kafka://host:port/topic[?partitions=N], got {address}"
        )
    return KafkaTopic(url.netloc, topic_name, int(num_partitions))


def get_configured_topic(spark: SparkSession, fallback_dir: str) -> Topic:
    """Return the topic set in ``spark.starmill.topic``, or ``fallback_dir`` if unset, with file ordering enabled."""
    topic = open_topic(spark.conf.get(TOPIC_SETTING, None) or fallback_dir)
    return (
        topic
        if isinstance(topic, KafkaTopic)
        else replace(topic, wants_file_order=True, compression="gzip")
    )
