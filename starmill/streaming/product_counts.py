"""Per-product review counts, updated incrementally from the topic without rescanning historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from starmill.operators.messages import clean_messages
from starmill.sources.snapshots import Snapshots
from starmill.streaming.runner import create_checkpointed_writer

COUNT_COLUMNS = ("stored_count", "added_count")


def _count_by_product(reviews: DataFrame, count_column: str) -> DataFrame:
    count_exprs = [
        (count("*") if name == count_column else lit(0).cast("bigint")).alias(name)
        for name in COUNT_COLUMNS
    ]
    return reviews.groupBy("product_id").agg(*count_exprs)


class ProductCounts:
    """Product counts stored as a snapshot of totals plus one delta per subsequent micro-batch.

    Rewriting all products on every batch would soon cost far more than the batch itself. Instead, each batch writes
    a delta keyed by its batch ID, which also makes retries idempotent. Every ``fold_every`` batches, the deltas
    are compacted into a new totals snapshot, whose version is the number of batches it includes.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_every: int = 50):
        self._checkpoint = f"{folder}/checkpoint"
        self._totals = Snapshots(spark, f"{folder}/totals", keep=2)
        self._additions = Snapshots(spark, f"{folder}/additions", keep=2 * fold_every)
        self._fold_every = fold_every

    def initialise(self, reviews: DataFrame) -> None:
        """Compute the initial totals from the stored reviews, unless a snapshot already exists."""
        if not self._totals.versions():
            self._totals.write(_count_by_product(reviews, "stored_count"), 0)

    def follow(
        self, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        product_ids_df = clean_messages(messages, ["product_id"])
        return (
            create_checkpointed_writer(product_ids_df, self._checkpoint, interval)
            .foreachBatch(self._add)
            .start()
        )

    def read(self) -> DataFrame:
        """Return ``stored_count``, ``added_count`` and their sum, ``count``, for each ``product_id``."""
        return self._merged().withColumn(
            "count", col("stored_count") + col("added_count")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._additions.write(_count_by_product(batch_df, "added_count"), batch_id)
        if batch_id + 1 - self._totals.latest() >= self._fold_every:
            self._totals.write(self._merged(), batch_id + 1)

    def _merged(self) -> DataFrame:
        totals_version = self._totals.latest()
        totals_df = self._totals.read(totals_version)
        pending_batch_ids = [
            batch_id
            for batch_id in self._additions.versions()
            if batch_id >= totals_version
        ]
        if not pending_batch_ids:
            return totals_df
        combined_df = totals_df.unionByName(self._additions.read(*pending_batch_ids))
        return combined_df.groupBy("product_id").agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
        )
