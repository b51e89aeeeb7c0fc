"""Joins, row expansion and deduplication for data with skewed keys."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
)

from starmill.sources.scratch import Scratch

BROADCAST_SETTING = "spark.starmill.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Per-value memory overhead in a broadcast hash table.
VALUE_OVERHEAD_BYTES = 16
# Maximum number of tasks a single key is spread across in a salted join.
NUM_SALT_BUCKETS = 256
# Maximum number of copies of a row emitted per slice.
SLICE_ROWS = 100_000


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the uncompressed size of ``df`` is within the session's ``spark.starmill.maxBroadcastBytes``.

    The size is computed by scanning the rows. File sizes are unreliable because repeated values compress heavily.
    """
    lengths = [
        coalesce(octet_length(col(name).cast("string")), lit(0)) for name in df.columns
    ]
    size_bytes = df.agg(
        F.sum(sum(length + VALUE_OVERHEAD_BYTES for length in lengths))
    ).first()[0]
    return (size_bytes or 0) <= max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` allows it, and a sort-merge join otherwise."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    scratch: Scratch,
) -> DataFrame:
    """Inner join a large, skewed DataFrame to a lookup table with one row per join key.

    The lookup is materialized once and its size checked. A small lookup is broadcast to avoid shuffling ``df``.
    Otherwise the join is salted with a hash of the ``spread_by`` column to spread each key across tasks.
    """
    lookup = scratch.keep(lookup)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(join_keys))
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("shuffle_hash"), [*join_keys, "salt"]).drop(
        "salt"
    )


def repeat_rows(
    df: DataFrame, count_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Invert a ``groupBy().count()``: repeat each row by its ``count_col`` value and drop that column.

    Counts above ``slice_rows`` are first split into slices, which are repartitioned across the cluster.
    """
    copies = col(count_col)
    slice_start = explode(
        sequence(lit(0).cast("bigint"), copies - 1, lit(slice_rows).cast("bigint"))
    )
    # Set the partition count explicitly so AQE does not coalesce the slices, which are tiny until exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = (
        df.where(copies > slice_rows)
        .withColumn("slice_start", slice_start)
        .repartition(num_partitions, *df.columns, "slice_start")
        .withColumn(count_col, least(copies - col("slice_start"), lit(slice_rows)))
        .drop("slice_start")
    )
    all_slices = df.where(copies.between(1, slice_rows)).unionByName(slices)
    return all_slices.withColumn(
        count_col, explode(array_repeat(lit(True), copies.cast("int")))
    ).drop(count_col)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch (10,000 rows by default), without a shuffle.

    This provides the map-side combine that streaming deduplication lacks, reducing a hot key to one row per batch.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate, df.schema)
