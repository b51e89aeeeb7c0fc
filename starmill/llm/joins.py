"""Skew-resistant joins that work with or without adaptive query execution.

Rows are salted, and the other side is replicated only for the salt values that occur for each key. A rare key
therefore costs one row, while a hot key is spread over up to ``NUM_SALT_BUCKETS`` tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starmill.llm.columns import let, unique_column_name
from starmill.operators.skew import is_broadcastable
from starmill.sources.scratch import Scratch

NUM_SALT_BUCKETS = 1024
ROW_KEY = ("row_id", "text_hash")
_NARROW_ROWS_PER_TASK = 250_000


def estimate_write_partitions(num_rows: int) -> int:
    """Return a partition count for writing narrow rows. Using the shuffle partition count would create tiny files."""
    return num_rows // _NARROW_ROWS_PER_TASK + 1


def group_by_round_robin(df: DataFrame, group_index: Column, *keys: str) -> GroupedData:
    """Group by ``keys``, partitioning round-robin by ``group_index``. Hashing would distribute groups unevenly."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned = df.withColumn("task", pmod(group_index, lit(num_partitions)).cast("int"))
    return assigned.repartitionById(num_partitions, "task").groupBy(*keys, "task")


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row, like a window function but without moving a whole group to one task.

    Groups whose aggregates fail ``having`` are dropped. ``df`` is read twice, and its keys must not be null.
    """
    salted = _add_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    if having is not None:
        groups = groups.where(having)
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    scratch: Scratch,
) -> DataFrame:
    """Inner join a lookup table with unique keys. Broadcast it if its measured size allows, otherwise salt the join."""
    lookup = scratch.keep(lookup)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys))
    salted = _add_salt(df, spread_by)
    replicated_lookup = (
        salted.select(*keys, "salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "salt"]).drop("salt")


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which distinguish documents even with duplicate ids. Null ids sort last."""
    row_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [row_id.alias("row_id"), xxhash64("text").alias("text_hash")]


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    scratch: Scratch,
    compact_fn: Callable[[Column], Column] | None = None,
) -> tuple[DataFrame, str]:
    """Add a column of each document's sorted, distinct findings (null if none). Return the result and column name.

    ``findings`` must have the ``ROW_KEY`` columns and ``finding``. ``compact_fn`` optionally shortens each array.
    Document text is not shuffled as long as the aggregated findings are small enough to broadcast.
    """
    findings_col = unique_column_name(docs, "findings")
    items = sort_array(collect_set("finding"))
    items = let(items, compact_fn) if compact_fn else items
    aggregated = scratch.keep(findings.groupBy(*ROW_KEY).agg(items.alias("items")))
    packed = aggregated.select(struct(*aggregated.columns).alias(findings_col))
    join_condition = [
        key == col(findings_col)[field]
        for key, field in zip(row_key_columns(), ROW_KEY)
    ]
    joined = docs.join(
        packed.hint("broadcast" if is_broadcastable(aggregated) else "merge"),
        join_condition,
        "left",
    )
    return joined.withColumn(findings_col, col(findings_col)["items"]), findings_col
