"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
high-degree nodes are distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from starmill.functions.generators import explode_rows
from starmill.llm.joins import estimate_write_partitions, with_group_aggregates
from starmill.sources.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges ``(id, other)``, return each ``id`` with its ``component_id``, the smallest id reachable from it.

    The smallest id of each component is omitted. Every step is materialized to ``scratch`` to truncate the lineage.
    """
    oriented_edges = links.select(
        greatest("id", "other").alias("id"), least("id", "other").alias("other")
    )
    links = scratch.keep(oriented_edges.where(col("id") != col("other")).distinct())
    num_partitions = estimate_write_partitions(links.count())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links = scratch.keep(step(links).coalesce(num_partitions))
    return links.withColumnRenamed("other", "component_id")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    src, dst = col("id"), col("other")
    return links.select(
        explode_rows([{"id": src, "other": dst}, {"id": dst, "other": src}])
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(links)
        .groupBy("id")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.where((col("least") < col("id")) & (col("degree") > 1)).isEmpty()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return with_group_aggregates(
        links, ["id"], [F.min("other").alias("least")], spread_by="other"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(_symmetrize_edges(links)).where(
        col("other") > col("id")
    )
    return ascending_edges.select(
        col("other").alias("id"), least("id", "least").alias("other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_src = when(col("other") == col("least"), col("id")).otherwise(col("other"))
    return (
        _with_min_neighbour(links)
        .select(new_src.alias("id"), col("least").alias("other"))
        .distinct()
    )
