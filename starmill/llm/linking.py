"""Turn candidate buckets into verified edges between similar sets, without enumerating each bucket's pairs.

The edges yield the same connected components as verifying every pair in every bucket:

1. Overlapping buckets are merged into a neighbourhood, so that a document is shuffled roughly once rather than
   once per bucket.
2. Each task links one block of a neighbourhood, skipping pairs that are already connected. A large neighbourhood
   is split into many blocks, and its most central document is replicated to all of them as the anchor.
3. Across blocks, only pairs with an unanchored document (one not connected to the anchor) still need checking.
   Documents with too many unique elements provably have no match. The rest are compared in tiles of two blocks.

Steps 1 and 2 are linear. Step 3 is O(unanchored documents * neighbourhood size), in tasks of bounded size.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmill.llm.arrays import Ragged
from starmill.llm.joins import (
    group_by_round_robin,
    estimate_write_partitions,
    with_group_aggregates,
)
from starmill.llm.workers import ship_package
from starmill.operators.skew import broadcast_if_small
from starmill.sources.scratch import Scratch

DOCS_PER_BLOCK = 128
# A document occupies one block slot per this many elements, which bounds task memory.
_ELEMENTS_PER_SLOT = 10_000
# Tile blocks hold this many times more documents, because each block is replicated once per other block.
_TILE_FACTOR = 2
# Maximum number of blocks one task replicates an anchor to. Above this, a shuffle distributes the replication.
_BLOCKS_PER_FAN = 4096

CandidateFilter = Callable[[int, np.ndarray], np.ndarray]


class JaccardMatcher(Protocol):
    """Match criterion: two documents match if their sets have a Jaccard similarity of at least ``percent``."""

    percent: int

    def load(self, contents: pa.Array) -> tuple[Ragged, CandidateFilter]:
        """Return a block's sets and a filter that narrows a row's candidates to likely matches, best first."""


def link_buckets(
    members: DataFrame,
    contents: DataFrame,
    matcher: JaccardMatcher,
    scratch: Scratch,
    block_docs: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Build edges ``(id, other)`` from ``members`` ``(bucket, id, size)`` and ``contents`` ``(id, content)``.

    ``size`` is the cardinality of the document's set, which must not be empty. ``members`` is read twice.
    """
    ship_package(members.sparkSession)
    assignments = scratch.keep(_assign_neighbourhoods(members, scratch, block_docs))
    candidate_docs = contents.join(
        broadcast_if_small(assignments.select("id")), "id", "left_semi"
    ).distinct()
    max_blocks = assignments.agg(F.max("blocks")).first()[0] or 0
    linked = scratch.keep(
        _link_within_blocks(
            _assign_blocks(assignments.join(candidate_docs, "id"), max_blocks), matcher
        )
    )
    edges = linked.select("id", col("root").alias("other"))

    multi_block_docs = linked.where(col("content").isNotNull())
    if multi_block_docs.where(~col("anchored")).isEmpty():
        return edges
    tile_candidates = scratch.keep(
        _prune_by_overlap_bound(multi_block_docs, matcher.percent)
    )
    return edges.unionByName(
        _link_tiles(tile_candidates, matcher, block_docs * _TILE_FACTOR)
    )


def _assign_neighbourhoods(
    members: DataFrame, scratch: Scratch, block_docs: int
) -> DataFrame:
    """Return one row per document and neighbourhood, keyed by the minimum id within two bucket hops."""
    bucket_aggs = [F.min("id").alias("pivot"), F.count("*").alias("company")]
    collisions = with_group_aggregates(
        members, ["bucket"], bucket_aggs, "id", having=col("company") > 1
    )
    doc_aggs = [F.sum("company").alias("company"), F.min("size").alias("size")]
    doc_pivots = collisions.repartition("id").groupBy("id", "pivot").agg(*doc_aggs)
    with_min_pivot = scratch.keep(
        doc_pivots.withColumn("home", F.min("pivot").over(Window.partitionBy("id")))
    )
    grouped = with_group_aggregates(
        with_min_pivot, ["pivot"], [F.min("home").alias("group")], "id"
    )
    num_partitions = estimate_write_partitions(with_min_pivot.count())
    assignments = scratch.keep(
        grouped.groupBy("group", "id").agg(*doc_aggs).coalesce(num_partitions)
    )
    group_aggs = [
        _count_required_blocks(lit(True), block_docs).alias("blocks"),
        F.max(struct("company", "id"))["id"].alias("anchor"),
        F.min("size").alias("least_size"),
    ]
    return (
        with_group_aggregates(assignments, ["group"], group_aggs, "id")
        .drop("company", "size")
        .coalesce(num_partitions)
    )


def _assign_blocks(docs: DataFrame, max_blocks: int) -> DataFrame:
    """Assign each document a ``block`` and replicate the anchor: first per range of blocks, then to each block."""
    is_anchor = col("id") == col("anchor")
    num_blocks = col("blocks")
    range_starts = sequence(lit(0), num_blocks - 1, lit(_BLOCKS_PER_FAN))
    first_blocks = when(is_anchor, range_starts).otherwise(
        array(pmod("item", num_blocks))
    )
    exploded = docs.withColumn("item", xxhash64("id", "content")).withColumn(
        "first", explode(first_blocks)
    )
    if max_blocks > _BLOCKS_PER_FAN:
        exploded = exploded.repartition("group", "first")
    last_block = when(
        is_anchor, least(col("first") + _BLOCKS_PER_FAN, num_blocks) - 1
    ).otherwise(col("first"))
    return exploded.withColumn("block", explode(sequence("first", last_block))).drop(
        "first"
    )


def _link_within_blocks(docs: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Label each document with its block-local component ``root``, adding step 3's inputs for multi-block groups."""

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        anchor = block["anchor"][0].as_py()
        sets, candidate_filter = matcher.load(block["content"].combine_chunks())
        labels = _label_components(
            sets,
            candidate_filter,
            matcher.percent,
            ids.copy(),
            np.arange(1, len(ids) + 1),
        )
        is_anchored = np.isin(labels, labels[ids == anchor])
        is_tile_input = (block["blocks"].to_numpy() > 1) & (
            (ids != anchor) | (block["block"].to_numpy() == 0)
        )
        results = {
            "root": np.where(is_anchored, anchor, labels),
            "anchored": is_anchored,
            "size": sets.sizes(),
            "elements": _summarize_element_occurrences(
                sets.where(is_tile_input[sets.owners()])
            ).to_arrow(),
            "content": block["content"].take(
                pa.array(np.arange(len(ids)), mask=~is_tile_input)
            ),
        }
        return pa.table(
            {name: block[name] for name in ("group", "id", "item", "least_size")}
            | results
        )

    content_type = docs.schema["content"].dataType.simpleString()
    schema = (
        "group long, id long, item long, least_size long, root long, anchored boolean, size long, "
        f"elements array<long>, content {content_type}"
    )
    return group_by_round_robin(
        docs, F.hash("group") + col("block"), "group", "block"
    ).applyInArrow(link_block, schema)


def _summarize_element_occurrences(sets: Ragged) -> Ragged:
    """List each element under the first set that contains it: once if it is unique to that set, otherwise twice."""
    elements, first_indices, counts = np.unique(
        sets.values, return_index=True, return_counts=True
    )
    repeats = np.minimum(counts, 2)
    return Ragged.gather(
        np.repeat(elements, repeats),
        np.repeat(sets.owners()[first_indices], repeats),
        len(sets),
    )


def _prune_by_overlap_bound(split: DataFrame, percent: int) -> DataFrame:
    """Drop documents that cannot reach the threshold even if a candidate shares all their non-unique elements."""
    elements = split.select("group", "item", explode("elements").alias("element"))
    element_counts = elements.groupBy("group", "element").agg(
        F.count("*").alias("holders"), F.min("item").alias("item")
    )
    unique_counts = (
        element_counts.where(col("holders") == 1)
        .groupBy("group", "item")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    min_union = col("size") + greatest(col("least_size") - max_overlap, lit(0))
    candidates = split.join(unique_counts, ["group", "item"], "left").where(
        100 * max_overlap >= percent * min_union
    )
    return candidates.select("group", "item", "root", "anchored", "size", "content")


def _link_tiles(
    candidates: DataFrame, matcher: JaccardMatcher, block_docs: int
) -> DataFrame:
    """Build edges between roots. Unanchored documents fill a group's first blocks, each compared with every block."""
    block_count_aggs = [
        _count_required_blocks(~col("anchored"), block_docs).alias("open"),
        _count_required_blocks(col("anchored"), block_docs).alias("settled"),
    ]
    with_counts = with_group_aggregates(
        candidates, ["group"], block_count_aggs, "item", having=col("open") > 0
    )
    block = when(col("anchored"), col("open") + pmod("item", "settled")).otherwise(
        pmod("item", "open")
    )
    num_paired_blocks = col("open") + when(col("anchored"), 0).otherwise(col("settled"))
    replicated = with_counts.withColumn("block", block).withColumn(
        "partner", explode(_index_range(num_paired_blocks))
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        roots = tile["root"].to_numpy()
        blocks = tile["block"].to_numpy()
        is_diagonal = tile["low"][0] == tile["high"][0]
        candidate_starts = (
            np.arange(1, len(roots) + 1)
            if is_diagonal
            else np.searchsorted(blocks, blocks, side="right")
        )
        sets, candidate_filter = matcher.load(tile["content"].combine_chunks())
        labels = _label_components(
            sets, candidate_filter, matcher.percent, roots.copy(), candidate_starts
        )
        edges = np.unique(np.stack([roots, labels])[:, roots != labels], axis=1)
        return pa.table({"id": edges[0], "other": edges[1]})

    return tiles.groupBy("group", "low", "high").applyInArrow(
        link_tile, "id long, other long"
    )


def _count_required_blocks(condition: Column, block_docs: int) -> Column:
    slots = when(
        condition, least(ceil(col("size") / _ELEMENTS_PER_SLOT), lit(block_docs))
    ).otherwise(0)
    return ceil(F.sum(slots) / block_docs)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _label_components(
    sets: Ragged,
    candidate_filter: CandidateFilter,
    percent: int,
    labels: np.ndarray,
    candidate_starts: np.ndarray,
) -> np.ndarray:
    """Propagate the minimum label over verified pairs. Row ``i`` is compared with rows ``candidate_starts[i]`` on."""
    encoded_sets = Ragged(
        pa.array(sets.values).dictionary_encode().indices.to_numpy(), sets.bounds
    )
    sizes = sets.sizes()
    last_seen_row = np.full(len(sets.values), -1, np.int32)
    for row, start in enumerate(candidate_starts):
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if not len(candidates):
            continue
        last_seen_row[encoded_sets[row]] = row
        for candidate in candidate_filter(row, candidates):
            if labels[candidate] != labels[row]:
                overlap = np.count_nonzero(
                    last_seen_row.take(encoded_sets[candidate]) == row
                )
                if 100 * overlap >= percent * (sizes[row] + sizes[candidate] - overlap):
                    min_label, max_label = sorted((labels[row], labels[candidate]))
                    labels[labels == max_label] = min_label
    return labels
