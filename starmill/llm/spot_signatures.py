"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a common word (the anchor) plus the chain of content words that follows it. Anchors are frequent in
running text and rare in menus and lists, so the signature set characterizes a document's prose. Similar sets must have
similar sizes, so sets are partitioned by size and Jaccard comparisons are pruned using that bound.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    row_number,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starmill.errors import ConfigurationError
from starmill.llm.arrays import WHITESPACE, Ragged, hash_words, mix64
from starmill.llm.columns import let, unique_column_name
from starmill.llm.components import connected_components
from starmill.llm.joins import with_group_aggregates
from starmill.llm.linking import DOCS_PER_BLOCK, CandidateFilter, link_buckets
from starmill.llm.stop_words import ANCHOR_WORDS, STOP_WORDS
from starmill.llm.workers import apply_text_udf
from starmill.sources.scratch import Scratch

MATCH_THRESHOLD_PERCENT = 70

_SEPARATORS = WHITESPACE + string.punctuation.encode()


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature extraction settings. Text is split on ASCII whitespace and punctuation, and A-Z are lowercased.

    A chain takes every ``distance``-th non-stop word until it has ``chain_words`` words or the text ends.
    If the preceding ``max_gap`` words contain no anchor, every word starts a chain, so lists, very short texts and
    other languages still get a fingerprint.
    """

    anchors: Sequence[str] = ANCHOR_WORDS
    stop_words: Sequence[str] = STOP_WORDS
    chain_words: int = 2
    distance: int = 1
    max_gap: int = 32

    def signatures(self, text: Column | str = "text") -> Column:
        """Return a text's distinct signatures as 64-bit hashes in deterministic order (empty if it has no words)."""
        return apply_text_udf(self._of_texts, "array<long>", text)

    def _of_texts(self, texts: pa.Array) -> pa.ListArray:
        words = hash_words(texts, _SEPARATORS)
        positions = np.arange(len(words.values))
        doc_indices = words.owners()
        is_anchor = _is_in_word_list(words.values, self.anchors)
        last_anchor = np.maximum.accumulate(np.where(is_anchor, positions, -1))
        is_chain_start = is_anchor | (
            last_anchor
            < np.maximum(positions - self.max_gap, words.bounds[doc_indices])
        )

        is_content = ~is_anchor & ~_is_in_word_list(words.values, self.stop_words)
        content_words = words.where(is_content)
        start_words = words.where(is_chain_start)
        next_content_indices = np.cumsum(is_content)[is_chain_start]
        doc_ends = content_words.bounds[doc_indices[is_chain_start] + 1]
        padded_content = np.append(content_words.values, np.uint64(0))
        hashes = start_words.values
        for step in range(1, self.chain_words + 1):
            chain_indices = next_content_indices + step * self.distance - 1
            hashes = (
                mix64(hashes)
                ^ padded_content[np.where(chain_indices < doc_ends, chain_indices, -1)]
            )
        return Ragged(hashes, start_words.bounds).as_sets().to_arrow()


def fingerprint(signatures: Column) -> Column:
    """Encode signatures as a single string, with 16 hex digits per signature."""
    return lower(
        concat_ws(
            "", transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0"))
        )
    )


def length_partition(size: Column, threshold_percent: int) -> Column:
    """Map a set size to its partition. Sets that meet the similarity threshold get the same or adjacent partitions."""
    if not 0 < threshold_percent <= 100:
        raise ConfigurationError(
            f"A similarity must be from 1 to 100 percent, not {threshold_percent}"
        )
    # Widen partitions slightly so rounding errors cannot put a matching pair two partitions apart.
    return floor(log(greatest(size, lit(1))) / math.log(100.5 / threshold_percent))


def jaccard_similarity(
    left: Column, right: Column, threshold_percent: int = 1
) -> Column:
    """Return the Jaccard similarity of two signature columns, or 1 if both are empty.

    Short-circuits to 0 without comparing the sets if their sizes alone rule out reaching ``threshold_percent``.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    in_distant_partitions = (
        length_partition(max_size, threshold_percent)
        - length_partition(min_size, threshold_percent)
        > 1
    )
    jaccard = let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        when(max_size == 0, 1.0)
        .when(
            in_distant_partitions | (min_size / max_size < threshold_percent / 100), 0.0
        )
        .otherwise(jaccard)
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    config: SpotSignatureConfig = SpotSignatureConfig(),
    threshold_percent: int = 1,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and, for each of ``other_cols``, its fingerprint and similarity to ``text``.

    These are named ``<column>_fingerprint`` and ``near_<column>`` (see ``jaccard_similarity``). Requires no shuffle.
    """
    signatures_col = unique_column_name(df, "signatures")
    with_signatures = df.withColumn(
        signatures_col,
        struct(
            *[config.signatures(name).alias(name) for name in ("text", *other_cols)]
        ),
    )
    signature_sets = col(signatures_col)
    output_columns = {"fingerprint": fingerprint(signature_sets["text"])}
    for name in other_cols:
        output_columns[f"{name}_fingerprint"] = fingerprint(signature_sets[name])
        output_columns[f"near_{name}"] = jaccard_similarity(
            signature_sets["text"], signature_sets[name], threshold_percent
        )
    return with_signatures.withColumns(output_columns).drop(signatures_col)


def group_similar_documents(
    docs: DataFrame,
    scratch: Scratch,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    threshold_percent: int = MATCH_THRESHOLD_PERCENT,
    block_docs: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return only ``doc_id``, ``n_signatures`` and ``group_id`` (the smallest ID in the connected component) per row.

    Documents match if their Jaccard similarity is at least ``threshold_percent``, with no false negatives. A text with
    no words matches nothing. Rows with the same ID count as one document, and rows with a null ID have no group.
    """
    doc_signatures = docs.select(
        col("doc_id").cast("long").alias("id"), config.signatures().alias("content")
    )
    digest = unhex(md5(fingerprint(col("content"))))
    signature_sets = scratch.keep(
        doc_signatures.withColumns(
            {"size": F.size("content").cast("long"), "digest": digest}
        )
    )
    valid_sets = signature_sets.where(col("id").isNotNull() & (col("size") > 0))
    with Scratch(docs.sparkSession) as temp_scratch:
        with_canonical_ids = temp_scratch.keep(
            with_group_aggregates(
                valid_sets, ["digest"], [F.min("id").alias("other")], "id"
            )
        )
        distinct_sets = temp_scratch.keep(
            with_canonical_ids.where(col("id") == col("other")).drop("other").distinct()
        )
        inverted_index = temp_scratch.keep(
            _build_pruned_index(distinct_sets, threshold_percent)
        )
        edges = link_buckets(
            inverted_index,
            distinct_sets.select("id", "content"),
            _SignatureMatcher(threshold_percent),
            temp_scratch,
            block_docs,
        )
        components = scratch.keep(
            connected_components(
                edges.unionByName(with_canonical_ids.select("id", "other")),
                temp_scratch,
            )
        )
    group_id = coalesce("component_id", "id").alias("group_id")
    return (
        signature_sets.join(components, "id", "left")
        .select("id", "size", group_id)
        .toDF("doc_id", "n_signatures", "group_id")
    )


def _build_pruned_index(signature_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Build an inverted index by length partition and signature, prefix-filtered to each set's rarest signatures.

    Any two matching sets share at least one of these. Each set is also indexed in the next partition so that it is
    compared with larger sets.
    """
    postings = signature_sets.select(
        "id", "digest", "size", explode("content").alias("signature")
    )
    shared_postings = with_group_aggregates(
        postings, ["signature"], [count("*").alias("sets")], "id", col("sets") > 1
    )
    # Rank by descending frequency so signatures unique to one set, which cannot match, skip the second shuffle.
    frequency_rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc("sets"), "signature")
    )
    ranked_postings = shared_postings.withColumn("rank", frequency_rank.cast("long"))
    rarest_postings = ranked_postings.where(
        100 * col("rank") >= threshold_percent * col("size")
    )
    partition = length_partition(col("size"), threshold_percent)
    buckets = array(
        xxhash64("signature", partition), xxhash64("signature", partition + 1)
    )
    return rarest_postings.select(explode(buckets).alias("bucket"), "id", "size")


def _is_in_word_list(hashes: np.ndarray, words: Sequence[str]) -> np.ndarray:
    word_list_hashes = hash_words(pa.array([" ".join(words)]), _SEPARATORS).values
    return pc.is_in(hashes, pa.array(word_list_hashes)).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class _SignatureMatcher:
    percent: int

    def load(self, contents: pa.Array) -> tuple[Ragged, CandidateFilter]:
        signature_sets = Ragged.from_arrow(contents)
        sizes = signature_sets.sizes()

        def filter_by_size(row_idx: int, candidates: np.ndarray) -> np.ndarray:
            min_sizes = np.minimum(sizes[row_idx], sizes[candidates])
            max_sizes = np.maximum(sizes[row_idx], sizes[candidates])
            return candidates[100 * min_sizes >= self.percent * max_sizes]

        return signature_sets, filter_by_size
