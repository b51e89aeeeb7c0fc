"""Near-duplicate detection using HyperMinHash sketches of word shingles.

Texts are sketched in one pass. Identical sets are deduplicated, and the rest are bucketed by LSH bands of their
compressed registers. Within buckets, a pair must pass the collision-corrected Jaccard estimate and is then
verified on the full sets, so there are no false positives. Only texts that share a bucket are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    substring,
    xxhash64,
)

from starmill.errors import ConfigurationError
from starmill.llm import hyperminhash
from starmill.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    hash_ngrams,
    hash_words,
    iter_slices,
)
from starmill.llm.columns import unique_column_name, with_struct_fields
from starmill.llm.components import connected_components
from starmill.llm.joins import with_group_aggregates
from starmill.llm.linking import DOCS_PER_BLOCK, CandidateFilter, link_buckets
from starmill.llm.workers import apply_text_udf, sanitize_text
from starmill.operators.skew import broadcast_if_small
from starmill.sources.scratch import Scratch


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and with A to Z lowercased. A shorter
    text is a single shingle; a text without words has none and never matches. Banding and the Jaccard estimate each
    have a false negative rate of at most ``miss_rate`` at the threshold, and a far lower one for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ConfigurationError(f"Cannot work with {self}")

    def banding(self) -> tuple[int, int]:
        return hyperminhash.banding(self.percent / 100, self.miss_rate)

    def shingles(self, texts: pa.Array) -> Ragged:
        batches = [
            hash_ngrams(hash_words(texts[rows]), self.shingle_words, True).as_sets()
            for rows in iter_slices(texts)
        ]
        sizes = np.concatenate([batch.sizes() for batch in batches])
        return Ragged(
            np.concatenate([batch.values for batch in batches]), sizes_to_offsets(sizes)
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = self.shingles(texts)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        registers = [row.tobytes() for row in hyperminhash.sketch(sets)]
        return pa.StructArray.from_arrays(
            [sets.sizes(), digests, registers], ["size", "digest", "registers"]
        )

    def load(self, contents: pa.Array) -> tuple[Ragged, CandidateFilter]:
        sets = self.shingles(contents)
        registers = hyperminhash.sketch(sets)
        estimator = hyperminhash.JaccardEstimator(registers, sets.sizes())
        num_bands, band_width = self.banding()
        bands = np.ascontiguousarray(registers[:, : num_bands * band_width]).view(
            f"V{band_width * hyperminhash.REGISTER_BYTES}"
        )

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            estimates, bucket_counts = estimator.jaccard(row, candidates)
            # Lower the threshold by Hoeffding's bound to allow for underestimation.
            is_similar = estimates >= self.percent / 100 - np.sqrt(
                -np.log(self.miss_rate) / (2 * bucket_counts)
            )
            return candidates[is_similar][
                np.argsort(-estimates[is_similar], kind="stable")
            ]

        return sets, filter_candidates


def find_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` per row.

    Rows that share an id count as one document with the edges of all their texts. A row with a null id never
    matches, has no component and is kept. ``docs`` is read twice.
    """
    sketch = apply_text_udf(
        similarity.sketch, "struct<size: long, digest: binary, registers: binary>"
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    )
    sketches = scratch.keep(with_struct_fields(texts, sketch).drop("text"))
    valid_sketches = sketches.where(col("id").isNotNull() & (col("size") > 0))

    with Scratch(docs.sparkSession) as temp_scratch:
        digest_aggs = [F.min("id").alias("other"), count("*").alias("copies")]
        duplicates = with_group_aggregates(
            valid_sketches.select("id", "digest"),
            ["digest"],
            digest_aggs,
            "id",
            col("copies") > 1,
        )
        contents = texts.select("id", sanitize_text().alias("content"))
        edges = link_buckets(
            _assign_lsh_buckets(valid_sketches, similarity, temp_scratch),
            contents,
            similarity,
            temp_scratch,
            block_docs,
        )
        components = scratch.keep(
            connected_components(
                edges.unionByName(duplicates.select("id", "other")), temp_scratch
            )
        )

    return sketches.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scratch: Scratch, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged: those with the minimum id in their component."""
    dropped_id_col = unique_column_name(docs, "dropped_id")
    with Scratch(docs.sparkSession) as temp_scratch:
        dedup_results = find_near_duplicates(docs, temp_scratch, similarity)
        dropped_ids = scratch.keep(
            dedup_results.where(~col("kept")).select(
                col("doc_id").alias(dropped_id_col)
            )
        )
    return docs.join(
        broadcast_if_small(dropped_ids),
        col("doc_id") == col(dropped_id_col),
        "left_anti",
    )


def _assign_lsh_buckets(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return one row per distinct shingle set and band, with the minimum id of the documents that have that set."""
    num_bands, band_width = similarity.banding()
    band_bytes = band_width * hyperminhash.REGISTER_BYTES
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(num_bands)
    ]
    # Rows with the same digest have the same size and bands, so the choice of aggregate for them is arbitrary.
    digest_aggs = [
        F.min("id").alias("id"),
        F.min("size").alias("size"),
        array(*map(F.min, band_hashes)).alias("buckets"),
    ]
    distinct_sets = scratch.keep(
        sketches.groupBy("digest").agg(*digest_aggs).drop("digest")
    )
    return distinct_sets.select(explode("buckets").alias("bucket"), "id", "size")
