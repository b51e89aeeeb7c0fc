"""Aggregate examples into compact training sets without dropping or sampling any.

Linear models train on distinct examples weighted by frequency. Tree models only compare features with bin
edges, so they train on a histogram of at most 32^3 * 2 * 2 cells per label. This makes the cost of their
several hundred passes independent of table size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    lit,
    log1p,
    percentile,
    when,
)

from starmill.errors import EmptyInputError
from starmill.operators.tallies import aggregate_weights
from starmill.schemas import FEATURES
from starmill.sources.scratch import Scratch

BINS = 32
BIN_COLUMNS = tuple(f"{name}_bin" for name in FEATURES)
# The other two features are binary flags, which get one bin for 0 and one for the rest.
WIDE_FEATURES = ("review_word_count", "helpfulness_ratio", "headline_length")
# Bin edges lie on a logarithmic grid with this many steps per factor of e.
GRID_STEPS = 1000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized weighted examples: labels with raw features, or with bin indices if ``bins`` is set."""

    rows: DataFrame
    label_weights: dict[int, int]
    bins: Bucketizer | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        return FEATURES if self.bins is None else BIN_COLUMNS

    @property
    def labels(self) -> tuple[int, ...]:
        return tuple(sorted(self.label_weights))

    @property
    def total_weight(self) -> int:
        return sum(self.label_weights.values())

    def assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=list(self.inputs), outputCol="features")

    def vectors(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the ``label``, ``features`` and ``weight`` columns that Spark ML expects."""
        return (
            self.assembler()
            .transform(df)
            .select(label_to_class_index(self.labels), "features", "weight")
        )


def label_to_class_index(labels: Sequence[int]) -> Column:
    """Encode ``label`` as its index in ``labels``. Class indices are consecutive, so absent labels get none."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
    return (array_position(lit(list(labels)), col("label").cast("int")) - 1.0).alias(
        "label", metadata=label_metadata
    )


def count_examples_by_label(examples: DataFrame) -> dict[int, int]:
    """Count the examples for each observed label. Raises ``EmptyInputError`` if there are no examples."""
    label_weights = {
        int(label): weight
        for label, weight in aggregate_weights(examples, "label").collect()
    }
    if not label_weights:
        raise EmptyInputError(
            "No examples to train on: they need a rating of 1 to 5 and no negative feature"
        )
    return label_weights


def build_training_set(examples: DataFrame, scratch: Scratch) -> TrainingSet:
    """Aggregate ``examples``, which may already be weighted, by label and features."""
    points = scratch.keep(aggregate_weights(examples, "label", *FEATURES))
    return TrainingSet(points, count_examples_by_label(points))


def bin_training_set(training_set: TrainingSet, scratch: Scratch) -> TrainingSet:
    """Replace the features with bin indices and re-aggregate the weights."""
    bucketizer = _build_quantile_bucketizer(training_set.rows)
    cells = scratch.keep(
        aggregate_weights(
            with_bins(training_set.rows, bucketizer), "label", *BIN_COLUMNS
        )
    )
    return TrainingSet(cells, training_set.label_weights, bucketizer)


def with_bins(df: DataFrame, bucketizer: Bucketizer) -> DataFrame:
    """Add ``BIN_COLUMNS``, stripping the metadata that would make tree models treat them as unordered categories."""
    bin_indices = [
        col(name).cast("tinyint").alias(name, metadata={}) for name in BIN_COLUMNS
    ]
    return bucketizer.transform(df).select(*df.columns, *bin_indices)


def _build_quantile_bucketizer(points: DataFrame) -> Bucketizer:
    """Build bins of roughly equal weight. Zero, by far the most common helpfulness ratio, always gets its own bin.

    Quantiles are computed over grid steps instead of raw values to bound the size of the aggregation buffer.
    """

    def quantile_steps(name: str) -> Column:
        step = when(col(name) > 0, ceil(log1p(name) * GRID_STEPS))
        return percentile(
            step, [i / (BINS - 1) for i in range(1, BINS - 1)], col("weight")
        ).alias(name)

    steps_by_feature = points.agg(*map(quantile_steps, WIDE_FEATURES)).first().asDict()

    def compute_splits(name: str) -> list[float]:
        rounded_steps = sorted({0, *map(math.ceil, steps_by_feature.get(name) or [])})
        # Upper bin edges are exclusive, so place each edge just above its grid step.
        return [
            -math.inf,
            *[math.expm1(step / GRID_STEPS) + 1e-12 for step in rounded_steps],
            math.inf,
        ]

    return Bucketizer(
        splitsArray=[compute_splits(name) for name in FEATURES],
        inputCols=list(FEATURES),
        outputCols=list(BIN_COLUMNS),
        handleInvalid="keep",
    )
