"""Fitted rating models and scalable inference.

``PipelineModel.transform`` builds several vectors per row and, for the random forest, traverses 80 trees. This
module computes the same scores far more cheaply. Linear models are evaluated as column expressions. Tree models
depend only on bin indices, so their scores are precomputed into a lookup table of all bin combinations.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    exp,
    explode,
    lit,
    sequence,
    when,
)

from starmill.functions.features import has_valid_features
from starmill.functions.generators import evaluate_once
from starmill.models.training_sets import BIN_COLUMNS, with_bins
from starmill.schemas import FEATURES, LABELS

# GBT margin for a label unseen in training, far below anything 20 small boosting steps can reach.
UNSEEN_LABEL_MARGIN = -100.0
CELL_SCORING_TASKS = 8


def _score_columns(labels: Sequence[int]) -> list[str]:
    return [f"score_{label}" for label in labels]


def score_all_cells(
    spark: SparkSession, pipeline: PipelineModel, labels: Sequence[int]
) -> DataFrame:
    """Score every bin combination with a tree pipeline. Returns at most 32^3 * 2 * 2 rows, about 10 MB."""
    bucketizer, *stages = pipeline.stages
    cells = spark.range(1)
    for name, splits in zip(BIN_COLUMNS, bucketizer.getSplitsArray()):
        cells = cells.withColumn(
            name, explode(sequence(lit(0), lit(len(splits) - 2)).cast("array<tinyint>"))
        )
    scored = PipelineModel(stages).transform(
        cells.repartition(CELL_SCORING_TASKS, *BIN_COLUMNS[:2])
    )
    scores = scored.select(
        *BIN_COLUMNS, vector_to_array("class_scores").alias("scores")
    )
    return scores.select(
        *BIN_COLUMNS,
        *[
            col("scores")[i].alias(name)
            for i, name in enumerate(_score_columns(labels))
        ],
    )


@dataclass(frozen=True)
class RatingModel:
    """A Spark ML pipeline that maps the five features to ``class_scores``, one score per label seen in training.

    Tree models also have ``cell_scores``, the materialized result of ``score_all_cells``.
    """

    name: str
    pipeline: PipelineModel
    labels: tuple[int, ...]
    cell_scores: DataFrame | None = None
    settings: dict = field(default_factory=dict)

    @property
    def gives_probabilities(self) -> bool:
        return self.name != "gbt"

    def linear_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a linear model's weights (one row per label) and intercepts, both in log space for naive Bayes."""
        classifier = self.pipeline.stages[-1]
        if self.name == "naive_bayes":
            return classifier.theta.toArray(), classifier.pi.toArray()
        # Spark ML returns an infinite intercept when there is only one label.
        return classifier.coefficientMatrix.toArray(), np.nan_to_num(
            classifier.interceptVector.toArray()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``scores`` for all five labels and ``prediction``, their argmax (ties go to the lowest label).

        Both are null for rows with a negative feature, which are excluded from training. Requires no shuffle
        and supports streaming DataFrames.
        """
        scored = (
            self._compute_scores(df)
            if self.cell_scores is None
            else self._look_up_scores(df)
        )
        score_col_by_label = dict(zip(self.labels, _score_columns(self.labels)))
        unseen_score = lit(0.0 if self.gives_probabilities else UNSEEN_LABEL_MARGIN)
        scores = when(
            has_valid_features(),
            array(*[score_col_by_label.get(label, unseen_score) for label in LABELS]),
        )
        prediction = array_position("scores", array_max("scores")) - 1.0
        with_scores = scored.withColumn("scores", evaluate_once(scores))
        return with_scores.select(*df.columns, prediction.alias("prediction"), "scores")

    def _look_up_scores(self, df: DataFrame) -> DataFrame:
        binned = with_bins(df, self.pipeline.stages[0])
        return binned.join(broadcast(self.cell_scores), list(BIN_COLUMNS), "left")

    def _compute_scores(self, df: DataFrame) -> DataFrame:
        """Compute the softmax of the margins, subtracting the maximum to avoid overflow on very long reviews."""
        score_cols = _score_columns(self.labels)
        weights, intercepts = self.linear_terms()
        margins = {
            name: intercept
            + sum(
                col(feature) * weight
                for feature, weight in zip(FEATURES, label_weights)
            )
            for name, label_weights, intercept in zip(
                score_cols, weights.tolist(), intercepts.tolist()
            )
        }
        max_margin = array_max(array(*score_cols))
        exp_sum = sum(map(col, score_cols))
        return (
            df.withColumns(margins)
            .withColumns({name: exp(col(name) - max_margin) for name in score_cols})
            .withColumns({name: col(name) / exp_sum for name in score_cols})
        )
