"""Learned parameters and feature importances of fitted models."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from starmill.models.rating_model import RatingModel
from starmill.models.training_sets import TrainingSet
from starmill.schemas import FEATURES
from starmill.session import create_local_df
from starmill.sources.csv_reports import write_report

IMPORTANCE_SCHEMA = (
    "feature string, importance double, normalized_importance double, rank int"
)
IMPORTANCE_DECIMALS = 6


class FeatureImportance(NamedTuple):
    """One row of a model's feature importance ranking."""

    feature: str
    importance: float
    normalized_importance: float
    rank: int


def get_feature_importances(model: RatingModel) -> np.ndarray:
    """Return a non-negative importance score per feature. The measure depends on the model type."""
    match model.name:
        case "logistic_regression":
            return np.abs(model.linear_terms()[0]).mean(axis=0)
        case "naive_bayes":
            return np.ptp(model.linear_terms()[0], axis=0)
        case "gbt":
            gbt_stages = [
                stage
                for stage in model.pipeline.stages
                if isinstance(stage, GBTClassificationModel)
            ]
            return np.mean(
                [stage.featureImportances.toArray() for stage in gbt_stages], axis=0
            )
        case _:
            return model.pipeline.stages[-1].featureImportances.toArray()


def rank_features(model: RatingModel) -> list[FeatureImportance]:
    """Rank features by descending importance, breaking ties by their order in ``FEATURES``."""
    importances = get_feature_importances(model)
    scores = np.round(
        [importances, importances / (importances.sum() or 1.0)], IMPORTANCE_DECIMALS
    )
    order = np.argsort(-importances, kind="stable")
    return [
        FeatureImportance(FEATURES[i], *scores[:, i].tolist(), rank + 1)
        for rank, i in enumerate(order)
    ]


def write_ranking(
    spark: SparkSession, ranking: Sequence[FeatureImportance], output_dir: str
) -> None:
    write_report(create_local_df(spark, ranking, IMPORTANCE_SCHEMA), output_dir)


def get_naive_bayes_parameters(
    model: RatingModel, training_set: TrainingSet
) -> DataFrame:
    """Return a naive Bayes model's log priors and log weights, with one row per label and feature."""
    log_weights, log_priors = model.linear_terms()
    rows = [
        (label, feature, training_set.label_weights[label], log_prior, log_weight)
        for label, log_prior, label_log_weights in zip(
            model.labels, log_priors.tolist(), log_weights.tolist()
        )
        for feature, log_weight in zip(FEATURES, label_log_weights)
    ]
    schema = "label int, feature string, example_rows bigint, log_prior double, log_weight double"
    return create_local_df(training_set.rows.sparkSession, rows, schema)
