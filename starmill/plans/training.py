"""Training: the feature table to five recorded runs and one registered model."""

import logging
import secrets
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starmill.errors import EmptyInputError
from starmill.models.classifiers import FOREST_BUNDLES, fit_models
from starmill.models.explain import rank_features
from starmill.models.rating_model import RatingModel
from starmill.models.registry import RegisteredModel
from starmill.models.run_store import Run, RunStore
from starmill.models.training_sets import build_training_set
from starmill.operators import examples
from starmill.operators.evaluation import confusion_counts, confusion_matrix
from starmill.operators.features import mean_word_count
from starmill.operators.runs import RANKING_METRICS, METRICS, evaluate
from starmill.operators.tallies import aggregate_weights
from starmill.plans.features import read_feature_table
from starmill.schemas import FEATURES
from starmill.session import create_local_df
from starmill.sources.scratch import Scratch

log = logging.getLogger(__name__)

REGISTERED_MODEL_NAME = "best_rating_model"
COMPARISON_SCHEMA = (
    "model_name string, example_rows bigint, train_rows bigint, test_rows bigint, accuracy double, "
    "f1_score double, precision double, recall double, auc_roc double, top_feature_name string, "
    "top_feature_importance double, best_model boolean"
)


def train_and_compare(
    spark: SparkSession,
    feature_table: str,
    store: RunStore,
    registered_name: str = REGISTERED_MODEL_NAME,
    forest_bundles: int = FOREST_BUNDLES,
) -> DataFrame:
    """Fit all five models on one train/test split, register the best and record the runs. Return one row per model.

    The feature table is read once and aggregated into distinct rows weighted by count, which all later steps use.
    The split matches ``examples.split_reviews``. ``forest_bundles`` (see ``FOREST_BUNDLES``) is recorded with the run.
    """
    started_at = datetime.now(timezone.utc)
    # Random ids need no coordination between sessions that share a store.
    session_id = secrets.randbits(62)
    feature_rows = read_feature_table(spark, feature_table)
    with Scratch(spark) as scratch:
        weighted_rows = scratch.keep(
            aggregate_weights(feature_rows, *feature_rows.columns)
        )
        examples.log_exclusions(weighted_rows)
        splits = scratch.keep(
            aggregate_weights(
                examples.split_features(weighted_rows), *FEATURES, "label", "split"
            )
        )
        train = build_training_set(examples.select_split(splits, "train"), scratch)
        test = examples.select_split(splits, "test")
        if test.isEmpty():
            raise EmptyInputError(
                f"Too few examples in {feature_table}: none is left to test on"
            )

        fitted_models = fit_models(
            train, scratch, changes={"random_forest": {"bundles": forest_bundles}}
        )
        models = dict(enumerate(fitted_models, start=session_id + 1))
        predictions = scratch.keep(_predict(models, test))
        runs = _evaluate(models, predictions, train.total_weight)
        best_run = max(
            runs, key=lambda run: [run.metrics[name] for name in RANKING_METRICS]
        )

        registry_entry = RegisteredModel(
            best_run.model, mean_word_count(weighted_rows), best_run.run_id
        )
        version = store.registry.save(registered_name, registry_entry)
        store.record(
            session_id,
            started_at,
            runs,
            best_run,
            confusion_matrix(confusion_counts(predictions)),
        )
    log.info(
        "Registered %s as version %d of %s",
        best_run.model.name,
        version,
        registered_name,
    )
    return create_local_df(
        spark,
        [_comparison_row(run, run is best_run) for run in runs],
        COMPARISON_SCHEMA,
    )


def _predict(models: Mapping[int, RatingModel], test: DataFrame) -> DataFrame:
    """Score the weighted test set with every model, returning the ``run_predictions`` schema plus ``weight``."""

    def predict_for_run(run_id: int) -> DataFrame:
        model = models[run_id]
        return model.predict(test).select(
            lit(run_id).cast("bigint").alias("run_id"),
            "label",
            "prediction",
            when(lit(model.gives_probabilities), col("scores")).alias("probability"),
            when(lit(not model.gives_probabilities), col("scores")).alias(
                "raw_prediction"
            ),
            "weight",
        )

    return reduce(DataFrame.union, map(predict_for_run, models))


def _evaluate(
    models: Mapping[int, RatingModel], predictions: DataFrame, train_rows: int
) -> list[Run]:
    """Evaluate the predictions and return one ``Run`` per model, in the order of ``models``."""
    metrics_by_run = {row["run_id"]: row for row in evaluate(predictions).collect()}
    return [
        Run(
            run_id,
            model,
            train_rows,
            metrics_by_run[run_id]["test_rows"],
            {name: metrics_by_run[run_id][name] for name in METRICS},
            rank_features(model),
        )
        for run_id, model in models.items()
    ]


def _comparison_row(run: Run, is_best: bool) -> tuple:
    row_counts = (run.train_rows + run.test_rows, run.train_rows, run.test_rows)
    metrics = [run.metrics[name] for name in METRICS]
    return (
        run.model.name,
        *row_counts,
        *metrics,
        run.ranking[0].feature,
        run.ranking[0].importance,
        is_best,
    )
