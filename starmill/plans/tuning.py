"""Select the tree model and its maximum depth by cross-validation."""

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from starmill.models.classifiers import fit_models, fit_pipeline
from starmill.models.registry import RegisteredModel, ModelRegistry
from starmill.models.training_sets import (
    TrainingSet,
    bin_training_set,
    build_training_set,
)
from starmill.operators import examples
from starmill.operators.evaluation import confusion_counts, weighted_metrics
from starmill.operators.features import mean_word_count
from starmill.operators.tallies import aggregate_weights
from starmill.schemas import FEATURES, LABELS
from starmill.session import run_in_parallel, create_local_df
from starmill.sources.scratch import Scratch

log = logging.getLogger(__name__)

TUNED_MODEL_NAME = "tuned_tree_model"
CANDIDATE_MODELS = ("decision_tree", "random_forest")
DEPTHS = (5, 8, 10)
NUM_FOLDS = 3
TRIAL_SCHEMA = (
    "model_name string, max_depth int, fold int, example_rows bigint, confusion array<bigint>, f1_score double, "
    "mean_f1_score double, best boolean"
)


def tune_trees(
    feature_rows: DataFrame,
    registry: ModelRegistry,
    registered_name: str = TUNED_MODEL_NAME,
    depths: Sequence[int] = DEPTHS,
) -> DataFrame:
    """Cross-validate each model and depth, then refit the best candidate on all examples and register it.

    Return one row per candidate and fold. ``confusion`` is the fold's flattened confusion matrix, indexed by
    5 * label + prediction. Candidates are ranked by mean weighted F1, with ties going to the lower depth, then to
    the decision tree. ``feature_rows`` may be pre-aggregated, with a ``weight`` column.
    """
    spark = feature_rows.sparkSession
    folds = range(1, NUM_FOLDS + 1)
    candidates = [
        (name, depth) for depth in sorted(set(depths)) for name in CANDIDATE_MODELS
    ]
    trials = list(product(candidates, folds))
    with Scratch(spark) as scratch:
        weighted_rows = scratch.keep(
            aggregate_weights(feature_rows, *feature_rows.drop("weight").columns)
        )
        folds_df = scratch.keep(
            aggregate_weights(
                examples.assign_folds(
                    examples.to_labelled_examples(weighted_rows), NUM_FOLDS
                ),
                "fold",
                "label",
                *FEATURES
            )
        )
        full_training_set = build_training_set(folds_df, scratch)

        def build_fold_training_set(held_out_fold: int) -> TrainingSet:
            return bin_training_set(
                build_training_set(
                    folds_df.where(col("fold") != held_out_fold), scratch
                ),
                scratch,
            )

        training_sets = dict(
            zip(folds, run_in_parallel(spark, build_fold_training_set, folds))
        )

        def run_trial(trial_id: int) -> DataFrame:
            (name, depth), fold = trials[trial_id]
            predictions = _predict(
                training_sets[fold], name, depth, folds_df.where(col("fold") == fold)
            )
            return scratch.keep(
                confusion_counts(predictions.withColumn("run_id", lit(trial_id)))
            )

        counts = reduce(
            DataFrame.union,
            run_in_parallel(
                spark, run_trial, range(len(trials)), at_once=2 * NUM_FOLDS
            ),
        )
        confusion_lookup = {tuple(row[:3]): row["count"] for row in counts.collect()}
        scores = dict.fromkeys(trials, 0.0)
        scores |= {
            trials[row["run_id"]]: row["f1_score"]
            for row in weighted_metrics(counts).collect()
        }
        mean_scores = {
            candidate: fmean(scores[candidate, fold] for fold in folds)
            for candidate in candidates
        }
        name, depth = best_candidate = max(candidates, key=mean_scores.get)

        (model,) = fit_models(
            full_training_set, scratch, [name], {name: {"maxDepth": depth}}
        )
        version = registry.save(
            registered_name, RegisteredModel(model, mean_word_count(weighted_rows))
        )
    log.info(
        "Registered %s of depth %d as version %d of %s",
        name,
        depth,
        version,
        registered_name,
    )

    rows = []
    for trial_id, (candidate, fold) in enumerate(trials):
        confusion = [
            confusion_lookup.get((trial_id, *pair), 0)
            for pair in product(LABELS, LABELS)
        ]
        trial_result = (
            scores[candidate, fold],
            mean_scores[candidate],
            candidate == best_candidate,
        )
        rows.append(
            (*candidate, fold, full_training_set.total_weight, confusion, *trial_result)
        )
    return create_local_df(spark, rows, TRIAL_SCHEMA)


def _predict(
    training_set: TrainingSet, model_name: str, depth: int, validation_df: DataFrame
) -> DataFrame:
    scored = fit_pipeline(training_set, model_name, maxDepth=depth).transform(
        validation_df
    )
    return scored.withColumn(
        "prediction", get(lit(list(training_set.labels)), col("prediction").cast("int"))
    )
