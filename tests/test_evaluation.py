"""Validate metrics against brute-force pairwise comparison and the Spark ML evaluator."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from starmill.operators import auc, evaluation, runs
from starmill.operators.tallies import aggregate_weights
from starmill.session import create_local_df, temporary_settings
from starmill.sources.tables import load
from tests.comparing import assert_same_rows
from tests.samples import NOON, create_table_df, prediction


def brute_force_auc(predictions_df) -> list[tuple]:
    rows, expected = predictions_df.collect(), []
    for run_id in {row.run_id for row in rows}:
        for label in range(5):
            scores_by_class = {True: [], False: []}
            for row in rows:
                scores = (
                    row.raw_prediction if row.probability is None else row.probability
                )
                score = scores[label] if label < len(scores) else None
                if row.run_id == run_id and score is not None and not math.isnan(score):
                    scores_by_class[row.label == label].append(score)
            positives = np.array(scores_by_class[True])[:, None]
            negatives = np.array(scores_by_class[False])
            pair_scores = (positives > negatives) + (positives == negatives) / 2
            class_auc = float(pair_scores.mean()) if pair_scores.size else None
            expected.append((run_id, label, len(positives), len(negatives), class_auc))
    return sorted(expected)


@pytest.fixture
def awkward(spark, awkward_dir):
    return load(spark, awkward_dir, "run_predictions")


@pytest.fixture
def crowded(spark):
    """Generate runs with Gaussian, tightly clustered, wide-ranging, discretized and constant scores."""
    rng = random.Random(3)
    transforms = [
        lambda x: x,
        lambda x: 0.5 + x * 1e-13,
        lambda x: math.exp(90 * x),
        math.floor,
        lambda x: 1.0,
    ]
    rows = []
    for run_id, transform in enumerate(transforms):
        for label in rng.choices(range(5), [1, 30, 100, 200, 600], k=4000):
            rows.append(
                prediction(
                    run_id,
                    label,
                    0.0,
                    raw=[transform(rng.gauss(i == label, 1)) for i in range(5)],
                )
            )
    return create_table_df(spark, "run_predictions", rows).repartition(5)


@pytest.mark.parametrize("table", ["awkward", "crowded"])
def test_exact_auc_across_many_partitions(spark, request, table):
    predictions_df = request.getfixturevalue(table)
    with temporary_settings(
        spark,
        {"spark.sql.shuffle.partitions": 97, "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(
            auc.auc_per_class(predictions_df).collect(), brute_force_auc(predictions_df)
        )


@pytest.mark.parametrize("table", ["awkward", "crowded"])
def test_approx_auc_has_exact_counts_and_is_within_tolerance(request, table):
    predictions_df = request.getfixturevalue(table)
    expected = [
        (*row[:4], pytest.approx(row[4], abs=0.003))
        for row in brute_force_auc(predictions_df)
    ]
    assert (
        sorted(map(tuple, auc.estimate_auc_per_class(predictions_df).collect()))
        == expected
    )


def test_preaggregated_and_raw_rows_produce_same_metrics(awkward):
    df = awkward.union(awkward.where("label = 4"))
    assert_same_rows(
        runs.evaluate(aggregate_weights(df, *df.columns)).collect(),
        runs.evaluate(df).collect(),
    )


def test_weighted_metrics_match_spark_ml(awkward):
    run_df = awkward.where("run_id = 1").select("run_id", "label", "prediction")
    metrics = evaluation.weighted_metrics(evaluation.confusion_counts(run_df)).first()
    metric_names = {
        "accuracy": "accuracy",
        "f1_score": "f1",
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
    }
    for name, spark_name in metric_names.items():
        assert metrics[name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=spark_name).evaluate(run_df)
        )


def test_best_run_applies_tiebreakers_in_order(spark):
    later = NOON + timedelta(hours=1)
    loser_winner_pairs = [
        [(0.5, 0.9, 0.9, NOON), (0.6, 0.1, 0.1, later)],
        [(0.5, 0.4, 0.9, NOON), (0.5, 0.5, 0.1, later)],
        [(0.5, 0.5, 0.4, NOON), (0.5, 0.5, 0.5, later)],
        [(0.5 + 1e-13, 0.5, 0.5, later), (0.5, 0.5, 0.5, NOON)],
    ]
    rows = [
        (session, i, *run)
        for session, pair in enumerate(loser_winner_pairs)
        for i, run in enumerate(pair)
    ]
    schema = "session_id int, run_id int, f1_score double, accuracy double, auc_roc double, started_at timestamp"

    def get_best_run_ids(tie_decimals):
        best_df = runs.best_per_session(
            create_local_df(spark, rows, schema), tie_decimals
        )
        return [row.run_id for row in best_df.orderBy("session_id").collect()]

    assert get_best_run_ids(runs.TIE_DECIMALS) == [1, 1, 1, 1]
    assert get_best_run_ids(None) == [1, 1, 1, 0]
