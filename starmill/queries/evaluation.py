"""Queries on the training history: ``training_runs``, ``run_predictions`` and ``run_metrics``."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import auc, evaluation, runs
from starmill.plans import maintenance
from starmill.queries.shared_sql import is_not_nan
from starmill.sources.scratch import Scratch
from starmill.sources.snapshots import Snapshots
from starmill.sources.tables import load


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows by run, label and prediction, including pairs that fall outside the confusion matrix."""
    return evaluation.confusion_counts(load(spark, data_dir, "run_predictions"))


CONFUSION_COUNTS_SQL = "SELECT run_id, label, prediction, count(*) AS count FROM run_predictions GROUP BY ALL"


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per run and class, to show which ratings a model predicts poorly."""
    return evaluation.class_metrics(confusion_counts(spark, data_dir))


CLASS_METRICS_SQL = """
    SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score
    FROM (SELECT *, coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS "precision",
                 coalesce(correct_rows / nullif(actual_rows, 0), 0) AS recall
          FROM (SELECT run_id, class AS label, count(*) FILTER (p.label = class) AS actual_rows,
                       count(*) FILTER (prediction = class) AS predicted_rows,
                       count(*) FILTER (p.label = prediction) AS correct_rows
                FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM run_predictions) p
                GROUP BY run_id, class))"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and weighted precision, recall and F1 per run."""
    return evaluation.weighted_metrics(confusion_counts(spark, data_dir))


WEIGHTED_METRICS_SQL = f"""
    SELECT run_id, sum(actual_rows)::BIGINT AS test_rows, sum(correct_rows) / sum(actual_rows) AS accuracy,
           sum(f1_score * actual_rows) / sum(actual_rows) AS f1_score,
           sum("precision" * actual_rows) / sum(actual_rows) AS "precision",
           sum(recall * actual_rows) / sum(actual_rows) AS recall
    FROM ({CLASS_METRICS_SQL}) GROUP BY run_id"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 5x5 confusion matrix of actual versus predicted ratings."""
    return evaluation.confusion_matrix(confusion_counts(spark, data_dir))


CONFUSION_MATRIX_SQL = """
    SELECT run_id, class + 1 AS actual_rating,
           count(*) FILTER (label = class AND prediction = 0) AS predicted_1,
           count(*) FILTER (label = class AND prediction = 1) AS predicted_2,
           count(*) FILTER (label = class AND prediction = 2) AS predicted_3,
           count(*) FILTER (label = class AND prediction = 3) AS predicted_4,
           count(*) FILTER (label = class AND prediction = 4) AS predicted_5
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS class FROM run_predictions) GROUP BY run_id, class"""


def auc_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact one-vs-rest ROC AUC per run and rating."""
    return auc.auc_per_class(load(spark, data_dir, "run_predictions"))


AUC_PER_CLASS_SQL = f"""
    WITH scored AS (
        SELECT run_id, class, label = class AS is_positive,
               coalesce(probability, raw_prediction)[class + 1] AS listed,
               CASE WHEN {is_not_nan("listed")} THEN listed END AS score
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS class FROM run_predictions)),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY run_id, class ORDER BY score NULLS LAST)
                  + (count(*) OVER (PARTITION BY run_id, class, score) - 1) / 2 AS mid_rank
        FROM scored)
    SELECT run_id, class AS label, count(score) FILTER (is_positive) AS positives,
           count(score) FILTER (NOT is_positive) AS negatives,
           (sum(mid_rank) FILTER (is_positive AND score IS NOT NULL) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY run_id, class"""


def auc_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's macro-averaged AUC over the ratings for which AUC is defined."""
    return auc.macro_auc(auc_per_class(spark, data_dir))


AUC_MACRO_SQL = f"""
    SELECT run_id, count(auc)::INT AS defined_labels, coalesce(avg(auc), 0) AS auc_roc
    FROM ({AUC_PER_CLASS_SQL}) GROUP BY run_id"""


def approx_auc_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per run and rating to within 0.003, for test sets too large to rank in full."""
    return auc.estimate_auc_per_class(load(spark, data_dir, "run_predictions"))


def choose_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all scored runs and return the best run of each training session."""
    run_metrics = runs.evaluate(load(spark, data_dir, "run_predictions"))
    candidates = run_metrics.join(load(spark, data_dir, "training_runs"), "run_id")
    best_runs = runs.best_per_session(candidates, runs.TIE_DECIMALS)
    return best_runs.select(
        "session_id", "candidates", "run_id", "model_name", *runs.RANKING_METRICS
    )


_EVALUATED_RUNS = (
    f"(SELECT * FROM ({WEIGHTED_METRICS_SQL}) JOIN ({AUC_MACRO_SQL}) USING (run_id))"
)

BEST_MODELS_SQL = f"""
    SELECT session_id, count(*) OVER (PARTITION BY session_id)::INT AS candidates,
           run_id, model_name, f1_score, accuracy, auc_roc
    FROM {_EVALUATED_RUNS} JOIN training_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY
        round(f1_score, 9) DESC, round(accuracy, 9) DESC, round(auc_roc, 9) DESC, started_at, run_id) = 1"""


def record_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored runs' metrics into the latest logged metrics and return the resulting table."""
    store = Snapshots(spark, Scratch(spark).path("metrics"))
    metric_log = load(spark, data_dir, "run_metrics")
    predictions = load(spark, data_dir, "run_predictions")
    maintenance.record_metrics(metric_log, predictions, store)
    return store.read()


_CURRENT_METRICS = f"""(
    SELECT run_id, metric_name, metric_value FROM run_metrics WHERE {is_not_nan("metric_value")}
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1)"""

MERGED_METRICS_SQL = f"""
    SELECT run_id, metric_name, coalesce(fresh, metric_value) AS metric_value,
           CASE WHEN fresh IS NULL THEN 'kept' WHEN logged.metric_value IS NULL THEN 'added' ELSE 'replaced' END
               AS origin
    FROM {_CURRENT_METRICS} logged
    FULL JOIN (UNPIVOT {_EVALUATED_RUNS} ON accuracy, f1_score, "precision", recall, auc_roc
               INTO NAME metric_name VALUE fresh) USING (run_id, metric_name)"""


def register_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model versions: each session's best run by logged metrics, numbered chronologically."""
    training_runs = load(spark, data_dir, "training_runs")
    metric_log = load(spark, data_dir, "run_metrics")
    return maintenance.register_winners(
        training_runs, metric_log, Scratch(spark).path("registry")
    )


MODEL_VERSIONS_SQL = f"""
    WITH measured AS (
        SELECT run_id, max(metric_value) FILTER (metric_name = 'f1_score') AS f1_score,
               max(metric_value) FILTER (metric_name = 'accuracy') AS accuracy,
               max(metric_value) FILTER (metric_name = 'auc_roc') AS auc_roc
        FROM {_CURRENT_METRICS} GROUP BY run_id),
    winners AS (
        SELECT * FROM training_runs JOIN measured USING (run_id)
        WHERE f1_score IS NOT NULL AND accuracy IS NOT NULL AND auc_roc IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY session_id ORDER BY f1_score DESC, accuracy DESC, auc_roc DESC, started_at, run_id) = 1)
    SELECT session_id, row_number() OVER (ORDER BY started_at, run_id)::INT AS version, run_id, model_name, f1_score
    FROM winners"""
