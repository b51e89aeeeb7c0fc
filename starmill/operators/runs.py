"""Compare training runs and keep their metrics up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from starmill.operators.auc import auc_per_class, macro_auc
from starmill.operators.evaluation import confusion_counts, weighted_metrics

METRICS = ("accuracy", "f1_score", "precision", "recall", "auc_roc")
# Metrics used to rank the runs in a session, highest precedence first.
RANKING_METRICS = ("f1_score", "accuracy", "auc_roc")
# Newly computed metrics that match to this many decimals differ only by floating-point summation order.
TIE_DECIMALS = 9


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row per run with its test row count and all five metrics."""
    auc_scores = macro_auc(auc_per_class(predictions))
    joined = weighted_metrics(confusion_counts(predictions)).join(auc_scores, "run_id")
    return joined.select("run_id", "test_rows", *METRICS)


def best_per_session(
    candidates: DataFrame, tie_decimals: int | None = None
) -> DataFrame:
    """Return each session's best run and ``candidates`` count. Ties are broken by earliest start, then lowest id."""
    metrics = [col(name) for name in RANKING_METRICS]
    if tie_decimals is not None:
        metrics = [F.round(metric, tie_decimals) for metric in metrics]
    sort_key = struct(*[-metric for metric in metrics], "started_at", "run_id")
    run_struct = struct(*[name for name in candidates.columns if name != "session_id"])
    sessions = candidates.groupBy("session_id").agg(
        count("*").cast("int").alias("candidates"),
        min_by(run_struct, sort_key).alias("best"),
    )
    return sessions.select("session_id", "candidates", "best.*")


def get_latest_metrics(metric_log: DataFrame) -> DataFrame:
    """Return the latest logged value per run and metric, taking the highest on ties. NaN entries are ignored."""
    latest_value = F.max(struct("logged_at", "metric_value"))["metric_value"]
    valid_entries = metric_log.where(~isnan("metric_value"))
    return valid_entries.groupBy("run_id", "metric_name").agg(
        latest_value.alias("metric_value")
    )


def pivot_metrics(current_metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per run with a column for each named metric. Missing metrics are null."""
    columns = [
        F.max(when(col("metric_name") == name, col("metric_value"))).alias(name)
        for name in names
    ]
    return current_metrics.groupBy("run_id").agg(*columns)


def upsert_metrics(current_metrics: DataFrame, evaluated_runs: DataFrame) -> DataFrame:
    """Upsert the metrics of evaluated runs. ``origin`` is 'kept', 'added' or 'replaced'."""
    existing = current_metrics.select(
        "run_id", "metric_name", col("metric_value").alias("stored")
    )
    updates = evaluated_runs.unpivot("run_id", list(METRICS), "metric_name", "fresh")
    origin = (
        when(col("fresh").isNull(), "kept")
        .when(col("stored").isNull(), "added")
        .otherwise("replaced")
    )
    return existing.join(updates, ["run_id", "metric_name"], "full").select(
        "run_id",
        "metric_name",
        coalesce("fresh", "stored").alias("metric_value"),
        origin.alias("origin"),
    )


def model_versions(runs: DataFrame, current_metrics: DataFrame) -> DataFrame:
    """Version each session's best run from 1 by start time, ignoring runs that lack a ranking metric."""
    best_runs = best_per_session(
        runs.join(pivot_metrics(current_metrics, RANKING_METRICS).dropna(), "run_id")
    )
    # The unpartitioned window holds only one row per training session.
    version = row_number().over(Window.orderBy("started_at", "run_id"))
    return best_runs.select(
        "session_id", version.alias("version"), "run_id", "model_name", "f1_score"
    )


def mark_best_runs(runs: DataFrame, best_runs: DataFrame) -> DataFrame:
    """Add a ``best_model`` flag that is true for the runs in ``best_runs``."""
    flagged = runs.join(
        best_runs.select("run_id", lit(True).alias("best_model")), "run_id", "left"
    )
    return flagged.fillna({"best_model": False})
