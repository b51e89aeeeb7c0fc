"""Classification metrics computed for multiple runs at once.

Predictions have ``run_id``, ``label``, ``prediction`` and an optional ``weight``. They are scanned once by
``confusion_counts``; every metric is derived from that small per-run aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from starmill.functions.aggregates import ratio_or_zero
from starmill.functions.generators import explode_rows
from starmill.operators.tallies import aggregate_weights
from starmill.schemas import LABELS


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count rows for each observed combination of run, label and prediction."""
    return aggregate_weights(
        predictions, "run_id", "label", "prediction"
    ).withColumnRenamed("weight", "count")


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def class_metrics(counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each class that appears in a run as a label or a prediction."""
    exploded = counts.select(
        "run_id",
        "count",
        (col("label") == col("prediction")).alias("is_correct"),
        explode_rows(
            [
                {"label": col("label"), "is_actual": True},
                {"label": col("prediction"), "is_actual": False},
            ]
        ),
    )
    class_counts = exploded.groupBy("run_id", "label").agg(
        _count_where(col("is_actual")).alias("actual_rows"),
        _count_where(~col("is_actual")).alias("predicted_rows"),
        _count_where(col("is_actual") & col("is_correct")).alias("correct_rows"),
    )
    actual = col("actual_rows")
    predicted = col("predicted_rows")
    correct = col("correct_rows")
    return class_counts.withColumns(
        {
            "precision": ratio_or_zero(correct, predicted),
            "recall": ratio_or_zero(correct, actual),
            "f1_score": ratio_or_zero(2 * correct, actual + predicted),
        }
    )


def weighted_metrics(counts: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall for each run."""
    total_rows = F.sum("actual_rows")
    weighted_averages = [
        (F.sum(col(name) * col("actual_rows")) / total_rows).alias(name)
        for name in ("f1_score", "precision")
    ]
    # Support-weighted recall is equal to accuracy.
    accuracy = F.sum("correct_rows") / total_rows
    return (
        class_metrics(counts)
        .groupBy("run_id")
        .agg(
            total_rows.alias("test_rows"),
            accuracy.alias("accuracy"),
            *weighted_averages,
            accuracy.alias("recall"),
        )
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Build a 5x5 matrix of actual vs. predicted star rating per run, ignoring other labels and predictions."""
    exploded = counts.withColumn(
        "actual_rating", explode(lit([label + 1 for label in LABELS]))
    )
    is_actual = col("label") == col("actual_rating") - 1
    return exploded.groupBy("run_id", "actual_rating").agg(
        *[
            _count_where(is_actual & (col("prediction") == label)).alias(
                f"predicted_{label + 1}"
            )
            for label in LABELS
        ]
    )
