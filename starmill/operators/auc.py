"""Compute one-vs-rest ROC AUC for many runs at once.

AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting as half.
Pairs are never materialized. Each score range is summarized by its positive count, negative count and
Mann-Whitney U statistic (``wins``). Adjacent ranges can be merged because every positive outranks all negatives
in lower ranges.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    nanvl,
    percentile_approx,
    spark_partition_id,
    split,
    try_divide,
    when,
)

from starmill.functions.generators import explode_rows
from starmill.operators.estimates import coalesce_for_sketches
from starmill.operators.skew import VALUE_OVERHEAD_BYTES, max_broadcast_bytes
from starmill.operators.tallies import row_weight
from starmill.schemas import LABELS

CURVE_KEYS = ("run_id", "label")

# Positives and negatives each have a rank error of up to 1/(2 * 500) + 1/2000, so the AUC error is at most 0.003.
NUM_QUANTILES = 500
QUANTILE_ACCURACY = 2000
# Exact AUC bisects each curve until it has more slices than shuffle partitions, up to this many times.
MAX_BISECTION_STEPS = 10


def _label_score(label: Column | int) -> Column:
    """Return the label's probability, or its raw score if the row has no probabilities; null if missing or NaN."""
    return nanvl(
        get(coalesce("probability", "raw_prediction"), label), lit(None).cast("double")
    )


def _aggregate_by_score(scored: DataFrame) -> DataFrame:
    """Aggregate rows into one range per distinct score, within which all pairs are ties."""
    score_counts = scored.groupBy(*CURVE_KEYS, "score").agg(
        F.sum(when(col("is_positive"), col("weight")).otherwise(0)).alias("positives"),
        F.sum(when(~col("is_positive"), col("weight")).otherwise(0)).alias("negatives"),
    )
    return score_counts.withColumn("wins", 0.5 * col("positives") * col("negatives"))


def _merge_ranges(ranges: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    with_cross_range_pairs = ranges.withColumn(
        "wins", col("wins") + col("positives") * negatives_below
    )
    return with_cross_range_pairs.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    )


def _auc_from_counts() -> Column:
    return try_divide("wins", col("positives").cast("double") * col("negatives"))


def _with_score_slices(ranges: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``slice``, a bucket index that increases with the score and splits each curve roughly evenly.

    Scores are bucketed by binary search over their curve's quantiles, which needs a pass over the predictions but
    no large shuffle. Falls back to range partitioning if there are too many runs to broadcast their quantiles.
    """
    spark = predictions.sparkSession
    search_depth = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length(),
        MAX_BISECTION_STEPS,
    )
    fractions = _fractions_literal(
        i / 2**search_depth for i in range(1, 2**search_depth)
    )
    quantiles = explode_rows(
        {
            "label": label,
            "bounds": percentile_approx(
                _label_score(label), fractions, 4 * 2**search_depth
            ),
        }
        for label in LABELS
    )
    max_curves = max(
        max_broadcast_bytes(spark) // (8 * 2**search_depth + VALUE_OVERHEAD_BYTES), 0
    )
    bounds = (
        coalesce_for_sketches(predictions)
        .groupBy("run_id")
        .agg(quantiles)
        .limit(max_curves + 1)
        .toArrow()
    )
    if len(bounds) > max_curves:
        return ranges.repartitionByRange(*CURVE_KEYS, "score").withColumn(
            "slice", spark_partition_id()
        )

    bucketed = ranges.join(
        broadcast(spark.createDataFrame(bounds)), list(CURVE_KEYS), "left"
    ).withColumn("slice", lit(0))
    for step in (2**level for level in reversed(range(search_depth))):
        is_above = col("score") > get("bounds", col("slice") + step - 1)
        bucketed = bucketed.withColumn(
            "slice", col("slice") + when(is_above, step).otherwise(0)
        )
    return bucketed.drop("bounds")


def _fractions_literal(fractions: Iterable[float]) -> Column:
    """Build the fractions array from a single string literal to avoid adding hundreds of nodes to the query plan."""
    return split(lit(",".join(map(str, fractions))), ",").cast("array<double>")


def auc_per_class(predictions: DataFrame) -> DataFrame:
    """Compute the exact AUC for each run and label; null if there are no positives or no negatives.

    Rows are aggregated by score, and the distinct scores are split into slices of roughly equal size, so a
    skewed run (say, a third of all rows) is ranked by many tasks instead of one.
    """
    score = _label_score(col("curve_label"))
    # Keep unscored rows with zero weight so that every run gets all five labels.
    scored = predictions.withColumn("curve_label", explode(lit(list(LABELS)))).select(
        "run_id",
        col("curve_label").alias("label"),
        score.alias("score"),
        (col("label") == col("curve_label")).alias("is_positive"),
        when(score.isNotNull(), row_weight(predictions)).otherwise(0).alias("weight"),
    )
    slices = _merge_ranges(
        _with_score_slices(_aggregate_by_score(scored), predictions),
        [*CURVE_KEYS, "slice"],
        order="score",
    )
    curves = _merge_ranges(slices, CURVE_KEYS, order="slice")
    return curves.select(
        *CURVE_KEYS, "positives", "negatives", _auc_from_counts().alias("auc")
    )


def macro_auc(per_class_auc: DataFrame) -> DataFrame:
    """Average each run's AUC over the labels for which it is defined; 0 if there are none."""
    return per_class_auc.groupBy("run_id").agg(
        count("auc").cast("int").alias("defined_labels"),
        coalesce(avg("auc"), lit(0.0)).alias("auc_roc"),
    )


def estimate_auc_per_class(predictions: DataFrame) -> DataFrame:
    """Approximate ``auc_per_class`` to within 0.003 in a single pass that shuffles only quantile sketches.

    Evenly spaced quantiles approximate the positive and negative score distributions. The error bound is
    rank-based, so it holds regardless of how the scores are scaled or clustered.
    """
    fractions = _fractions_literal(
        (i + 0.5) / NUM_QUANTILES for i in range(NUM_QUANTILES)
    )
    sketch_exprs = []
    for label in LABELS:
        for is_positive in (True, False):
            score = when((col("label") == label) == is_positive, _label_score(label))
            quantiles = percentile_approx(score, fractions, QUANTILE_ACCURACY)
            sketch_exprs.append(
                {
                    "label": label,
                    "is_positive": is_positive,
                    "rows": count(score),
                    "scores": quantiles,
                }
            )
    sketches = (
        coalesce_for_sketches(predictions)
        .groupBy("run_id")
        .agg(explode_rows(sketch_exprs))
    )
    # Each quantile is weighted by its sketch's full row count, which scales the totals but leaves the AUC unchanged.
    scored = sketches.select(
        *CURVE_KEYS,
        explode_outer("scores").alias("score"),
        "is_positive",
        col("rows").alias("weight"),
    )
    curves = _merge_ranges(
        _aggregate_by_score(scored), CURVE_KEYS, order="score"
    ).withColumn("auc", _auc_from_counts())
    counts = [
        expr(f"{name} div {NUM_QUANTILES}").alias(name)
        for name in ("positives", "negatives")
    ]
    return curves.select(*CURVE_KEYS, *counts, "auc")
