"""Fit one logistic regression rating model per group, such as per product category.

Groups can be numerous and heavily skewed. A group with few distinct examples is fitted in a single task. Larger
groups stay distributed and are fitted together: in each Newton iteration, every task computes partial sums of
the loss and its derivatives over its partition, and Spark aggregates them by group.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    lit,
    posexplode,
    when,
)

from starmill.models import newton
from starmill.operators.skew import broadcast_if_small
from starmill.operators.tallies import row_weight
from starmill.schemas import FEATURES, LABELS
from starmill.session import create_local_df
from starmill.sources.scratch import Scratch

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

# Maximum distinct feature rows (about 8 MB) for a group to be fitted in a single task.
POINTS_PER_TASK = 100_000
# Batch size for fitting large groups. Bounds the sums collected to the driver on each pass.
GROUPS_PER_PASS = 1000
LABEL_WEIGHT_COLUMNS = [f"weight_{label}" for label in LABELS]
MODEL_SCHEMA = (
    "group string, example_rows bigint, baseline_log_loss double, log_loss double, "
    "coefficients array<double>, labels array<int>"
)


def fit_per_group(
    examples: DataFrame,
    group_col: str,
    scratch: Scratch,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Fit a model for each value of the string column ``group_col``, including null, and return one row per model.

    ``coefficients`` has six values for each of the observed ``labels``: five for the features, then the intercept.
    ``baseline_log_loss`` is the loss of always predicting the group's label distribution.
    """
    points = scratch.keep(_aggregate_points(examples, col(group_col)))
    large_groups = scratch.keep(
        _group_sizes(points).where(col("points") > points_per_task)
    )

    large_group_keys = broadcast_if_small(
        large_groups.select(col("group").alias("name"))
    )
    small_group_points = points.join(
        large_group_keys, col("group").eqNullSafe(col("name")), "left_anti"
    )
    models = [_fit_groups_in_pandas(small_group_points)]
    pending_groups = large_groups.toLocalIterator()
    while groups := list(islice(pending_groups, GROUPS_PER_PASS)):
        with Scratch(points.sparkSession) as batch_scratch:
            models.append(
                scratch.keep(
                    _fit_groups_distributed(
                        batch_scratch.keep(_with_group_slots(points, groups)), groups
                    )
                )
            )
    return reduce(DataFrame.union, models).withColumnRenamed("group", group_col)


def fit_overall(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Run one distributed fit on all examples. The result has the ``fit_per_group`` layout; no rows for empty input.

    Newton's method converges even when a few extreme vote counts stall Spark ML's L-BFGS solver.
    A constant feature gets a coefficient of 0 instead of absorbing part of the intercept.
    """
    # Sort for deterministic rounding, so fits are reproducible even when separable labels leave no finite optimum.
    points = scratch.keep(
        _aggregate_points(examples, lit("")).sortWithinPartitions(*FEATURES)
    )
    groups = _group_sizes(
        points, *[(F.min(name) == F.max(name)).alias(name) for name in FEATURES]
    ).take(1)
    zeroed_features = {
        name: lit(0) for group in groups for name in FEATURES if group[name]
    }
    return _fit_groups_distributed(
        points.withColumns(zeroed_features | {"slot": lit(0)}), groups
    )


def overall_coefficients(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``fit_overall`` model's ``coefficient`` for each ``label`` and ``term``, with its log loss."""
    model = fit_overall(examples, scratch)
    terms = [*FEATURES, "intercept"]
    return model.select(
        "labels", "log_loss", posexplode("coefficients").alias("at", "coefficient")
    ).select(
        get("labels", (col("at") / len(terms)).cast("int")).alias("label"),
        get(lit(terms), col("at") % len(terms)).alias("term"),
        "coefficient",
        "log_loss",
    )


def _aggregate_points(examples: DataFrame, group_key: Column) -> DataFrame:
    """Return each group's distinct feature rows, with one weight column per label."""
    weights = [
        F.sum(when(col("label") == label, row_weight(examples)).otherwise(0)).alias(
            name
        )
        for label, name in zip(LABELS, LABEL_WEIGHT_COLUMNS)
    ]
    return examples.groupBy(group_key.alias("group"), *FEATURES).agg(*weights)


def _group_sizes(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    label_weights = array(*map(F.sum, LABEL_WEIGHT_COLUMNS))
    return points.groupBy("group").agg(
        count("*").alias("points"), label_weights.alias("label_weights"), *extra_aggs
    )


def _fit_groups_in_pandas(points: DataFrame) -> DataFrame:
    def fit_group(key, pdf):
        features = pdf[list(FEATURES)].to_numpy(float)
        weights = pdf[LABEL_WEIGHT_COLUMNS].to_numpy(float)
        optimizer = newton.NewtonOptimizer(weights.sum(axis=0), len(FEATURES))
        while not optimizer.is_done:
            optimizer.advance(
                newton.compute_loss_and_derivatives(
                    optimizer.trial, features, weights[:, optimizer.occurs]
                )
            )
        return pd.DataFrame([(*key, *optimizer.result())])

    return points.groupBy("group").applyInPandas(fit_group, MODEL_SCHEMA)


def _with_group_slots(points: DataFrame, groups: Sequence[Row]) -> DataFrame:
    """Filter points to ``groups`` (at most ``GROUPS_PER_PASS``), replacing the group key with its index, ``slot``."""
    slots = create_local_df(
        points.sparkSession,
        enumerate(group["group"] for group in groups),
        "slot int, name string",
    )
    return points.join(broadcast(slots), col("group").eqNullSafe(col("name"))).drop(
        "group", "name"
    )


def _fit_groups_distributed(
    indexed_points: DataFrame, groups: Sequence[Row]
) -> DataFrame:
    """Fit the groups with one pass over their materialized points per iteration."""
    spark = indexed_points.sparkSession
    optimizers = [
        newton.NewtonOptimizer(np.array(group["label_weights"], float), len(FEATURES))
        for group in groups
    ]
    indexed_points = indexed_points.select("slot", *FEATURES, *LABEL_WEIGHT_COLUMNS)
    while active_optimizers := {
        slot: optimizer
        for slot, optimizer in enumerate(optimizers)
        if not optimizer.is_done
    }:
        for slot, sums in _aggregate_loss_sums(
            indexed_points, active_optimizers
        ).items():
            active_optimizers[slot].advance(sums)
    return create_local_df(
        spark,
        [
            (group["group"], *optimizer.result())
            for group, optimizer in zip(groups, optimizers)
        ],
        MODEL_SCHEMA,
    )


def _aggregate_loss_sums(
    indexed_points: DataFrame, active_optimizers: dict[int, newton.NewtonOptimizer]
) -> dict[int, np.ndarray]:
    """Sum ``newton.compute_loss_and_derivatives`` over each active optimizer's points (at most 931 values each)."""

    def compute_partition_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        totals = {}
        for pdf in batches:
            for slot, group_pdf in pdf.groupby("slot"):
                optimizer = active_optimizers[slot]
                weights = group_pdf[LABEL_WEIGHT_COLUMNS].to_numpy(float)[
                    :, optimizer.occurs
                ]
                sums = newton.compute_loss_and_derivatives(
                    optimizer.trial, group_pdf[list(FEATURES)].to_numpy(float), weights
                )
                totals[slot] = totals.get(slot, 0) + sums
        for slot, sums in totals.items():
            yield pd.DataFrame(
                {"slot": slot, "position": np.arange(len(sums)), "value": sums}
            )

    partial_sums = indexed_points.where(
        col("slot").isin(*active_optimizers)
    ).mapInPandas(compute_partition_sums, "slot int, position int, value double")
    totals_pdf = (
        partial_sums.groupBy("slot", "position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .to_pandas()
    )
    return {
        slot: group_pdf["value"].to_numpy()
        for slot, group_pdf in totals_pdf.sort_values("position").groupby("slot")
    }
