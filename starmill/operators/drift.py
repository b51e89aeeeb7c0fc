"""Measure rating and feature drift between stored and new reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    try_divide,
)

from starmill.operators.tallies import row_weight
from starmill.schemas import FEATURE_TABLE_COLUMNS
from starmill.session import create_local_df
from starmill.sources.scratch import Scratch

COMPARED_DATASETS = ("stored", "new")


def feature_drift(
    stored_df: DataFrame, new_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each column of two feature tables: each side's count and mean of its non-null values, and ``distance``.

    That is the exact Kolmogorov-Smirnov statistic, or null if a side has no value. Equal values are counted
    together first, and the distinct ones are walked in slices, so no task takes a whole column.
    """
    values = _unpivot_values(stored_df, "stored").unionByName(
        _unpivot_values(new_df, "new")
    )
    counts = scratch.keep(
        values.groupBy("column_name", "value").agg(
            *[F.sum(dataset).alias(dataset) for dataset in COMPARED_DATASETS]
        )
    )
    totals = counts.groupBy("column_name").agg(
        *[F.sum(dataset).alias(f"{dataset}_count") for dataset in COMPARED_DATASETS],
        *[
            try_divide(F.sum(col(dataset) * col("value")), F.sum(dataset)).alias(
                f"{dataset}_mean"
            )
            for dataset in COMPARED_DATASETS
        ],
    )
    # Scaling by both counts makes each difference in proportions an integer, so equal distributions give exactly 0.
    scaled_diff = _multiply_as_decimal("stored", "new_count") - _multiply_as_decimal(
        "new", "stored_count"
    )
    diffs = counts.join(broadcast(totals), "column_name").select(
        "column_name", "value", scaled_diff.alias("step")
    )
    partitioned = diffs.repartitionByRange("column_name", "value").withColumn(
        "slice", spark_partition_id()
    )
    segments = partitioned.withColumns({"highest": col("step"), "lowest": col("step")})
    prefix_extrema = _merge_prefix_sums(
        _merge_prefix_sums(segments, ["column_name", "slice"], "value"),
        ["column_name"],
        "slice",
    )

    max_abs_diff = greatest(F.abs("highest"), F.abs("lowest")).cast("double")
    column_names_df = create_local_df(
        stored_df.sparkSession, zip(FEATURE_TABLE_COLUMNS), "column_name string"
    )
    return column_names_df.join(
        totals.join(prefix_extrema, "column_name"), "column_name", "left"
    ).select(
        "column_name",
        *[
            coalesce(f"{dataset}_count", lit(0)).alias(f"{dataset}_count")
            for dataset in COMPARED_DATASETS
        ],
        *[f"{dataset}_mean" for dataset in COMPARED_DATASETS],
        try_divide(
            max_abs_diff,
            _multiply_as_decimal("stored_count", "new_count").cast("double"),
        ).alias("distance"),
    )


def _unpivot_values(df: DataFrame, dataset: str) -> DataFrame:
    weights = [
        (row_weight(df) * int(name == dataset)).alias(name)
        for name in COMPARED_DATASETS
    ]
    columns = [col(name).cast("double").alias(name) for name in FEATURE_TABLE_COLUMNS]
    return df.unpivot(weights, columns, "column_name", "value").where(
        col("value").isNotNull()
    )


def _multiply_as_decimal(left: str, right: str) -> Column:
    return col(left).cast("decimal(18)") * col(right).cast("decimal(18)")


def _merge_prefix_sums(
    segments: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Merge ordered segments, each with a total (``step``) and max and min prefix sums (``highest``, ``lowest``)."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = segments.withColumn(
        "start", coalesce(F.sum("step").over(preceding_window), lit(0))
    )
    return with_offsets.groupBy(*keys).agg(
        F.sum("step").alias("step"),
        F.max(col("start") + col("highest")).alias("highest"),
        F.min(col("start") + col("lowest")).alias("lowest"),
    )
