"""Approximate review profiling with sketches. Each query makes a single pass and shuffles only the sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    desc,
    get,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    size,
    struct,
    trunc,
    when,
    xxhash64,
)

from starmill.functions.aggregates import build_hll_sketch, estimate_distinct
from starmill.functions.generators import explode_rows
from starmill.operators.profile import DISTINCT_METRICS, TOP_N
from starmill.schemas import NUMERIC_COLUMNS

# Maximum number of partial sketches of each kind that a query has to merge.
MAX_SKETCH_TASKS = 8192
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Number of frequent-item sketches. Spark rounds each one's capacity up to 8,192, the next power of two.
ID_BUCKETS = 32
COUNTERS_PER_BUCKET = 6000


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count so that the number of sketches to merge stays bounded as the table grows."""
    return df.coalesce(MAX_SKETCH_TASKS)


def summary_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct counts of reviews, products and customers."""
    totals = coalesce_for_sketches(reviews).agg(
        count("*").alias("total_records"),
        *[
            estimate_distinct(build_hll_sketch(name)).alias(metric)
            for name, metric in DISTINCT_METRICS.items()
        ],
    )
    return totals.unpivot([], totals.columns, "metric", "value")


def monthly_reach(reviews: DataFrame) -> DataFrame:
    """Estimate distinct customers, distinct products and cumulative distinct customers for each month."""
    monthly_stats = (
        coalesce_for_sketches(reviews.where(col("review_date").isNotNull()))
        .groupBy(trunc("review_date", "month").alias("month"))
        .agg(
            count("*").alias("count"),
            build_hll_sketch("customer_id").alias("customer_sketch"),
            estimate_distinct(build_hll_sketch("product_id")).alias("products"),
        )
    )
    # The unpartitioned window holds only one sketch per calendar month, regardless of table size.
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_stats.select(
        date_format("month", "yyyy-MM").alias("review_month"),
        "count",
        estimate_distinct(col("customer_sketch")).alias("customers"),
        "products",
        estimate_distinct(
            hll_union_agg("customer_sketch").over(cumulative_window)
        ).alias("customers_to_date"),
    )


def numeric_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate quartiles and tail percentiles of ratings, votes and lengths. Each result is an observed value."""
    fractions = [percent / 100 for percent in PERCENTILES]
    stats = coalesce_for_sketches(reviews).agg(
        *[count(name).alias(f"count_{name}") for name in NUMERIC_COLUMNS],
        *[
            percentile_approx(name, fractions, QUANTILE_ACCURACY).alias(name)
            for name in NUMERIC_COLUMNS
        ],
    )
    return stats.select(
        explode_rows(
            {
                "column_name": name,
                "percent": percent,
                "count": col(f"count_{name}"),
                "value": get(name, i),
            }
            for name in NUMERIC_COLUMNS
            for i, percent in enumerate(PERCENTILES)
        )
    )


def busiest_ids(reviews: DataFrame) -> DataFrame:
    """Estimate the top ten products and customers by review count, using fixed-size frequent-item sketches.

    Ids are hashed into buckets with one sketch each. The count error is about 3.5 / 8,192 of the bucket's rows,
    excluding those of its most frequent ids, which is far below 0.01% of the table.
    """
    ids = coalesce_for_sketches(reviews).select(
        col("product_id").alias("product"), col("customer_id").alias("customer")
    )
    buckets = (
        ids.unpivot([], ids.columns, "kind", "id")
        .groupBy("kind", pmod(xxhash64("id"), lit(ID_BUCKETS)))
        .agg(
            call_function(
                "approx_top_k", col("id"), lit(TOP_N), lit(COUNTERS_PER_BUCKET)
            ).alias("top"),
            F.min("id").alias("any_id"),
        )
    )
    # A sketch returns no ids if all counts are below its error bound. Any id in that bucket is then a valid fallback.
    fallback = array(
        struct(col("any_id").alias("item"), lit(1).cast("bigint").alias("count"))
    )
    candidates = buckets.select(
        "kind", inline(when(size("top") > 0, col("top")).otherwise(fallback))
    )
    rank = row_number().over(Window.partitionBy("kind").orderBy(desc("count"), "item"))
    ranked = candidates.select(
        "kind",
        rank.alias("rank"),
        col("item").alias("id"),
        col("count").alias("estimated_count"),
    )
    return ranked.where(col("rank") <= TOP_N)
