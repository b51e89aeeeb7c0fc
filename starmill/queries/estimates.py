"""Low-cost approximate profiling queries on the ``reviews`` table."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators import estimates
from starmill.sources.tables import load


def approx_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and approximate distinct id counts (0.8% standard error)."""
    return estimates.summary_metrics(load(spark, data_dir, "reviews"))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per month, and cumulative distinct customers through each month."""
    return estimates.monthly_reach(load(spark, data_dir, "reviews"))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of ratings, votes and review lengths to show skew that the mean hides."""
    return estimates.numeric_quantiles(load(spark, data_dir, "reviews"))


def approx_top_products_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten products and customers by review count, with errors within 0.01% of the total row count."""
    return estimates.busiest_ids(load(spark, data_dir, "reviews"))
