"""Build ten CSV reports from the review table, and derive the data series for four charts from those reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmill.operators import profile
from starmill.session import run_in_parallel
from starmill.sources import csv_reports
from starmill.sources.scratch import Scratch
from starmill.sources.tables import read_non_empty_table


@dataclass(frozen=True)
class ReportSpec:
    """A report's source summary, the transform applied to it, and the output schema, whose first column is the key."""

    summary: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]
    schema: str


REPORTS = {
    "summary_metrics": ReportSpec(
        profile.id_counts, profile.summary_metrics, "metric string, value bigint"
    ),
    "numeric_stats": ReportSpec(
        profile.column_totals,
        profile.numeric_stats,
        "summary string, star_rating double, helpful_votes double, total_votes double, review_length double",
    ),
    "missing_values": ReportSpec(
        profile.column_totals,
        profile.missing_values,
        "column_name string, missing_count bigint",
    ),
    "rating_distribution": ReportSpec(
        profile.cells,
        partial(profile.counts_by_value, dimension="star_rating"),
        "star_rating int, count bigint",
    ),
    "verified_distribution": ReportSpec(
        profile.cells,
        partial(profile.counts_by_frequency, dimension="verified_purchase"),
        "verified_purchase string, count bigint",
    ),
    "vine_distribution": ReportSpec(
        profile.cells,
        partial(profile.counts_by_frequency, dimension="vine"),
        "vine string, count bigint",
    ),
    "monthly_reviews": ReportSpec(
        profile.cells,
        partial(profile.counts_by_value, dimension="review_month"),
        "review_month string, count bigint",
    ),
    "top_products": ReportSpec(
        profile.id_counts,
        partial(profile.busiest, column="product_id"),
        "product_id string, count bigint",
    ),
    "top_customers": ReportSpec(
        profile.id_counts,
        partial(profile.busiest, column="customer_id"),
        "customer_id string, count bigint",
    ),
    "avg_votes_by_rating": ReportSpec(
        profile.cells,
        profile.averages_by_rating,
        "star_rating int, avg_helpful_votes double, avg_total_votes double, avg_review_length double",
    ),
}
# These summaries do not grow with the table, so a single task groups, sorts and writes each report without a shuffle.
SMALL_SUMMARIES = (profile.column_totals, profile.cells)
RATING_CHART_REPORTS = ("rating_distribution", "avg_votes_by_rating")


def write_reports(
    spark: SparkSession,
    table_path: str,
    reports_dir: str,
    names: Sequence[str] = tuple(REPORTS),
) -> None:
    """Overwrite ``<reports_dir>/<name>`` for each report, computing each required summary only once."""
    reviews = read_non_empty_table(spark, table_path, "the review table")
    with Scratch(spark) as scratch:

        def write_reports_for_summary(
            summary_fn: Callable[[DataFrame], DataFrame],
        ) -> None:
            summary_df = scratch.keep(summary_fn(reviews))
            if summary_fn in SMALL_SUMMARIES:
                summary_df = summary_df.coalesce(1)
            run_in_parallel(
                spark,
                lambda name: csv_reports.write_report(
                    REPORTS[name].derive(summary_df), f"{reports_dir}/{name}"
                ),
                [name for name in names if REPORTS[name].summary is summary_fn],
            )

        run_in_parallel(
            spark, write_reports_for_summary, {REPORTS[name].summary for name in names}
        )


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """Read a report with its declared schema, or return an empty DataFrame if it has not been written."""
    return csv_reports.read_report(spark, f"{reports_dir}/{name}", REPORTS[name].schema)


def read_report_metrics(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Unpivot all saved reports into one long-format table: ``report``, ``item``, ``measure``, ``amount``."""

    def unpivot_report(name: str) -> DataFrame:
        report = read_report(spark, reports_dir, name)
        key, *measures = report.columns
        return report.unpivot(
            [lit(name).alias("report"), col(key).cast("string").alias("item")],
            [col(measure).cast("double").alias(measure) for measure in measures],
            "measure",
            "amount",
        )

    return reduce(DataFrame.union, map(unpivot_report, REPORTS))


def rating_chart_series(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Build the data series for the three per-rating bar charts from the saved reports."""
    return profile.rating_series(
        *[read_report(spark, reports_dir, name) for name in RATING_CHART_REPORTS]
    )


def verified_chart_series(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Build the data series for the verified-purchase pie chart from the saved report."""
    return profile.verified_shares(
        read_report(spark, reports_dir, "verified_distribution")
    )
