"""Command-line interface with one subcommand per job. Each command's docstring is used as its help text."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starmill.errors import StarmillError
from starmill.models.classifiers import FOREST_BUNDLES
from starmill.models.run_store import RunStore
from starmill.operators.drift import feature_drift
from starmill.operators.features import mean_word_count, measure
from starmill.plans import maintenance, reports
from starmill.plans.features import (
    build_feature_table,
    read_feature_table,
    refresh_feature_table,
)
from starmill.plans.installation import STAGES, ReviewPipeline
from starmill.plans.publish import publish_exports
from starmill.plans.training import REGISTERED_MODEL_NAME, train_and_compare
from starmill.plans.tuning import DEPTHS, TUNED_MODEL_NAME, tune_trees
from starmill.queries import catalog
from starmill.session import get_or_create_session
from starmill.sources.compaction import ROWS_PER_FILE, compact
from starmill.sources.scratch import Scratch
from starmill.sources.snapshots import Snapshots
from starmill.sources.tables import read_non_empty_table, read_table
from starmill.sources.topics import open_topic
from starmill.streaming import monitors, scoring
from starmill.streaming.export_files import start_file_ingest
from starmill.streaming.ingest import start_monitored_ingest
from starmill.streaming.product_counts import ProductCounts
from starmill.streaming.runner import await_queries

MAX_DISPLAY_ROWS = 200
MONITORS = {
    "rating-counts": monitors.start_rating_counts,
    "monthly-reviews": monitors.start_monthly_reviews,
    "top-products": monitors.start_top_products,
    "averages-by-rating": monitors.start_averages_by_rating,
    "missing-values": monitors.start_missing_values,
    "hourly-intake": monitors.start_hourly_intake,
    "estimated-summary": monitors.start_estimated_summary,
}

PARSER = argparse.ArgumentParser(
    prog="starmill", description="Product-review analytics on Spark."
)
PARSER.add_argument(
    "--master", help="Spark master, such as local[*]; not needed under spark-submit"
)
PARSER.add_argument(
    "--conf", action="append", default=[], metavar="KEY=VALUE", help="a Spark setting"
)
COMMANDS = PARSER.add_subparsers(required=True, metavar="command")


def define_argument(name: str, help: str, **options) -> tuple[str, dict]:
    """Build an argparse argument spec. A ``--`` option is required unless it has a default."""
    if name.startswith("--") and "default" not in options:
        options["required"] = True
    return name, {"help": help, **options}


def define_flag(name: str, help: str) -> tuple[str, dict]:
    return define_argument(name, help, action="store_true", default=False)


def command(name: str, *arg_specs: tuple[str, dict]) -> Callable:
    """Return a decorator that registers a ``(spark, args)`` function as a subcommand."""

    def register(job: Callable) -> Callable:
        parser = COMMANDS.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        for arg_name, options in arg_specs:
            parser.add_argument(arg_name, **options)
        parser.set_defaults(job=job)
        return job

    return register


def starting_point(text: str) -> str | datetime:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def show(df: DataFrame, title: str | None = None) -> None:
    if title:
        print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=100)


def show_reports(spark: SparkSession, reports_dir: str) -> None:
    """Print each saved report in full, with null counts sorted in descending order."""
    for name in reports.REPORTS:
        report_df = reports.read_report(spark, reports_dir, name)
        if name == "missing_values":
            report_df = report_df.orderBy(
                "missing_count", "column_name", ascending=[False, True]
            )
        print(name)
        report_df.show(report_df.count(), truncate=False)


FILES_ARG = define_argument(
    "--files", "export files: a file, a folder or a glob pattern"
)
TOPIC_ARG = define_argument(
    "--topic",
    "kafka://host:port/name[?partitions=N], or a folder that stands in",
    type=open_topic,
)
REVIEWS_ARG = define_argument("--reviews", "the review table")
FEATURES_ARG = define_argument("--features", "the feature table")
REPORTS_ARG = define_argument("--reports", "the folder of the CSV reports")
RUNS_ARG = define_argument("--runs", "the folder of the run store")
MODEL_ARG = define_argument(
    "--model", "the registered name of the model", default=REGISTERED_MODEL_NAME
)
OUTPUT_ARG = define_argument("--output", "where to write the result")
CHECKPOINT_ARG = define_argument(
    "--checkpoint", "the folder in which the stream keeps its progress"
)
QUARANTINE_ARG = define_argument(
    "--quarantine", "a table for the lines with a wrong field count", default=None
)
INTERVAL_ARG = define_argument(
    "--interval",
    "keep running with a batch this often, e.g. '10 seconds'",
    default=None,
)
ROOT_ARG = define_argument("--root", "the folder of the installation")


@command("publish", FILES_ARG, TOPIC_ARG, QUARANTINE_ARG)
def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one JSON message per well-formed line of the export files."""
    publish_exports(spark, args.files, args.topic, args.quarantine)


@command(
    "ingest",
    TOPIC_ARG,
    REVIEWS_ARG,
    CHECKPOINT_ARG,
    define_argument("--counts", "the folder of the live counts per rating"),
    define_argument(
        "--start",
        "at the first start: earliest, latest or a UTC time",
        type=starting_point,
        default="earliest",
    ),
    define_flag("--distinct", "drop copies of reviews that were ingested before"),
    INTERVAL_ARG,
)
def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the topic's reviews to the review table and count them per rating."""
    if args.start == "earliest":
        messages_df = args.topic.stream(spark)
    else:
        messages_df = args.topic.stream_from(
            spark, None if args.start == "latest" else args.start, args.checkpoint
        )
    await_queries(
        *start_monitored_ingest(
            messages_df,
            args.reviews,
            args.checkpoint,
            args.counts,
            args.interval,
            args.distinct,
        )
    )


@command(
    "watch",
    define_argument("--files", "the folder to watch"),
    REVIEWS_ARG,
    CHECKPOINT_ARG,
    QUARANTINE_ARG,
    INTERVAL_ARG,
)
def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each new export file directly into the review table."""
    await_queries(
        start_file_ingest(
            spark,
            args.files,
            args.reviews,
            args.checkpoint,
            args.quarantine,
            interval=args.interval,
        )
    )


@command(
    "monitor",
    define_argument("name", "the report to keep current", choices=MONITORS),
    TOPIC_ARG,
    OUTPUT_ARG,
    INTERVAL_ARG,
)
def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a report as messages arrive."""
    await_queries(
        MONITORS[args.name](args.topic.stream(spark), args.output, args.interval)
    )
    show(monitors.read_latest_result(spark, args.output))


@command("reports", REVIEWS_ARG, REPORTS_ARG)
def write_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and print the ten reports on the review table."""
    reports.write_reports(spark, args.reviews, args.reports)
    show_reports(spark, args.reports)


@command("charts", REPORTS_ARG)
def charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the per-rating and verified-purchase chart series from the saved reports."""
    show(reports.rating_chart_series(spark, args.reports), "per rating")
    show(reports.verified_chart_series(spark, args.reports), "verified purchases")


@command(
    "features",
    REVIEWS_ARG,
    FEATURES_ARG,
    define_flag(
        "--refresh",
        "read only the reviews that were appended since the feature table was built",
    ),
)
def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature table from the review table."""
    job = refresh_feature_table if args.refresh else build_feature_table
    job(spark, args.reviews, args.features)


@command(
    "stream-features", TOPIC_ARG, REVIEWS_ARG, OUTPUT_ARG, CHECKPOINT_ARG, INTERVAL_ARG
)
def stream_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append features for incoming reviews to a table, comparing length to the stored reviews' mean word count."""
    mean = mean_word_count(
        measure(read_non_empty_table(spark, args.reviews, "the review table"))
    )
    await_queries(
        scoring.start_feature_extraction(
            args.topic.stream(spark), mean, args.output, args.checkpoint, args.interval
        )
    )


@command(
    "train",
    FEATURES_ARG,
    RUNS_ARG,
    MODEL_ARG,
    define_argument(
        "--forest-bundles",
        "how many bundles of examples the forest draws from",
        type=int,
        default=FOREST_BUNDLES,
    ),
)
def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and compare the five rating models, log their runs and register the best model."""
    show(
        train_and_compare(
            spark,
            args.features,
            RunStore(spark, args.runs),
            args.model,
            args.forest_bundles,
        )
    )


@command(
    "tune",
    FEATURES_ARG,
    RUNS_ARG,
    define_argument(
        "--model", "the registered name of the winner", default=TUNED_MODEL_NAME
    ),
    define_argument(
        "--depths", "the depths to try", type=int, nargs="+", default=DEPTHS
    ),
)
def tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate decision trees and random forests at several depths, and register the best model."""
    registry = RunStore(spark, args.runs).registry
    show(
        tune_trees(
            read_feature_table(spark, args.features), registry, args.model, args.depths
        )
    )


@command(
    "drift",
    FEATURES_ARG,
    define_argument(
        "--new", "the features of new reviews, as stream-features writes them"
    ),
)
def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how far the ratings and features of new reviews lie from those of the feature table."""
    baseline_df = read_table(spark, args.features, "the feature table")
    new_df = read_table(spark, args.new, "the new features")
    with Scratch(spark) as scratch:
        show(feature_drift(baseline_df, new_df, scratch))


@command("history", RUNS_ARG)
def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the logged runs and their metrics, latest session first."""
    show(RunStore(spark, args.runs).history())


@command(
    "score",
    TOPIC_ARG,
    RUNS_ARG,
    MODEL_ARG,
    define_argument(
        "--version",
        "the version of the model, by default the latest",
        type=int,
        default=None,
    ),
    OUTPUT_ARG,
    CHECKPOINT_ARG,
    INTERVAL_ARG,
)
def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score incoming reviews with the registered model and append the predicted ratings to a table."""
    model = RunStore(spark, args.runs).registry.load(args.model, args.version)
    await_queries(
        scoring.start_scoring(
            args.topic.stream(spark), model, args.output, args.checkpoint, args.interval
        )
    )


@command("quarantine", TOPIC_ARG, OUTPUT_ARG)
def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the messages that ingestion rejects, each with its rejection reason."""
    maintenance.quarantine_messages(args.topic.read(spark), args.output)


@command("backfill", TOPIC_ARG, REVIEWS_ARG, OUTPUT_ARG)
def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the topic's backlog to a copy of the review table in a single batch."""
    maintenance.copy_reviews(
        read_table(spark, args.reviews, "the review table"), args.output
    )
    maintenance.backfill(args.topic.read(spark), args.output)


@command(
    "compact",
    REVIEWS_ARG,
    define_argument(
        "--rows-per-file", "the most rows in a file", type=int, default=ROWS_PER_FILE
    ),
)
def compact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files written during ingestion into a few large files."""
    compact(spark, args.reviews, args.rows_per_file)


@command("upsert", TOPIC_ARG, REVIEWS_ARG, OUTPUT_ARG)
def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the topic into a versioned copy of the review table, keeping the latest version of each review."""
    reviews_df = read_table(spark, args.reviews, "the review table")
    maintenance.upsert(
        reviews_df, args.topic.read(spark), Snapshots(spark, args.output)
    )


@command("count-products", TOPIC_ARG, REVIEWS_ARG, OUTPUT_ARG, INTERVAL_ARG)
def count_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize per-product counts from the review table, then update them incrementally from the topic."""
    counts = ProductCounts(spark, args.output)
    counts.initialise(read_table(spark, args.reviews, "the review table"))
    await_queries(counts.follow(args.topic.stream(spark), args.interval))
    show(counts.read())


@command(
    "evaluate",
    define_argument("--predictions", "the table of scored test rows"),
    RUNS_ARG,
    OUTPUT_ARG,
)
def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate scored runs and merge the results into a table of the run store's latest metrics."""
    predictions_df = read_table(spark, args.predictions, "the predictions")
    metric_log_df = RunStore(spark, args.runs).table("run_metrics")
    maintenance.record_metrics(
        metric_log_df, predictions_df, Snapshots(spark, args.output)
    )


@command("winners", RUNS_ARG, OUTPUT_ARG)
def winners(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select each session's best run by its logged metrics and list the results as numbered versions."""
    store = RunStore(spark, args.runs)
    show(
        maintenance.register_winners(
            store.table("training_runs"), store.table("run_metrics"), args.output
        )
    )


@command(
    "run",
    ROOT_ARG,
    define_argument("--files", "export files, for the publish stage", default=None),
    define_argument(
        "--topic",
        "the topic to go through, by default a folder in the load",
        type=open_topic,
        default=None,
    ),
    define_argument(
        "--stages",
        "the stages to run, by default all",
        nargs="+",
        choices=STAGES,
        default=STAGES,
    ),
    define_flag("--reset", "begin with an empty load, to switch to another data set"),
    MODEL_ARG,
)
def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all or selected pipeline stages, from export files to a registered model, under one root directory."""
    pipeline = ReviewPipeline(spark, args.root, args.model, args.topic)
    if args.reset:
        pipeline.reset()
    pipeline.run(args.files, args.stages)
    if "reports" in args.stages:
        show_reports(spark, pipeline.path("reports"))


@command(
    "query",
    define_argument("name", "one of: %(choices)s", choices=catalog(), metavar="name"),
    define_argument("--data", "the data folder"),
    define_argument(
        "--output",
        "write the whole result to this new Parquet table instead of printing its start",
        default=None,
    ),
)
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    result_df = catalog()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show(result_df)


def main(argv: Sequence[str] | None = None) -> int:
    args = PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        args.job(
            get_or_create_session(
                args.master, dict(pair.partition("=")[::2] for pair in args.conf)
            ),
            args,
        )
    except StarmillError as error:
        print(f"starmill: {error}", file=sys.stderr)
        return 1
    return 0
