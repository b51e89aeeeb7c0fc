"""End-to-end queries that run several stages of a fresh pipeline, starting from the export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmill.operators.runs import RANKING_METRICS
from starmill.plans.installation import ReviewPipeline
from starmill.plans.reports import read_report
from starmill.queries.shared_sql import LINE_REVIEWS, id_summary, with_features
from starmill.schemas import FEATURES
from starmill.sources.scratch import Scratch
from starmill.sources.tables import table_path
from starmill.sources.topics import FolderTopic


def _create_scratch_pipeline(spark: SparkSession) -> ReviewPipeline:
    return ReviewPipeline(spark, Scratch(spark).path("installation"))


def files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after publishing the export files, ingesting their messages and building features."""
    pipeline = _create_scratch_pipeline(spark)
    pipeline.run(
        table_path(data_dir, "review_lines"), ["publish", "ingest", "features"]
    )
    return spark.read.parquet(pipeline.path("features"))


FEATURES_OF_FILES_SQL = (
    f"SELECT star_rating, {', '.join(FEATURES)} FROM {with_features(LINE_REVIEWS)}"
)


def files_to_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages and return one row with per-stage row counts and the registered model's name and metrics."""
    pipeline = _create_scratch_pipeline(spark)
    publish_result = pipeline.publish(table_path(data_dir, "review_lines"))
    pipeline.run(None, ["ingest", "reports", "features"])
    best_run = pipeline.train().where("best_model")

    tables_by_alias = {
        "message_rows": "topic",
        "review_rows": "reviews",
        "feature_rows": "features",
    }
    summary = read_report(spark, pipeline.path("reports"), "summary_metrics")
    return best_run.select(
        lit(publish_result.data_lines).cast("bigint").alias("data_lines"),
        *[
            spark.read.parquet(pipeline.path(table))
            .agg(count("*"))
            .scalar()
            .alias(alias)
            for alias, table in tables_by_alias.items()
        ],
        summary.where(col("metric") == "total_records")
        .select("value")
        .scalar()
        .alias("reported_rows"),
        "example_rows",
        "model_name",
        *RANKING_METRICS,
    )


def reload_other_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and report on the topic, reset the pipeline, load the export files and return the new summary report."""
    pipeline = _create_scratch_pipeline(spark)
    pipeline.ingest(FolderTopic(table_path(data_dir, "review_messages")))
    pipeline.write_reports()
    pipeline.reset()
    pipeline.run(table_path(data_dir, "review_lines"), ["publish", "ingest", "reports"])
    return read_report(spark, pipeline.path("reports"), "summary_metrics")


SUMMARY_OF_FILES_SQL = f"SELECT * FROM {id_summary(LINE_REVIEWS)}"
