"""Table maintenance jobs. Each job leaves its input unchanged and is safe to rerun after an interruption."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from starmill.operators import merge, runs
from starmill.operators.messages import clean_messages, lineage_columns, rejected
from starmill.schemas import POSITION_COLUMNS, REVIEW_COLUMNS
from starmill.sources import files
from starmill.sources.scratch import Scratch
from starmill.sources.snapshots import Snapshots


def quarantine_messages(messages: DataFrame, table_path: str) -> None:
    """Overwrite ``table_path`` with the messages ingestion rejects, keeping reason and raw bytes for repair and replay."""
    rejected(messages).write.mode("overwrite").parquet(table_path)


def copy_reviews(stored_reviews: DataFrame, table_path: str) -> None:
    """Copy the stored reviews to the ``origin=stored`` partition of ``table_path``, unless already copied."""
    partition_path = f"{table_path}/origin=stored"
    if not files.exists(stored_reviews.sparkSession, f"{partition_path}/_SUCCESS"):
        _with_lineage_columns(stored_reviews).write.mode("overwrite").parquet(
            partition_path
        )


def backfill(messages: DataFrame, table_path: str) -> None:
    """Append a topic's review backlog to the ``origin=backfill`` partition of a table created by ``copy_reviews``.

    Rows keep their topic and position, and reviews already loaded from the same topic and position are skipped.
    Rows written by an earlier ingest or a partial backfill are therefore not duplicated, while another topic's
    backlog is appended in full. If the topic is null on either side, rows match on position and review id alone.
    """
    reviews = _with_lineage_columns(
        clean_messages(messages, [*REVIEW_COLUMNS, *lineage_columns(messages)])
    ).alias("new")
    existing = (
        messages.sparkSession.read.parquet(table_path)
        .where(col("msg_offset").isNotNull())
        .alias("known")
    )
    same_topic, *key_conditions = (
        expr(f"new.{name} = known.{name}")
        for name in ("msg_topic", *POSITION_COLUMNS, "review_id")
    )
    # The first backfill has nothing to deduplicate against, so skip the anti join and its shuffle.
    if not existing.isEmpty():
        reviews = reviews.join(
            existing, [*key_conditions, coalesce(same_topic, lit(True))], "left_anti"
        )
    reviews.write.mode("append").parquet(f"{table_path}/origin=backfill")


def _with_lineage_columns(reviews: DataFrame) -> DataFrame:
    return merge.with_message_columns(reviews, [*POSITION_COLUMNS, "msg_topic"])


def upsert(stored_reviews: DataFrame, messages: DataFrame, target: Snapshots) -> None:
    """Upsert the messages into a new version of ``target``. The first upsert starts from ``stored_reviews``."""
    current = target.read() if target.versions() else stored_reviews
    updates = merge.get_latest_versions(
        clean_messages(messages, [*REVIEW_COLUMNS, *merge.VERSION_COLUMNS])
    )
    with Scratch(target.spark) as scratch:
        target.write(
            merge.upsert_by_id(
                current, merge.drop_stale_versions(updates, current), scratch
            )
        )


def record_metrics(
    metric_log: DataFrame, predictions: DataFrame, target: Snapshots
) -> None:
    """Evaluate scored runs and upsert their metrics into ``target``, initialized from the latest logged values."""
    if not target.versions():
        target.write(runs.get_latest_metrics(metric_log))
    target.write(runs.upsert_metrics(target.read(), runs.evaluate(predictions)))


def register_winners(
    training_runs: DataFrame, metric_log: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``model_versions`` and a copy of ``training_runs`` with the best runs marked; return the versions."""
    versions = runs.model_versions(training_runs, runs.get_latest_metrics(metric_log))
    versions.write.mode("overwrite").parquet(f"{output_dir}/model_versions")
    saved_versions = training_runs.sparkSession.read.schema(versions.schema).parquet(
        f"{output_dir}/model_versions"
    )
    marked_runs = runs.mark_best_runs(training_runs.drop("best_model"), saved_versions)
    marked_runs.write.mode("overwrite").parquet(f"{output_dir}/marked_runs")
    return saved_versions
