"""Fault tolerance tests for jobs whose tasks fail once after emitting some rows and are then retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmill.operators import auc, examples
from starmill.plans import publish
from starmill.queries.evaluation import AUC_PER_CLASS_SQL
from starmill.queries.ingest import DISTINCT_REVIEWS_SQL, INGESTED_REVIEWS_SQL
from starmill.schemas import POSITION_COLUMNS, REVIEW_COLUMNS
from starmill.sources.tables import load, load_stream, table_path
from starmill.sources.topics import FolderTopic
from starmill.streaming.ingest import start_distinct_ingest, start_ingest
from starmill.streaming.runner import await_queries
from tests.comparing import assert_matches_sql


def flaky(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("simulated loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


class FlakyTopic(FolderTopic):
    def send(self, messages: DataFrame) -> None:
        super().send(flaky(messages))


@pytest.mark.parametrize("wants_file_order", [False, True])
def test_publish_writes_and_counts_each_message_exactly_once(
    spark, awkward_dir, tmp_path, wants_file_order
):
    source = table_path(awkward_dir, "review_lines")
    topic = FlakyTopic(str(tmp_path / "flaky"), wants_file_order=wants_file_order)
    result = publish.publish_exports(spark, source, topic)
    assert result == publish.publish_exports(
        spark, source, FolderTopic(str(tmp_path / "steady"))
    )
    positions = topic.read(spark).select(*POSITION_COLUMNS).collect()
    assert len(positions) == len(set(positions)) == result.sent_lines


@pytest.mark.parametrize(
    "start, sql",
    [
        pytest.param(start_ingest, INGESTED_REVIEWS_SQL, id="with copies"),
        pytest.param(start_distinct_ingest, DISTINCT_REVIEWS_SQL, id="without copies"),
    ],
)
def test_ingest_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, start, sql
):
    table = str(tmp_path / "reviews")
    await_queries(
        start(
            flaky(load_stream(spark, awkward_dir, "review_messages")),
            table,
            str(tmp_path / "checkpoint"),
        )
    )
    assert_matches_sql(
        spark.read.parquet(table).select(*REVIEW_COLUMNS), awkward_dir, sql
    )


def test_train_test_split_is_unchanged_by_task_retries(spark, scratch, awkward_dir):
    reviews = load(spark, awkward_dir, "reviews")
    baseline, retried = (
        sorted(examples.split_reviews(df, scratch).collect())
        for df in (reviews, flaky(reviews))
    )
    assert baseline == retried


def test_auc_is_unchanged_by_task_retries(spark, awkward_dir):
    auc_df = auc.auc_per_class(flaky(load(spark, awkward_dir, "run_predictions")))
    assert_matches_sql(auc_df, awkward_dir, AUC_PER_CLASS_SQL)
