"""Tests for streaming jobs across micro-batches, restarts and crashes. Malformed messages and lines are synthetic."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    lit,
    raise_error,
    substring_index,
)

from starmill.queries import monitors as monitor_queries
from starmill.schemas import REVIEW_MESSAGES
from starmill.sources.tables import stream_table, table_path
from starmill.sources.topics import FolderTopic
from starmill.streaming import ingest, monitors
from starmill.streaming.export_files import start_file_ingest
from starmill.streaming.product_counts import ProductCounts
from starmill.streaming.runner import await_queries
from starmill.streaming.scoring import start_feature_extraction
from tests.comparing import assert_matches_sql
from tests.samples import (
    HEADER,
    NOON,
    add_parquet_file,
    create_table_df,
    line,
    message,
    messages,
    review,
    value,
)


class StreamingJobHarness:
    """Test harness with a file-based topic and the output and checkpoint paths of a job that consumes it."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.topic = FolderTopic(str(base_dir / "topic"))
        self.table = str(base_dir / "table")
        self.checkpoint = str(base_dir / "checkpoint")
        self._sent = 0

    def deliver(self, rows: list[dict]) -> None:
        add_parquet_file(self.folder / "topic", "review_messages", rows)

    def send(self, *payloads: bytes) -> None:
        self.deliver(messages(*payloads, first_offset=self._sent))
        self._sent += len(payloads)

    def stream(self):
        return self.topic.stream(self.spark)

    def stored(self, *columns: str) -> list[tuple]:
        return sorted(
            map(tuple, self.spark.read.parquet(self.table).select(*columns).collect())
        )

    def crash_before_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the last batch wrote its output."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def test_ingest_is_exactly_once_across_restarts(site):
    def run_ingest():
        query = ingest.start_ingest(site.stream(), site.table, site.checkpoint)
        await_queries(query)
        return sum(progress.numInputRows for progress in query.recentProgress)

    site.send(value(), value())
    assert run_ingest() == 2
    site.send(value())
    assert run_ingest() == 1
    site.crash_before_commit()
    run_ingest()
    assert run_ingest() == 0
    assert site.stored("msg_offset") == [(0,), (1,), (2,)]


def test_partially_failed_batch_is_written_once_after_restart(site):
    for _ in range(4):
        site.send(value(), value())
    failing_df = site.stream().where(
        assert_true(col("msg_offset") != 7, "simulated crash").isNull()
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        await_queries(ingest.start_ingest(failing_df, site.table, site.checkpoint))
    await_queries(ingest.start_ingest(site.stream(), site.table, site.checkpoint))
    assert site.stored("msg_offset") == [(offset,) for offset in range(8)]


def test_monitored_ingest_publishes_counts_as_messages_arrive(spark, site):
    counts_dir = str(site.folder / "counts")
    site.send(value(star_rating="4"))
    queries = ingest.start_monitored_ingest(
        site.stream(), site.table, site.checkpoint, counts_dir, "100 milliseconds"
    )

    def await_latest_counts():
        for query in queries:
            query.processAllAvailable()
        return dict(monitors.read_latest_result(spark, counts_dir).collect())

    try:
        assert await_latest_counts() == {4: 1}
        site.send(value(star_rating="4.7"), value(star_rating="five"), b"ping")
        assert await_latest_counts() == {4: 2, None: 1}
        assert len(site.stored("msg_offset")) == 3
    finally:
        for query in queries:
            query.stop()


def test_query_failure_stops_other_queries(site):
    site.send(value())
    healthy_query = ingest.start_ingest(
        site.stream(), site.table, site.checkpoint, "1 second"
    )
    failing_df = site.stream().where(raise_error("simulated crash").isNull())
    failing_query = monitors.start_rating_counts(
        failing_df, str(site.folder / "counts"), "1 second"
    )
    with pytest.raises(StreamingQueryException):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_starting_job_preserves_session_config(spark, site):
    site.send(value())
    original_conf = spark.conf.getAll
    counts_dir = str(site.folder / "counts")
    await_queries(
        *ingest.start_monitored_ingest(
            site.stream(), site.table, site.checkpoint, counts_dir, distinct=True
        )
    )
    assert spark.conf.getAll == original_conf


def test_starting_offsets_are_fixed_on_first_run(spark, site):
    def run_ingest(start_time):
        stream_df = site.topic.stream_from(spark, start_time, site.checkpoint)
        await_queries(ingest.start_ingest(stream_df, site.table, site.checkpoint))
        return site.stored("msg_partition", "msg_offset")

    backlog = [message(value(), 1, 0, minutes=-5), message(value(), 8, 1, minutes=-1)]
    site.deliver(
        [
            *backlog,
            message(value(), 2, 0, minutes=0),
            message(value(), 3, 0, minutes=-90),
        ]
    )
    assert run_ingest(NOON) == [(0, 2), (0, 3)]
    site.deliver(
        [message(value(), 9, 1, minutes=-30), message(value(), 0, 2, minutes=-30)]
    )
    assert run_ingest(NOON + timedelta(days=9)) == [(0, 2), (0, 3), (1, 9), (2, 0)]


def test_starting_from_latest_offsets_skips_backlog(spark, site):
    for _ in range(2):
        site.send(value(), value())
        stream_df = site.topic.stream_from(spark, None, site.checkpoint)
        await_queries(ingest.start_ingest(stream_df, site.table, site.checkpoint))
    assert site.stored("msg_offset") == [(2,), (3,)]


def test_distinct_ingest_deduplicates_across_restarts(site):
    reformatted = json.dumps(
        json.loads(value(star_rating=5.0, extra=1)), indent=2, sort_keys=True
    ).encode()
    for batch in (
        [value()] * 300 + [value(vine=None)],
        [reformatted, value(vine=None), value(vine="")],
    ):
        site.send(*batch)
        await_queries(
            ingest.start_distinct_ingest(site.stream(), site.table, site.checkpoint)
        )
        site.crash_before_commit()
    assert site.stored(coalesce("vine", lit("null"))) == [("",), ("N",), ("null",)]


def test_feature_extraction_uses_fixed_mean_word_count(site):
    for body in ("one two", "long " * 500, "one two three"):
        site.send(value(review_body=body))
        await_queries(
            start_feature_extraction(site.stream(), 2.0, site.table, site.checkpoint)
        )
    assert site.stored("review_word_count", "is_long_review") == [
        (2, 0),
        (3, 1),
        (500, 1),
    ]


@pytest.mark.parametrize(
    "start, sql",
    [
        pytest.param(
            monitors.start_top_products,
            monitor_queries.INCOMING_TOP_PRODUCTS_SQL,
            id="top products",
        ),
        pytest.param(
            monitors.start_averages_by_rating,
            monitor_queries.INCOMING_AVERAGES_SQL,
            id="averages",
        ),
        pytest.param(
            monitors.start_missing_values,
            monitor_queries.INCOMING_MISSING_VALUES_SQL,
            id="nulls",
        ),
        pytest.param(
            monitors.start_hourly_intake, monitor_queries.HOURLY_INTAKE_SQL, id="hours"
        ),
    ],
)
def test_monitors_publish_every_batch_and_final_result_matches_sql(
    spark, awkward_dir, tmp_path, start, sql
):
    stream_df = stream_table(
        spark,
        table_path(awkward_dir, "review_messages"),
        REVIEW_MESSAGES,
        batch_bytes=1,
    )
    await_queries(start(stream_df, str(tmp_path)))
    assert len(list(tmp_path.glob("result/*/_SUCCESS"))) == 3
    assert_matches_sql(
        monitors.read_latest_result(spark, str(tmp_path)), awkward_dir, sql
    )


def test_top_products_reranks_products_absent_from_batch(spark, site):
    def run_top_products():
        await_queries(monitors.start_top_products(site.stream(), str(site.folder)))
        return sorted(
            map(tuple, monitors.read_latest_result(spark, str(site.folder)).collect())
        )

    site.send(
        *[value(product_id=f"P{i}") for i in range(10)] * 3,
        *[value(product_id="outsider")] * 2,
    )
    assert run_top_products() == [(i + 1, f"P{i}", 3) for i in range(10)]
    site.send(*[value(product_id="outsider")] * 2)
    expected = [(1, "outsider", 4)] + [(i + 2, f"P{i}", 3) for i in range(9)]
    assert run_top_products() == expected
    site.crash_before_commit()
    assert run_top_products() == expected


def test_estimated_summary_keeps_one_row_of_state(spark, site):
    for start in (0, 4000):
        site.send(
            *[
                value(review_id=str(i), customer_id=[None, ""][i % 2])
                for i in range(start, start + 6000)
            ]
        )
        query = monitors.start_estimated_summary(site.stream(), str(site.folder))
        await_queries(query)
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert dict(monitors.read_latest_result(spark, str(site.folder)).collect()) == {
        "total_records": 12_000,
        "distinct_reviews": pytest.approx(10_000, rel=0.03),
        "distinct_products": 1,
        "distinct_customers": 2,
    }


def test_product_counts_are_correct_after_batch_replay_and_compaction(spark, site):
    stored_df = create_table_df(
        spark, "reviews", [review(product_id="old"), review(product_id="both")]
    )
    for num_batches in range(1, 5):
        site.send(
            value(product_id="both"), value(product_id=""), value(product_id=None)
        )
        counts = ProductCounts(spark, str(site.folder), fold_every=2)
        counts.initialise(stored_df if num_batches == 1 else stored_df.limit(0))
        await_queries(counts.follow(site.stream()))
        expected = [
            ("", 0, num_batches, num_batches),
            ("both", 1, num_batches, num_batches + 1),
            ("old", 1, 0, 1),
        ]
        assert sorted(counts.read().collect()) == expected
        site.crash_before_commit()


def test_file_ingest_processes_each_file_exactly_once(spark, site, caplog):
    input_dir = site.folder / "exports"
    quarantine_dir = str(site.folder / "quarantine")
    input_dir.mkdir()

    def run_ingest():
        await_queries(
            start_file_ingest(
                spark, str(input_dir), site.table, site.checkpoint, quarantine_dir
            )
        )
        return site.stored(
            substring_index("file_name", "/", -1), "review_id", "star_rating"
        )

    (input_dir / "first.tsv").write_text(
        "\n".join([HEADER, line(), "cut\tshort", line()])
    )
    assert run_ingest() == [("first.tsv", "R1", 5)] * 2

    (input_dir / "second.tsv").write_text(
        "star_rating\treview_body\tproduct_id\treview_id\n3.9\tFine\tP1\tR2\n"
    )
    (input_dir / "incomplete.tsv").write_text("review_id\tproduct_id\nR3\tP1\n")
    one_year_ago = time.time() - 365 * 86_400
    os.utime(input_dir / "second.tsv", (one_year_ago, one_year_ago))
    expected = [("first.tsv", "R1", 5)] * 2 + [("second.tsv", "R2", 3)]
    assert run_ingest() == expected
    site.crash_before_commit()
    assert run_ingest() == expected
    assert spark.read.parquet(quarantine_dir).select(
        "line_no", "line_text"
    ).collect() == [(3, "cut\tshort")]
    assert "skipped 1 lines" in caplog.text


def test_topic_file_with_old_mtime_is_read_exactly_once(site):
    counts_dir = str(site.folder / "counts")

    def run_ingest():
        await_queries(
            *ingest.start_monitored_ingest(
                site.stream(), site.table, site.checkpoint, counts_dir
            )
        )

    site.send(value(), value())
    run_ingest()
    processed_files = set(Path(site.topic.path).iterdir())
    site.send(value(), value(), value())
    (late_file,) = set(Path(site.topic.path).iterdir()) - processed_files
    os.utime(late_file, (time.time() - 365 * 86_400,) * 2)
    for _ in range(2):
        run_ingest()
        assert site.stored("msg_offset") == [(offset,) for offset in range(5)]
        assert monitors.read_latest_result(site.spark, counts_dir).collect() == [(5, 5)]
