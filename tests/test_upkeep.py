"""Tests for review table compaction, multi-topic backfills and feature drift. Reviews are synthetic."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from starmill.errors import MissingInputError
from starmill.operators.drift import feature_drift
from starmill.plans import maintenance
from starmill.schemas import FEATURE_TABLE_COLUMNS
from starmill.session import temporary_settings
from starmill.sources.compaction import compact, list_current_files
from starmill.sources.snapshots import Snapshots
from starmill.sources.tables import read_table
from starmill.streaming.ingest import start_ingest
from starmill.streaming.runner import await_queries
from tests.samples import add_parquet_file, review, value
from tests.test_streaming import StreamingJobHarness


@pytest.fixture
def site(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path / "a b")


def ingest(harness: StreamingJobHarness, *payloads: bytes) -> None:
    harness.send(*payloads)
    await_queries(start_ingest(harness.stream(), harness.table, harness.checkpoint))


def offsets_and_file_sizes(harness: StreamingJobHarness) -> tuple[list, list]:
    rows = (
        read_table(harness.spark, harness.table)
        .select("msg_offset", "_metadata.file_name")
        .collect()
    )
    return sorted(row[0] for row in rows), sorted(
        Counter(row[1] for row in rows).values()
    )


def test_compaction_produces_target_size_files_and_ingest_resumes(spark, site):
    for batch_size in (2, 25, 1):
        ingest(site, *[value()] * batch_size)
    compact(spark, site.table, rows_per_file=10)
    assert offsets_and_file_sizes(site) == (list(range(28)), [9, 9, 10])
    compacted_files = set(list_current_files(spark, site.table))

    for payloads in ([value()] * 2, [value()], [b"ping"]):
        ingest(site, *payloads)
    assert offsets_and_file_sizes(site) == (list(range(31)), [1, 2, 9, 9, 10])
    compact(spark, site.table, rows_per_file=10)
    assert offsets_and_file_sizes(site) == (list(range(31)), [3, 9, 9, 10])
    assert (
        compacted_files < set(list_current_files(spark, site.table))
        and len(site.stored("msg_offset")) == 31
    )

    existing_paths = set(Path(site.table).rglob("*"))
    compact(spark, site.table, rows_per_file=10)
    assert set(Path(site.table).rglob("*")) == existing_paths
    for replaced_file in Path(site.table).glob("*.parquet"):
        replaced_file.unlink()
    assert offsets_and_file_sizes(site)[0] == list(range(31))


def test_failed_compaction_leaves_table_unchanged(spark, site):
    for _ in range(2):
        ingest(site, value(), value())
    with mock.patch.object(Snapshots, "write", side_effect=OSError), pytest.raises(
        OSError
    ):
        compact(spark, site.table)
    assert offsets_and_file_sizes(site) == ([0, 1, 2, 3], [2, 2])
    compact(spark, site.table)
    assert offsets_and_file_sizes(site) == ([0, 1, 2, 3], [4])


def test_compaction_rejects_non_streaming_table(spark, tmp_path):
    with pytest.raises(MissingInputError):
        compact(spark, add_parquet_file(tmp_path, "reviews", [review()]))


def test_backfill_skips_ingested_messages_per_topic(spark, site, tmp_path):
    other_site = StreamingJobHarness(spark, tmp_path / "other")
    target_path = str(tmp_path / "filled")
    ingest(site, *[value()] * 5)
    site.send(value())
    other_site.send(*[value()] * 4)
    maintenance.copy_reviews(read_table(spark, site.table), target_path)
    for source, expected_count in [
        (site, 6),
        (other_site, 10),
        (other_site, 10),
        (site, 10),
    ]:
        maintenance.backfill(source.topic.read(spark), target_path)
        assert read_table(spark, target_path).count() == expected_count


def test_drift_is_exact_across_slices_and_zero_for_duplicated_data(spark, scratch):
    def create_features_df(start: int, end: int):
        return spark.range(start, end).select(["id"] * 6).toDF(*FEATURE_TABLE_COLUMNS)

    def compute_drift(baseline_df, current_df) -> list:
        return [
            row.distance
            for row in feature_drift(baseline_df, current_df, scratch).collect()
        ]

    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            compute_drift(
                create_features_df(0, 999),
                create_features_df(0, 999).union(create_features_df(0, 999)),
            )
            == [0.0] * 6
        )
        assert (
            compute_drift(create_features_df(0, 1000), create_features_df(-250, 750))
            == [0.25] * 6
        )
    assert (
        compute_drift(create_features_df(0, 10), create_features_df(0, 0)) == [None] * 6
    )
