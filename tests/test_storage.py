"""Tests for scratch storage, snapshots and table maintenance jobs. Malformed messages are synthetic."""

import os
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error

from starmill.errors import EmptyInputError, ConfigurationError
from starmill.plans import maintenance
from starmill.sources.files import ManagedFolder
from starmill.sources.scratch import Scratch, get_checkpoint_dir
from starmill.sources.snapshots import Snapshots
from starmill.sources.tables import load, read_table
from tests.comparing import assert_same_rows
from tests.samples import (
    add_parquet_file,
    create_table_df,
    message,
    messages,
    review,
    value,
)


def with_simulated_failure(df):
    return df.where(raise_error("simulated crash").isNull())


def test_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.path("").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not os.path.exists(scratch.path(""))


def test_checkpoint_dir_is_required_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_delta_table_is_not_read_as_plain_parquet(spark, tmp_path):
    table_path = add_parquet_file(tmp_path, "reviews", [review()])
    assert read_table(spark, table_path).count() == 1
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, table_path).count()


def test_failed_write_leaves_previous_snapshot_current(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    with pytest.raises(EmptyInputError):
        snapshots.read()
    snapshots.write(spark.range(1))
    with pytest.raises(Exception, match="simulated crash"):
        snapshots.write(with_simulated_failure(spark.range(2)))
    assert snapshots.read().count() == 1
    assert snapshots.write(spark.range(3)) == 1
    assert snapshots.read().count() == 3


def test_retention_only_deletes_snapshots_from_same_writer(spark, tmp_path):
    Snapshots(spark, str(tmp_path)).write(spark.range(1))
    snapshots = Snapshots(spark, str(tmp_path), keep=2)
    for _ in range(4):
        snapshots.write(spark.range(1))
    assert snapshots.versions() == [0, 3, 4]


def test_backfill_is_idempotent_and_append_only(spark, tmp_path):
    backlog_df = create_table_df(
        spark,
        "review_messages",
        messages(value(), value(), b"ping", value(review_id="R2")),
    )
    written_files = set()
    for batch_df in (backlog_df.where("msg_offset = 1"), backlog_df, backlog_df):
        maintenance.copy_reviews(
            create_table_df(spark, "reviews", [review(), review()]), str(tmp_path)
        )
        maintenance.backfill(batch_df, str(tmp_path))
        assert written_files <= (written_files := set(tmp_path.rglob("*.parquet")))
    rows = read_table(spark, str(tmp_path)).select("review_id", "msg_offset").collect()
    assert_same_rows(
        rows, [("R1", None), ("R1", None), ("R1", 0), ("R1", 1), ("R2", 3)]
    )


def test_upsert_result_is_independent_of_arrival_order(spark, tmp_path):
    stored_rows = [
        review(review_id=key, review_headline="stored")
        for key in ["edited", "edited", "alone", "alone"]
    ]
    early_batch = [
        message(
            value(review_id="edited", review_headline="early"),
            9,
            partition=1,
            minutes=0,
        )
    ]
    late_batch = [
        message(
            value(review_id="edited", review_headline="lower partition"),
            7,
            partition=0,
            minutes=5,
        ),
        message(
            value(review_id="edited", review_headline=None), 2, partition=1, minutes=5
        ),
        message(
            value(review_id="edited", review_headline="lower offset"),
            1,
            partition=1,
            minutes=5,
        ),
        message(value(review_id="alone", star_rating=None), 3, partition=1, minutes=9),
        message(value(review_id="", review_headline="new"), 4, partition=1, minutes=9),
    ]
    for name, batches in [
        ("in order", [early_batch, late_batch, late_batch]),
        ("reversed", [late_batch, early_batch]),
    ]:
        target = Snapshots(spark, str(tmp_path / name))
        for batch in batches:
            maintenance.upsert(
                create_table_df(spark, "reviews", stored_rows),
                create_table_df(spark, "review_messages", batch),
                target,
            )
        rows = target.read().select("review_id", "review_headline").collect()
        assert_same_rows(
            rows,
            [("edited", None), ("alone", "stored"), ("alone", "stored"), ("", "new")],
        )


def test_record_metrics_rerun_preserves_values(spark, awkward_dir, tmp_path):
    store = Snapshots(spark, str(tmp_path))
    input_dfs = [
        load(spark, awkward_dir, name) for name in ("run_metrics", "run_predictions")
    ]
    maintenance.record_metrics(*input_dfs, store)
    initial_rows = store.read().drop("origin").collect()
    maintenance.record_metrics(*input_dfs, store)
    assert_same_rows(store.read().drop("origin").collect(), initial_rows)


def test_best_model_flag_matches_registered_runs(spark, awkward_dir, tmp_path):
    runs_df = load(spark, awkward_dir, "training_runs")
    versions_df = maintenance.register_winners(
        runs_df, load(spark, awkward_dir, "run_metrics"), str(tmp_path)
    )
    best_run_ids = {row.run_id for row in versions_df.collect()}
    run_flags = (
        spark.read.parquet(str(tmp_path / "marked_runs"))
        .select("run_id", "best_model")
        .collect()
    )
    assert sorted(run_flags) == sorted(
        (row.run_id, row.run_id in best_run_ids) for row in runs_df.collect()
    )
