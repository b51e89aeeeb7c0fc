"""Smoke tests for every CLI command, using a few synthetic reviews."""

import logging
from pathlib import Path

import pytest

from starmill.cli import COMMANDS, main
from starmill.models.classifiers import fit_model
from starmill.models.registry import RegisteredModel
from starmill.models.run_store import RunStore
from starmill.models.training_sets import build_training_set
from starmill.operators.examples import to_labelled_examples
from starmill.operators.features import feature_rows
from starmill.queries import catalog
from starmill.sources.snapshots import Snapshots
from starmill.sources.tables import load, table_path
from tests.samples import HEADER, add_parquet_file, line, messages, review, write_export


def starmill(*args: str, **settings: object) -> int:
    flags = [
        part for name, value in settings.items() for part in (f"--{name}", str(value))
    ]
    return main([*args, *flags])


def read_sorted_column(spark, path: Path, column: str) -> list:
    return sorted(row[column] for row in spark.read.parquet(str(path)).collect())


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.INFO, "starmill")


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    lines = [
        line(review_id="R1"),
        line(review_id="R1"),
        line(review_id="R2", star_rating="1"),
        "cut\tshort",
    ]
    return write_export(
        tmp_path_factory.mktemp("exports") / "export.tsv", HEADER, *lines
    )


@pytest.fixture
def topic(spark, export, tmp_path) -> Path:
    assert starmill("publish", files=export, topic=tmp_path / "topic") == 0
    return tmp_path / "topic"


@pytest.fixture
def stored(tmp_path) -> str:
    return add_parquet_file(
        tmp_path / "stored",
        "reviews",
        [review(review_id="R0"), review(review_id="R1", review_body="")],
    )


def test_builds_reports_charts_and_features_from_topic(
    spark, topic, tmp_path, capsys, caplog
):
    reviews_path, reports_path, features_path = (
        tmp_path / name for name in ("reviews", "reports", "features")
    )
    starmill(
        "ingest",
        topic=topic,
        reviews=reviews_path,
        checkpoint=tmp_path / "checkpoint",
        counts=tmp_path / "counts",
    )
    assert "after batch 0: star_rating count 1 1 5 2" in " ".join(caplog.text.split())
    starmill("reports", reviews=reviews_path, reports=reports_path)
    starmill("charts", reports=reports_path)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|distinct_reviews|2|" in stdout and "|Y|verified|3|100.0|" in stdout
    for switches in ([], ["--refresh"]):
        starmill("features", *switches, reviews=reviews_path, features=features_path)
        assert read_sorted_column(spark, features_path, "star_rating") == [1, 5, 5]


@pytest.mark.parametrize(
    "switches, expected",
    [
        (["--distinct"], ["R1", "R2"]),
        (["--start", "latest"], []),
        (["--start", "2001-01-01"], ["R1", "R1", "R2"]),
    ],
)
def test_ingest_options(spark, topic, tmp_path, switches, expected):
    paths = {name: tmp_path / name for name in ("reviews", "checkpoint", "counts")}
    starmill("ingest", *switches, topic=topic, **paths)
    rows = (
        spark.read.schema("review_id string").parquet(str(paths["reviews"])).collect()
    )
    assert sorted(row.review_id for row in rows) == expected


def test_watch_ingests_directory_and_quarantines_malformed_lines(
    spark, export, tmp_path
):
    paths = {name: tmp_path / name for name in ("reviews", "checkpoint", "quarantine")}
    starmill("watch", files=Path(export).parent, **paths)
    assert read_sorted_column(spark, paths["reviews"], "review_id") == [
        "R1",
        "R1",
        "R2",
    ]
    assert read_sorted_column(spark, paths["quarantine"], "line_no") == [5]


def test_monitor_and_count_products_commands(topic, stored, tmp_path, capsys):
    starmill("monitor", "top-products", topic=topic, output=tmp_path / "top")
    starmill("count-products", topic=topic, reviews=stored, output=tmp_path / "counts")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|P1|3|" in stdout and "|P1|2|3|5|" in stdout


def test_quarantine_backfill_and_upsert_commands(spark, topic, stored, tmp_path):
    add_parquet_file(topic, "review_messages", messages(b"ping", first_offset=99))
    starmill("quarantine", topic=topic, output=tmp_path / "rejected")
    assert read_sorted_column(spark, tmp_path / "rejected", "reason") == ["unreadable"]
    starmill("backfill", topic=topic, reviews=stored, output=tmp_path / "filled")
    assert read_sorted_column(spark, tmp_path / "filled", "review_id") == [
        "R0",
        "R1",
        "R1",
        "R1",
        "R2",
    ]
    for _ in range(2):
        starmill("upsert", topic=topic, reviews=stored, output=tmp_path / "merged")
    starmill("features", reviews=tmp_path / "merged", features=tmp_path / "features")
    assert read_sorted_column(spark, tmp_path / "features", "star_rating") == [1, 5, 5]


def test_score_and_stream_features_commands(spark, scratch, topic, stored, tmp_path):
    examples_df = to_labelled_examples(
        feature_rows(spark.read.parquet(stored), scratch)
    )
    model = fit_model(
        build_training_set(examples_df, scratch), scratch, "decision_tree"
    )
    RunStore(spark, str(tmp_path / "runs")).registry.save(
        "fives", RegisteredModel(model, 1.0)
    )
    ratings_path = tmp_path / "ratings"
    features_path = tmp_path / "features"
    starmill(
        "score",
        topic=topic,
        runs=tmp_path / "runs",
        model="fives",
        output=ratings_path,
        checkpoint=tmp_path / "one",
    )
    starmill(
        "stream-features",
        topic=topic,
        reviews=stored,
        output=features_path,
        checkpoint=tmp_path / "two",
    )
    assert read_sorted_column(spark, ratings_path, "predicted_rating") == [5, 5, 5]
    assert read_sorted_column(spark, features_path, "is_long_review") == [1, 1, 1]


def test_training_history_commands(spark, awkward_dir, tmp_path, capsys):
    for name in ("training_runs", "run_metrics"):
        load(spark, awkward_dir, name).write.parquet(str(tmp_path / "runs" / name))
    predictions_path = table_path(awkward_dir, "run_predictions")
    starmill(
        "evaluate",
        predictions=predictions_path,
        runs=tmp_path / "runs",
        output=tmp_path / "metrics",
    )
    origins = {
        row.origin
        for row in Snapshots(spark, str(tmp_path / "metrics")).read().collect()
    }
    assert origins == {"added", "kept", "replaced"}
    starmill("winners", runs=tmp_path / "runs", output=tmp_path / "winners")
    assert read_sorted_column(
        spark, tmp_path / "winners" / "model_versions", "version"
    ) == [1, 2, 3, 4]
    starmill("history", runs=tmp_path / "runs")
    assert "model 14" in capsys.readouterr().out


def test_stages_can_be_run_one_at_a_time(spark, export, tmp_path):
    for stage in ("publish", "ingest"):
        starmill("run", root=tmp_path, files=export, stages=stage)
    assert read_sorted_column(spark, tmp_path / "load=1" / "reviews", "review_id") == [
        "R1",
        "R1",
        "R2",
    ]
    assert starmill("run", "--reset", root=tmp_path, stages="ingest") == 1


def test_run_with_explicit_topic_prints_untruncated_reports(spark, tmp_path, capsys):
    header = "review_id\tproduct_id\treview_body\tstar_rating"
    export_path = write_export(
        tmp_path / "export.tsv", header, f"R1\t{'P' * 150}\tbright\t5"
    )
    paths = {name: tmp_path / name for name in ("root", "topic")}
    assert (
        starmill(
            "run",
            "--stages",
            "publish",
            "ingest",
            "reports",
            files=export_path,
            **paths,
        )
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert read_sorted_column(spark, paths["topic"], "line_no") == [2]
    assert f"|{'P' * 150}|1|" in stdout and stdout.index("|vine|1|") < stdout.index(
        "|product_id|0|"
    )


def test_compact_and_drift_commands(spark, topic, tmp_path, capsys):
    reviews_path = tmp_path / "reviews"
    features_path = tmp_path / "features"
    starmill(
        "ingest",
        topic=topic,
        reviews=reviews_path,
        checkpoint=tmp_path / "checkpoint",
        counts=tmp_path / "counts",
    )
    assert starmill("compact", "--rows-per-file", "2", reviews=reviews_path) == 0
    starmill("features", reviews=reviews_path, features=features_path)
    starmill("drift", features=features_path, new=features_path)
    assert "|is_verified|3|3|1.0|1.0|0.0|" in capsys.readouterr().out.replace(" ", "")


def test_catalog_query_writes_result(spark, tiny_dir, tmp_path):
    starmill("query", "top_products", data=tiny_dir, output=tmp_path / "top")
    assert len(read_sorted_column(spark, tmp_path / "top", "product_id")) == 10


def test_missing_input_prints_one_line_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert starmill("train", features=tmp_path / "absent", runs=tmp_path / "runs") == 1
    assert (
        capsys.readouterr().err
        == f"starmill: Cannot find the feature table at {tmp_path / 'absent'}\n"
    )


@pytest.mark.parametrize(
    "page, names", [("README.md", COMMANDS.choices), ("docs/queries.md", catalog())]
)
def test_every_command_and_query_is_documented(page, names):
    text = (Path(__file__).parents[1] / page).read_text()
    assert [name for name in names if f"`{name}`" not in text] == []
