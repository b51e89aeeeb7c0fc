"""End-to-end tests of the five pipeline stages, from text files to a registered model. Malformed lines are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmill.errors import EmptyInputError, MissingInputError, ConfigurationError
from starmill.models.classifiers import MODEL_NAMES
from starmill.operators.runs import RANKING_METRICS, METRICS
from starmill.plans.installation import ReviewPipeline
from starmill.plans.reports import REPORTS, read_report
from starmill.queries import chains, models
from starmill.queries.features import INCOMING_FEATURES_SQL
from starmill.queries.shared_sql import LINE_FIELDS, LINE_REVIEWS, SPLIT_LINES
from starmill.schemas import FEATURES, POSITION_COLUMNS
from starmill.sources.tables import table_path
from tests.comparing import assert_matches_sql, run_sql
from tests.samples import HEADER, line, write_export

FILE_EXAMPLES_SQL = f"({chains.FEATURES_OF_FILES_SQL}) WHERE star_rating BETWEEN 1 AND 5 AND helpfulness_ratio >= 0"


def count_rows(data_dir: str, source: str) -> int:
    return run_sql(data_dir, f"SELECT count(*) FROM {source}")[0][0].as_py()


@pytest.fixture(scope="module")
def installation(spark, data_dir, tmp_path_factory) -> ReviewPipeline:
    """Return a pipeline that has loaded the sample exports from text files and is ready for training."""
    exports_dir = tmp_path_factory.mktemp("exports")
    lines_pdf = (
        pq.read_table(table_path(data_dir, "review_lines"))
        .to_pandas()
        .sort_values("line_no")
    )
    for file_name, file_lines in lines_pdf.groupby("file_name")["line_text"]:
        write_export(exports_dir / file_name, *file_lines)
    pipeline = ReviewPipeline(
        spark, str(tmp_path_factory.mktemp("installation")), "ratings"
    )
    pipeline.run(str(exports_dir), ["publish", "ingest", "reports", "features"])
    return pipeline


@pytest.fixture(scope="module")
def comparison(installation) -> dict:
    return {row.model_name: row for row in installation.train().collect()}


def test_features_from_text_files_match_features_from_lines_table(
    spark, data_dir, installation
):
    assert_matches_sql(
        spark.read.parquet(installation.path("features")),
        data_dir,
        chains.FEATURES_OF_FILES_SQL,
    )
    assert {
        path.parent.name for path in Path(installation.path("reports")).glob("*/*.csv")
    } == set(REPORTS)


def test_models_share_train_test_split_and_best_model_is_flagged(data_dir, comparison):
    assert tuple(comparison) == MODEL_NAMES
    ((example_rows, train_rows, test_rows),) = {row[1:4] for row in comparison.values()}
    assert (
        example_rows
        == train_rows + test_rows
        == count_rows(data_dir, FILE_EXAMPLES_SQL)
    )
    assert test_rows == pytest.approx(0.2 * example_rows, rel=0.15)
    best = max(
        comparison.values(), key=lambda row: [row[name] for name in RANKING_METRICS]
    )
    assert [row for row in comparison.values() if row.best_model] == [best]
    assert best.auc_roc > 0.75


def test_each_run_logs_metrics_params_and_artifacts(installation, comparison):
    store = installation.run_store
    params, matrices = (
        store.table(name).toPandas().groupby("run_id")
        for name in ("run_params", "confusion_matrices")
    )
    history = store.history().collect()
    assert tuple(run.model_name for run in history) == MODEL_NAMES
    for run in history:
        expected = comparison[run.model_name]
        assert all(run[name] == expected[name] for name in (*METRICS, "best_model"))

        logged = params.get_group(run.run_id).set_index("param_name")["param_value"]
        assert (logged["train_rows"], logged["test_rows"]) == (
            str(expected.train_rows),
            str(expected.test_rows),
        )
        assert "star_rating - 1" in logged["label_definition"]

        matrix = (
            matrices.get_group(run.run_id)
            .sort_values("actual_rating")
            .filter(like="predicted")
            .to_numpy()
        )
        assert matrix.shape == (5, 5) and matrix.sum() == expected.test_rows
        assert matrix.trace() / matrix.sum() == pytest.approx(expected.accuracy)

        (csv_path,) = Path(store.importance_folder(run.run_id)).glob("*.csv")
        ranking = list(csv.DictReader(csv_path.read_text().splitlines()))
        assert [row["rank"] for row in ranking] == list("12345")
        assert ranking[0]["feature"] == expected.top_feature_name


def test_best_run_is_registered_with_mean_word_count(spark, installation, comparison):
    registered = installation.run_store.registry.load("ratings")
    best_run = installation.run_store.history().where("best_model").first()
    assert (registered.model.name, registered.run_id) == (
        best_run.model_name,
        best_run.run_id,
    )
    assert comparison[registered.model.name].best_model
    word_counts = spark.read.parquet(installation.path("features")).toPandas()[
        "review_word_count"
    ]
    assert registered.mean_word_count == pytest.approx(word_counts.mean())


def test_row_counts_reconcile_across_all_stages(spark, awkward_dir):
    summary = chains.files_to_best_model(spark, awkward_dir).first()
    sources = [
        f"{SPLIT_LINES} WHERE is_data",
        LINE_FIELDS,
        *[LINE_REVIEWS] * 3,
        FILE_EXAMPLES_SQL,
    ]
    assert list(summary[:6]) == [count_rows(awkward_dir, source) for source in sources]
    assert summary.model_name in MODEL_NAMES and all(
        0 <= summary[name] <= 1 for name in RANKING_METRICS
    )


def test_loaded_model_beats_majority_class_baseline_on_new_reviews(spark, data_dir):
    scored = models.score_with_best_model(spark, data_dir).toPandas()
    features = run_sql(data_dir, INCOMING_FEATURES_SQL).to_pandas()
    joined = scored.merge(
        features[[*POSITION_COLUMNS, *FEATURES]], validate="one_to_one"
    )
    assert len(joined) == len(scored) == len(features)
    assert (
        joined["predicted_rating"].isna() == (joined["helpfulness_ratio"] < 0)
    ).all()
    assert joined.groupby(list(FEATURES))["predicted_rating"].nunique().max() == 1
    assert (joined["predicted_rating"] == joined["star_rating"]).mean() > (
        joined["star_rating"] == 5
    ).mean() + 0.05


def test_reset_stops_ingest_and_isolates_next_load(spark, tmp_path):
    first_export = write_export(
        tmp_path / "first.tsv", HEADER, *[line(product_id="first")] * 3
    )
    second_export = write_export(
        tmp_path / "second.tsv", HEADER, line(product_id="second")
    )
    unrelated_file = Path(
        write_export(tmp_path / "root" / "notes.txt", "not the installation's")
    )
    pipeline = ReviewPipeline(spark, str(tmp_path / "root"))
    pipeline.publish(first_export)
    pipeline.start_ingest(interval="100 milliseconds")
    for query in spark.streams.active:
        query.processAllAvailable()

    pipeline.reset()
    assert spark.streams.active == []
    pipeline.run(second_export, ["publish", "ingest", "reports"])
    assert read_report(spark, pipeline.path("reports"), "top_products").collect() == [
        ("second", 1)
    ]
    assert sorted(path.name for path in unrelated_file.parent.iterdir()) == [
        "load=1",
        "notes.txt",
    ]


def test_reset_preserves_previous_load_on_disk(spark, tmp_path):
    old_pipeline = ReviewPipeline(spark, str(tmp_path / "root"))
    old_pipeline.publish(write_export(tmp_path / "first.tsv", HEADER, line()))
    new_pipeline = ReviewPipeline(spark, old_pipeline.root)
    assert new_pipeline.path("topic") == old_pipeline.path("topic")
    new_pipeline.reset()
    assert (
        Path(old_pipeline.path("topic")).exists()
        and not Path(new_pipeline.path("topic")).exists()
    )
    assert ReviewPipeline(spark, old_pipeline.root).path("topic") == new_pipeline.path(
        "topic"
    )


@pytest.mark.parametrize(
    "lines, complaint",
    [
        pytest.param([HEADER, "cut\tshort"], "No well-formed lines", id="publish"),
        pytest.param(["review_id", "R1"], "No rows in the review table", id="reports"),
        pytest.param(
            [HEADER, line(star_rating="five")], "No examples to train on", id="train"
        ),
    ],
)
def test_run_fails_when_stage_has_no_rows(spark, tmp_path, lines, complaint):
    with pytest.raises(EmptyInputError, match=complaint):
        ReviewPipeline(spark, str(tmp_path / "root")).run(
            write_export(tmp_path / "export.tsv", *lines)
        )


def test_run_rejects_missing_input_and_unknown_stage(spark, tmp_path):
    pipeline = ReviewPipeline(spark, str(tmp_path))
    with pytest.raises(ConfigurationError, match="export files"):
        pipeline.run(None)
    with pytest.raises(ConfigurationError, match="polish"):
        pipeline.run(None, ["polish"])
    with pytest.raises(MissingInputError, match="feature table"):
        pipeline.run(None, ["train"])


def test_rerun_publishes_only_new_files(spark, tmp_path):
    write_export(
        tmp_path / "exports" / "first.tsv", HEADER, line(), line(), "cut\tshort"
    )
    for expected_count in (2, 2, 3):
        if expected_count == 3:
            write_export(tmp_path / "exports" / "second.tsv", HEADER, line())
        pipeline = ReviewPipeline(spark, str(tmp_path / "root"))
        pipeline.run(str(tmp_path / "exports"), ["publish", "ingest"])
        assert spark.read.parquet(pipeline.path("reviews")).count() == expected_count
    assert spark.read.parquet(pipeline.path("rejected_lines")).count() == 1
