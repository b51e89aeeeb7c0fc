"""Tests for data profiling and the CSV reports it produces."""

import csv
from itertools import product

import pytest

from starmill.errors import EmptyInputError, MissingInputError
from starmill.operators import profile
from starmill.plans import reports
from starmill.session import create_local_df
from starmill.sources.csv_reports import read_report, write_report
from starmill.sources.tables import load, table_path
from tests.comparing import assert_same_rows
from tests.samples import add_parquet_file, create_table_df, review


def test_csv_round_trip_preserves_keys(spark, tmp_path):
    tokens = [
        "",
        " ",
        "a",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\x00",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
    ]
    keys = [
        None,
        "key",
        "null",
        "x" * 70_000,
        *sorted({"".join(parts) for parts in product(tokens, repeat=3)}),
    ]
    rows = [(key, i or None) for i, key in enumerate(keys)]
    write_report(
        create_local_df(spark, rows, "key string, count bigint"), str(tmp_path)
    )
    assert (
        list(
            map(
                tuple,
                read_report(spark, str(tmp_path), "key string, count bigint").collect(),
            )
        )
        == rows
    )


def test_each_report_is_one_sorted_standard_csv_file(spark, awkward_dir, tmp_path):
    reports.write_reports(spark, table_path(awkward_dir, "reviews"), str(tmp_path))
    reviews = load(spark, awkward_dir, "reviews")
    for name, report in reports.REPORTS.items():
        expected_df = report.derive(report.summary(reviews))
        (csv_path,) = (tmp_path / name).glob("*.csv")
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == expected_df.columns
        assert [line[0] for line in lines] == [
            "" if row[0] is None else str(row[0]) for row in expected_df.collect()
        ]
        assert (
            reports.read_report(spark, str(tmp_path), name).dtypes == expected_df.dtypes
        )


def test_rerun_overwrites_reports(spark, tmp_path):
    reports_dir = str(tmp_path / "reports")
    for name, ratings in [("first", [1, 2]), ("second", [10, 9, None, 9])]:
        table = add_parquet_file(
            tmp_path / name,
            "reviews",
            [review(star_rating=rating) for rating in ratings],
        )
        reports.write_reports(spark, table, reports_dir)
    rating_series = (
        reports.rating_chart_series(spark, reports_dir).orderBy("position").collect()
    )
    assert rating_series == [
        (9, 1, 2, 11.0, 1.0),
        (10, 2, 1, 11.0, 1.0),
        (None, 3, 1, 11.0, 1.0),
    ]
    assert reports.verified_chart_series(spark, reports_dir).collect() == [
        ("Y", "verified", 4, 100.0)
    ]


def test_missing_reports_return_empty_chart_series(spark, tmp_path, caplog):
    assert reports.rating_chart_series(spark, str(tmp_path)).collect() == []
    assert reports.verified_chart_series(spark, str(tmp_path)).collect() == []
    assert "No data" in caplog.text


def test_empty_or_missing_table_raises_error(spark, tmp_path):
    (tmp_path / "no files").mkdir()
    for table in (
        add_parquet_file(tmp_path / "no rows", "reviews", []),
        str(tmp_path / "no files"),
    ):
        with pytest.raises(EmptyInputError, match="review table"):
            reports.write_reports(spark, table, str(tmp_path / "reports"))
    with pytest.raises(MissingInputError, match="review table"):
        reports.write_reports(
            spark, str(tmp_path / "absent"), str(tmp_path / "reports")
        )


def test_numeric_stats_for_single_value_and_all_null_columns(spark):
    reviews = create_table_df(
        spark,
        "reviews",
        [review(helpful_votes=None), review(helpful_votes=None, star_rating=None)],
    )
    assert_same_rows(
        profile.numeric_stats(profile.column_totals(reviews))
        .drop("review_length")
        .collect(),
        [
            ("count", 1.0, 0.0, 2.0),
            ("mean", 5.0, None, 2.0),
            ("stddev", None, None, 0.0),
            ("min", 5.0, None, 2.0),
            ("max", 5.0, None, 2.0),
        ],
    )


def test_missing_values_counts_nulls_but_not_empty_strings(spark):
    reviews = create_table_df(
        spark,
        "reviews",
        [review(review_body=None), review(review_body="", review_date=None)],
    )
    null_counts = dict(
        profile.missing_values(profile.column_totals(reviews))
        .where("missing_count > 0")
        .collect()
    )
    assert null_counts == {"review_body": 1, "review_date": 1, "review_month": 1}


def test_averages_round_half_away_from_zero(spark):
    rows = [review(helpful_votes=1, total_votes=-1)] * 199 + [
        review(helpful_votes=2, total_votes=-2)
    ]
    averages = profile.averages_by_rating(
        profile.cells(create_table_df(spark, "reviews", rows))
    )
    assert averages.collect() == [(5, 1.01, -1.01, 11.0)]


def test_top_n_breaks_ties_lexicographically_with_nulls_first(spark):
    reviews = create_table_df(
        spark,
        "reviews",
        [review(customer_id=customer) for customer in ["9", "10", "", None, "z", "z"]],
    )
    top_customers = profile.busiest(profile.id_counts(reviews), "customer_id", top=4)
    assert top_customers.collect() == [("z", 2), (None, 1), ("", 1), ("10", 1)]
