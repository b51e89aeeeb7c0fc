"""Features, the feature table and the split."""

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starmill.errors import EmptyInputError
from starmill.operators import examples
from starmill.operators.features import feature_rows
from starmill.plans.features import build_feature_table, refresh_feature_table
from starmill.queries.features import train_test_split, training_examples
from starmill.schemas import FEATURES
from starmill.sources.tables import load
from tests.samples import add_parquet_file, create_table_df, review


def feature(spark, scratch, feature_name, rows) -> list:
    numbered_rows = [row | {"review_id": f"{i:03}"} for i, row in enumerate(rows)]
    features_df = feature_rows(
        create_table_df(spark, "reviews", numbered_rows), scratch, keep=["review_id"]
    )
    return [row[feature_name] for row in features_df.orderBy("review_id").collect()]


def test_helpfulness_is_unclamped_and_zero_without_votes(spark, scratch):
    expected = {
        (1, 4): 0.25,
        (5, 4): 1.25,
        (-1, 2): -0.5,
        (3, 0): 0.0,
        (3, -1): 0.0,
        (None, 2): 0.0,
        (2, None): 0.0,
    }
    rows = [
        review(helpful_votes=helpful, total_votes=total) for helpful, total in expected
    ]
    assert feature(spark, scratch, "helpfulness_ratio", rows) == list(expected.values())


def test_verified_ignores_case_and_plain_spaces_only(spark, scratch):
    expected = {"Y": 1, "y": 1, "  y ": 1, "Y\t": 0, "Yes": 0, "N": 0, "": 0, None: 0}
    rows = [review(verified_purchase=flag) for flag in expected]
    assert feature(spark, scratch, "is_verified", rows) == list(expected.values())


def test_headline_length_counts_untrimmed_code_points(spark, scratch):
    rows = [
        review(review_headline=headline)
        for headline in [None, "ab ", "\N{GRINNING FACE}"]
    ]
    assert feature(spark, scratch, "headline_length", rows) == [0, 3, 1]


def test_long_review_requires_word_count_above_global_mean(spark, scratch):
    rows = [
        review(review_body="a", star_rating=None),
        review(review_body="a b"),
        review(review_body="a b c"),
    ]
    assert feature(spark, scratch, "is_long_review", rows) == [0, 0, 1]


def test_build_overwrites_feature_table_and_limits_rows_per_file(spark, tmp_path):
    target = tmp_path / "features"
    for name, count in [("first", 40), ("second", 25)]:
        build_feature_table(
            spark,
            add_parquet_file(tmp_path / name, "reviews", [review()] * count),
            str(target),
            10,
        )
    parts = [pq.read_table(path) for path in target.glob("*.parquet")]
    assert sorted(map(len, parts)) == [5, 10, 10]
    assert parts[0].column_names == ["star_rating", *FEATURES]


def test_empty_input_raises_and_preserves_feature_table(spark, tmp_path):
    target = str(tmp_path / "features")
    build_feature_table(
        spark, add_parquet_file(tmp_path / "filled", "reviews", [review()]), target
    )
    with pytest.raises(EmptyInputError):
        build_feature_table(
            spark, add_parquet_file(tmp_path / "empty", "reviews", []), target
        )
    assert spark.read.parquet(target).count() == 1


def lengths(spark, features_path) -> list[tuple]:
    return sorted(
        spark.read.parquet(features_path)
        .select("review_word_count", "is_long_review")
        .collect()
    )


def test_refresh_updates_long_review_flags_without_rereading_old_text(spark, tmp_path):
    source = tmp_path / "reviews"
    target = str(tmp_path / "features")
    add_parquet_file(
        source, "reviews", [review(review_body="a"), review(review_body="a b c")]
    )
    build_feature_table(spark, str(source), target)
    assert lengths(spark, target) == [(1, 0), (3, 1)]

    # Lower the old file's word count but preserve its mtime and size, so rereading it would change the result.
    (old_file,) = source.iterdir()
    mtime_ns = old_file.stat().st_mtime_ns
    old_file.write_bytes(old_file.read_bytes().replace(b"a b c", b"a-b-c"))
    os.utime(old_file, ns=(mtime_ns, mtime_ns))
    add_parquet_file(source, "reviews", [review(review_body="word " * 20)])
    for _ in range(2):
        refresh_feature_table(spark, str(source), target)
        assert lengths(spark, target) == [(1, 0), (3, 0), (20, 1)]


def test_refresh_recomputes_all_rows_when_new_file_has_old_mtime(
    spark, tmp_path, caplog
):
    source = tmp_path / "reviews"
    target = str(tmp_path / "features")
    build_feature_table(
        spark, add_parquet_file(source, "reviews", [review(review_body="a")]), target
    )
    add_parquet_file(source, "reviews", [review(review_body="a b c")])
    for file in source.iterdir():
        os.utime(file, (0, 0))
    refresh_feature_table(spark, str(source), target)
    assert lengths(spark, target) == [(1, 0), (3, 1)]
    assert "measuring all reviews" in caplog.text


def test_refresh_builds_missing_table_and_detects_different_source_of_same_size(
    spark, tmp_path
):
    older_source = add_parquet_file(
        tmp_path / "older", "reviews", [review(review_body="a b c d")]
    )
    newer_source = add_parquet_file(
        tmp_path / "newer", "reviews", [review(review_body="a")]
    )
    for source, word_count in [(newer_source, 1), (older_source, 4)]:
        refresh_feature_table(spark, source, str(tmp_path / "features"))
        assert lengths(spark, str(tmp_path / "features")) == [(word_count, 0)]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_split_preserves_rows_and_test_fraction_with_duplicates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    split_rows = train_test_split(spark, data_dir).collect()
    expected = (
        training_examples(spark, data_dir)
        .select("review_id", *FEATURES, "label")
        .collect()
    )
    assert Counter(row[:-1] for row in split_rows) == Counter(map(tuple, expected))
    for labels in [range(5), *[[label] for label in range(5)]]:
        split_counts = Counter(row.split for row in split_rows if row.label in labels)
        assert set(split_counts) <= {"train", "test"}
        assert abs(
            split_counts["test"] - 0.2 * split_counts.total()
        ) <= 1.5 * math.sqrt(split_counts.total())


def test_split_is_independent_of_partitioning_and_row_order(spark, scratch, data_dir):
    reviews_df = load(spark, data_dir, "reviews")
    input_dfs = [
        reviews_df,
        reviews_df.repartition(7).sortWithinPartitions("review_body"),
    ]
    first, second = (
        sorted(examples.split_reviews(df, scratch).collect()) for df in input_dfs
    )
    assert first == second
