"""Tests for data skew handling and the resulting physical plans."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, col, expr, lit, spark_partition_id

from starmill.operators import auc, merge, skew
from starmill.operators.messages import clean_messages
from starmill.queries import (
    breakdowns,
    estimates,
    evaluation,
    exports,
    features,
    ingest,
    models,
    profile,
)
from starmill.schemas import REVIEW_COLUMNS
from starmill.session import temporary_settings
from starmill.sources.tables import load
from tests.comparing import assert_matches_sql
from tests.samples import review

# Disable AQE and auto-broadcast so that small test tables are not coalesced into one partition or broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with temporary_settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def broadcast_threshold(spark, max_bytes: int):
    return temporary_settings(spark, {skew.BROADCAST_SETTING: max_bytes})


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "max_bytes, join", [(10**6, "BroadcastHashJoin"), (10, "ShuffledHashJoin")]
)
def test_join_lookup_spreads_hot_key_across_partitions(
    spark, scratch, plan_of, max_bytes, join
):
    skewed_df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 9, 0, id % 7) AS key"
    )
    lookup_df = spark.range(6).selectExpr("id AS key", "id * 2 AS double_key")
    with broadcast_threshold(spark, max_bytes):
        joined_df = skew.join_lookup(skewed_df, lookup_df, ["key"], "id", scratch)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    assert join in plan_of(joined_df)
    assert max_partition_fraction(joined_df) < 0.25


def test_broadcast_if_small_respects_threshold(spark, plan_of):
    df = spark.range(1000)
    assert "Broadcast" in plan_of(
        df.join(skew.broadcast_if_small(spark.range(100)), "id")
    )
    with broadcast_threshold(spark, 99):
        assert "Broadcast" not in plan_of(
            df.join(skew.broadcast_if_small(spark.range(100)), "id")
        )


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(exports.rejected_lines, exports.REJECTED_LINES_SQL, id="headers"),
        pytest.param(
            ingest.ingest_from_latest,
            ingest.REVIEWS_SINCE_START_SQL,
            id="starting offsets",
        ),
        pytest.param(
            ingest.upsert_reviews, ingest.UPSERTED_REVIEWS_SQL, id="replaced ids"
        ),
        pytest.param(
            evaluation.auc_per_class, evaluation.AUC_PER_CLASS_SQL, id="score quantiles"
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, awkward_dir, query, sql):
    with broadcast_threshold(spark, 0):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts = {0: 0, 1: 1, 2: 100, 3: 101, 4: 200, 5: 20_001}
    counts_df = spark.sql(
        f"SELECT id, bigint(copies) FROM VALUES {', '.join(map(str, counts.items()))} t(id, copies)"
    )
    repeated_df = skew.repeat_rows(counts_df, "copies", slice_rows=100)
    assert Counter(row.id for row in repeated_df.collect()) == Counter(counts)
    assert max_partition_fraction(repeated_df) < 0.25


def test_deduplicates_hot_key_within_batches_without_shuffle(spark, plan_of):
    df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "id", "binary(string(if(id % 3 = 0, 0, id))) AS key"
    )
    deduplicated_df = skew.deduplicate_within_batches(df, "key")
    assert "Exchange" not in plan_of(deduplicated_df)
    expected = {i for i in range(40_000) if i % 3} | {0, 10_002, 20_001, 30_000}
    assert sorted(row.id for row in deduplicated_df.collect()) == sorted(expected)


def generate_reviews_with_ids(spark, num_rows: int, id_expr: str, body: str):
    literals = {name: lit(value) for name, value in review(review_body=body).items()}
    return spark.range(0, num_rows, numPartitions=8).withColumns(
        literals | {"review_id": expr(id_expr)}
    )


@pytest.mark.parametrize(
    "max_bytes, join",
    [
        pytest.param(10**6, "BroadcastHashJoin", id="few winners"),
        pytest.param(10**4, "BroadcastHashJoin", id="few known winners"),
        pytest.param(10, "SortMergeJoin", id="many known winners"),
    ],
)
def test_upsert_spreads_hot_key_across_partitions(
    spark, scratch, plan_of, max_bytes, join
):
    stored_df = generate_reviews_with_ids(
        spark, 9000, "string(if(id % 10 < 9, -1, id))", "stored"
    )
    updates_df = merge.with_message_columns(
        generate_reviews_with_ids(spark, 2000, "string(id)", "sent"),
        merge.VERSION_COLUMNS,
    )
    with broadcast_threshold(spark, max_bytes):
        target_df = stored_df.withColumn("product_title", expr("md5(string(id))"))
        merged_df = merge.upsert_by_id(target_df, updates_df, scratch)
        assert Counter(row.review_body for row in merged_df.collect()) == {
            "stored": 8800,
            "sent": 2000,
        }
        assert join in plan_of(merged_df)
        assert max_partition_fraction(merged_df) < 0.25


@pytest.mark.parametrize(
    "query, columns",
    [
        (profile.rating_distribution, {"star_rating"}),
        (profile.monthly_reviews, {"review_date"}),
        (profile.top_customers, {"customer_id"}),
        (profile.summary_metrics, {"review_id", "product_id", "customer_id"}),
        (
            profile.numeric_stats,
            {"star_rating", "helpful_votes", "total_votes", "review_length"},
        ),
        (estimates.approx_top_products_and_customers, {"product_id", "customer_id"}),
        (evaluation.weighted_metrics, {"run_id", "label", "prediction"}),
        (evaluation.auc_macro, {"run_id", "label", "probability", "raw_prediction"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(
    spark, tiny_dir, plan_of, query, columns
):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(query(spark, tiny_dir)))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_null_body_filter_is_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(profile.missing_values(spark, tiny_dir))
    (scan,) = {
        line.partition("Batched")[2]
        for line in plan.splitlines()
        if "review_body:" in line
    }
    assert "PushedFilters: [IsNull(review_body)]" in scan


def test_rank_filters_apply_before_shuffle(spark, tiny_dir, plan_of):
    reviews_df = clean_messages(
        load(spark, tiny_dir, "review_messages"),
        [*REVIEW_COLUMNS, *merge.VERSION_COLUMNS],
    )
    for ranked_df in (
        breakdowns.top_products_per_category(spark, tiny_dir),
        merge.get_latest_versions(reviews_df),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", plan_of(ranked_df))


def test_clean_messages_does_not_shuffle_or_reparse_json_in_filter(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        clean_messages(load(spark, tiny_dir, "review_messages"), REVIEW_COLUMNS)
    )
    assert "Exchange" not in plan
    assert not re.search("Filter .*from_json", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.training_examples,
        profile.verified_share,
        models.naive_bayes_predictions,
    ],
)
def test_plan_has_no_cross_join_or_python_udf(spark, tiny_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(query(spark, tiny_dir))
    )


def test_exact_auc_shuffles_scores_only_twice(spark, tiny_dir, plan_of):
    exchanges = re.findall(
        r"Exchange (\w+)\((.*)\)", plan_of(evaluation.auc_macro(spark, tiny_dir))
    )
    assert [kind for kind, keys in exchanges if "score" in keys or "slice" in keys] == [
        "hashpartitioning"
    ] * 2


@pytest.mark.parametrize("max_bytes", [10**6, 0])
def test_score_slices_are_ordered_and_balanced_for_clustered_scores(spark, max_bytes):
    scores = array_repeat(0.5 + col("id") * 1e-12, 5)
    predictions_df = spark.range(8000).withColumns(
        {"run_id": lit(1), "probability": scores, "raw_prediction": scores}
    )
    scores_df = predictions_df.select(
        "run_id", lit(0).alias("label"), col("probability")[0].alias("score")
    )
    with broadcast_threshold(spark, max_bytes):
        slices = [
            row.slice
            for row in sorted(
                auc._with_score_slices(scores_df, predictions_df).collect()
            )
        ]
    assert slices == sorted(slices) and max(Counter(slices).values()) < 1600
