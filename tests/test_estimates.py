"""Compare estimates with exact results on tables large enough for the sketches to be lossy."""

from collections import Counter

import numpy as np
import pytest

from starmill.operators import estimates
from starmill.queries import estimates as queries
from starmill.queries import evaluation, monitors
from starmill.queries.shared_sql import MESSAGE_REVIEWS, id_summary
from starmill.sources.tables import load
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def many_reviews(spark):
    """Generate skewed reviews: one product has a third of the rows, and customer IDs are nearly unique."""
    return spark.range(0, 600_000, numPartitions=6).selectExpr(
        "string(id div 2) AS review_id",
        "if(id % 3 = 0, 'hot', string(int(pow(1e5, id / 6e5)))) AS product_id",
        "CASE id WHEN 0 THEN null WHEN 1 THEN '' ELSE string(id) END AS customer_id",
        "if(id % 50 = 7, null, date_add(DATE '2020-01-01', int(sqrt(id) / 4))) AS review_date",
        "int(id % 5) AS star_rating",
        "int(null) AS helpful_votes",
        "int(-id) AS total_votes",
        "int(pow(1e4, pmod(hash(id), 1000) / 1000)) AS review_length",
    )


@pytest.fixture(params=["many", "awkward"])
def reviews(request, spark, many_reviews, awkward_dir):
    return (
        many_reviews if request.param == "many" else load(spark, awkward_dir, "reviews")
    )


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.03, abs=1)


def test_approx_distinct_counts_are_within_tolerance(reviews):
    table = reviews.toArrow().to_pydict()
    assert dict(estimates.summary_metrics(reviews).collect()) == {
        "total_records": len(table["review_id"]),
        "distinct_reviews": approx_estimate(len(set(table["review_id"]))),
        "distinct_products": approx_estimate(len(set(table["product_id"]))),
        "distinct_customers": approx_estimate(len(set(table["customer_id"]))),
    }


def test_estimates_are_unaffected_by_duplicates_and_partitioning(many_reviews):
    input_dfs = [
        many_reviews.coalesce(1),
        many_reviews.union(many_reviews).repartition(7),
    ]
    first, second = (estimates.summary_metrics(df).collect()[1:] for df in input_dfs)
    assert first == second
    first, second = (
        sorted(estimates.monthly_reach(df).drop("count").collect()) for df in input_dfs
    )
    assert first == second


def test_monthly_reach(reviews):
    rows_by_month = {}
    for row in (
        reviews.select("review_date", "customer_id", "product_id").toArrow().to_pylist()
    ):
        if row["review_date"]:
            rows_by_month.setdefault(row["review_date"].isoformat()[:7], []).append(row)
    customers_to_date, expected = set(), []
    for month, rows in sorted(rows_by_month.items()):
        customers = {row["customer_id"] for row in rows}
        products = {row["product_id"] for row in rows}
        customers_to_date |= customers
        expected.append(
            (
                month,
                len(rows),
                approx_estimate(len(customers)),
                approx_estimate(len(products)),
                approx_estimate(len(customers_to_date)),
            )
        )
    assert sorted(map(tuple, estimates.monthly_reach(reviews).collect())) == expected


def test_quantiles_are_input_values_within_rank_error(reviews):
    table = reviews.toArrow()
    rows = estimates.numeric_quantiles(reviews).collect()
    assert len(rows) == 20
    for column, percent, count, value in rows:
        values = table[column].drop_null().to_numpy()
        assert count == len(values)
        if count == 0:
            assert value is None
            continue
        assert value in values
        assert np.sum(values < value) <= (percent / 100 + 0.001) * count + 1
        assert np.sum(values <= value) >= (percent / 100 - 0.001) * count - 1


def test_top_ids_are_within_error_bound_even_without_heavy_hitters(reviews):
    table = reviews.toArrow()
    max_error = -(-len(table) // 10_000)
    top_rows = estimates.busiest_ids(reviews).orderBy("rank").collect()
    for kind in ("product", "customer"):
        exact_counts = Counter(table[f"{kind}_id"].to_pylist())
        counts = {row.id: row.estimated_count for row in top_rows if row.kind == kind}
        assert [row.rank for row in top_rows if row.kind == kind] == list(range(1, 11))
        assert len(counts) == 10 and list(counts.values()) == sorted(
            counts.values(), reverse=True
        )
        assert all(
            exact_counts[key] > 0 and abs(count - exact_counts[key]) <= max_error
            for key, count in counts.items()
        )
        max_omitted_count = max(
            count for key, count in exact_counts.items() if key not in counts
        )
        assert (
            max_omitted_count
            <= min(exact_counts[key] for key in counts) + 2 * max_error
        )


@pytest.mark.parametrize(
    "query, operator, layout",
    [
        (
            queries.approx_summary_metrics,
            estimates.summary_metrics,
            "metric string, value bigint",
        ),
        (
            queries.approx_monthly_reach,
            estimates.monthly_reach,
            "review_month string, count bigint, customers bigint, products bigint, customers_to_date bigint",
        ),
        (
            queries.approx_numeric_quantiles,
            estimates.numeric_quantiles,
            "column_name string, percent int, count bigint, value int",
        ),
        (
            queries.approx_top_products_and_customers,
            estimates.busiest_ids,
            "kind string, rank int, id string, estimated_count bigint",
        ),
    ],
)
def test_query_matches_operator_on_full_table(spark, tiny_dir, query, operator, layout):
    result_df = query(spark, tiny_dir)
    assert format_schema(result_df) == layout
    assert_same_rows(
        result_df.collect(), operator(load(spark, tiny_dir, "reviews")).collect()
    )


def test_approx_auc_and_streaming_summary_are_within_tolerance(spark, data_dir):
    auc_df = evaluation.approx_auc_per_class(spark, data_dir)
    exact_rows = run_sql(
        data_dir, f"FROM ({evaluation.AUC_PER_CLASS_SQL}) ORDER BY run_id, label"
    ).to_pylist()
    assert (
        format_schema(auc_df)
        == "run_id bigint, label int, positives bigint, negatives bigint, auc double"
    )
    assert [row.asDict() for row in sorted(auc_df.collect())] == [
        pytest.approx(row, abs=0.003) for row in exact_rows
    ]

    summary_df = monitors.stream_approx_summary(spark, data_dir)
    exact_rows = run_sql(data_dir, f"FROM {id_summary(MESSAGE_REVIEWS)}").to_pylist()
    assert format_schema(summary_df) == "metric string, value bigint"
    assert dict(summary_df.collect()) == {
        row["metric"]: approx_estimate(row["value"]) for row in exact_rows
    }


def format_schema(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))
