"""Contract tests for all document operators: empty tables, nulls, duplicate rows, column name conflicts and join strategies."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, length, lit, spark_partition_id, when

from starmill.llm import bpe, stages
from starmill.llm.joins import join_lookup, with_group_aggregates
from starmill.llm.language import identify_language, fit_profiles
from starmill.llm.licenses import scan_licenses
from starmill.llm.near_duplicates import find_near_duplicates
from starmill.llm.pii import replace_personal_data
from starmill.llm.quality import evaluate_quality
from starmill.llm.repeated_spans import remove_repeated_spans
from starmill.llm.spot_signatures import compare_texts
from starmill.llm.tokens import resolve_tokenizer_path
from starmill.operators.skew import BROADCAST_SETTING
from starmill.session import create_local_df, temporary_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose
from tests.test_lost_tasks import flaky

NO_BROADCASTS = {
    BROADCAST_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}
CONFLICTING_COLUMNS = "id ids kept score salt size fields Findings row row_id text_hash start count nearest removed a.b".split()


def round_trip(docs, scratch):
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))
    return bpe.round_trip(docs, vocabulary, bpe.build_lexicon(docs, vocabulary))


OPERATORS = {
    "packing": lambda docs, scratch: stages.pack_sequences(docs).where(
        col("start") == 0
    ),
    "quality": lambda docs, scratch: evaluate_quality(docs),
    "language": lambda docs, scratch: identify_language(docs, fit_profiles(docs)),
    "spans": remove_repeated_spans,
    "near duplicates": find_near_duplicates,
    "licenses": scan_licenses,
    "bpe": round_trip,
    "personal data": replace_personal_data,
    "fingerprints": lambda docs, scratch: compare_texts(docs, ["lang"]),
}


@pytest.fixture
def odd_docs(spark, scratch):
    # The email address is synthetic, and the last text is intentionally invalid UTF-8.
    text = (
        f"{generate_prose(1, 8)} Ask ann@example.org. Released under the MIT License."
    )
    rows = [
        (doc_id, edge_case_text, "en")
        for doc_id, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, text, "en"),
        (20, text, "en"),
        (21, text, None),
        (21, "own", "de"),
        (None, text, "en"),
        (None,) * 3,
    ]
    invalid_utf8_df = spark.sql("SELECT 30L, CAST(X'61FF62C3' AS STRING), 'en'")
    return scratch.keep(
        create_local_df(spark, rows, "doc_id long, text string, lang string")
        .union(invalid_utf8_df)
        .coalesce(2)
    )


def with_conflicting_columns(docs):
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def count_row_occurrences(df, columns) -> Counter:
    return Counter(map(str, df.select(columns).collect()))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_output_preserves_row_count_and_is_independent_of_extra_columns_and_join_strategy(
    spark, scratch, odd_docs, operator
):
    baseline_df = operator(odd_docs, scratch)
    expected = count_row_occurrences(baseline_df, baseline_df.columns)
    assert expected.total() == odd_docs.count()
    with temporary_settings(spark, NO_BROADCASTS):
        assert (
            count_row_occurrences(
                operator(with_conflicting_columns(odd_docs), scratch),
                baseline_df.columns,
            )
            == expected
        )
    empty_df = operator(scratch.keep(odd_docs.limit(0)), scratch)
    assert empty_df.dtypes == baseline_df.dtypes and not empty_df.collect()


def test_stages_preserve_all_columns(scratch, odd_docs):
    docs = with_conflicting_columns(
        odd_docs.withColumn("n_chars", length("text").cast("long"))
    )
    expected_dtypes = docs.dtypes
    pipeline_stages = (
        stages.filter_languages,
        stages.keep_one_per_group,
        stages.cut_repeated_passages,
        stages.use_surrogates,
    )
    for stage in pipeline_stages:
        docs = scratch.keep(stage(docs))
        assert docs.dtypes == expected_dtypes
    rows = docs.collect()
    assert [row.doc_id for row in rows if "MIT" in row.text] == [20, 20]
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
        for row in rows
    )


def test_skewed_key_is_distributed_across_partitions_without_aqe(spark, scratch):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 6000, 0).otherwise(col("id"))
    )
    count_expr = count("*").alias("total")
    with temporary_settings(spark, NO_BROADCASTS):
        for joined_df in (
            with_group_aggregates(skewed_df, ["key"], [count_expr], "id"),
            join_lookup(
                skewed_df,
                skewed_df.groupBy("key").agg(count_expr),
                ["key"],
                "id",
                scratch,
            ),
        ):
            rows = joined_df.select("total", spark_partition_id()).collect()
            assert Counter(row[0] for row in rows) == {6000: 6000, 1: 3000}
            assert max(Counter(row[1] for row in rows).values()) < 1500


@pytest.mark.parametrize(
    "name", ["packing", "spans", "near duplicates", "personal data"]
)
def test_task_retries_do_not_change_result(scratch, odd_docs, name):
    baseline_df = OPERATORS[name](odd_docs, scratch)
    assert count_row_occurrences(
        OPERATORS[name](flaky(odd_docs), scratch), baseline_df.columns
    ) == count_row_occurrences(baseline_df, baseline_df.columns)
