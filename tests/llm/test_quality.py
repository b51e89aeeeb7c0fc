from random import Random

import pytest
from pyspark.sql.functions import avg, col

from starmill.errors import ConfigurationError
from starmill.llm import queries
from starmill.llm.quality import QualityRule, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_leading_columns_match,
    collect_by_id,
    create_documents_df,
    generate_prose,
    read_sample_texts,
    words,
    write_documents,
)


def test_counts_match_sql(spark, tmp_path, tiny_dir):
    rng = Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "A\t"], k=rng.randrange(70)))
        for _ in range(200)
    ]
    # Use enough distinct windows to cause 32-bit hash collisions.
    long_text = " ".join(map(str, range(300_000)))
    input_dir = write_documents(
        tmp_path,
        [*read_sample_texts(tiny_dir), *EDGE_CASE_TEXTS, *repetitive_texts, long_text],
    )
    assert_leading_columns_match(
        queries.quality_verdicts(spark, input_dir),
        input_dir,
        queries.QUALITY_COUNTS_SQL,
    )


def test_each_rule_rejects_violating_text(spark):
    lines = [generate_prose(seed, 1) for seed in range(10)]
    clean_text = "\n".join(lines)
    failing_text_by_rule = {
        "too_short": generate_prose(1, 4),
        "repetitive": " ".join(lines * 2),
        "word_length": " the ".join(word * 9 for word in words(1, 60)),
        "symbols": clean_text.replace(" of ", "## of "),
        "few_stop_words": " ".join(word + "x" for word in words(1, 60)),
        "few_letters": clean_text + " ".join(map(str, range(1000, 1100))),
        "shouting": clean_text.upper(),
        "repeated_lines": "\n".join(lines + lines[:1] * 6),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": clean_text.replace(".", "..."),
    }
    rows = collect_by_id(
        evaluate_quality(
            create_documents_df(
                spark, enumerate([*failing_text_by_rule.values(), clean_text])
            )
        )
    )
    for doc_id, rule in enumerate(failing_text_by_rule):
        assert rule in rows[doc_id].broken_rules and not rows[doc_id].kept
    assert rows[len(failing_text_by_rule)].kept


def test_quality_filter_agrees_with_sample_labels(spark, data_dir):
    evaluated_df = queries.quality_verdicts(spark, data_dir).where(col("n_words") >= 50)
    labelled_df = evaluated_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_custom_rule_bounds_are_inclusive_and_required(spark):
    docs = create_documents_df(spark, enumerate(["a# b", "a## b", None]))
    rows = collect_by_id(
        evaluate_quality(
            docs, [QualityRule("hashes", "n_symbols", per="n_words", at_most=0.5)]
        )
    )
    assert [rows[doc_id].kept for doc_id in range(3)] == [True, False, True]
    with pytest.raises(ConfigurationError):
        evaluate_quality(docs, [QualityRule("unbounded", "n_words")])


def test_plan_splits_words_once_without_shuffle_or_python_udfs(spark, tiny_dir):
    plan = (
        queries.quality_verdicts(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 1
