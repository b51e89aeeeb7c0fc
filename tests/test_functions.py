"""Test column expressions on edge cases and against plain Python reference implementations."""

import re
import sys
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmill.functions.conversions import lenient_int, strict_date
from starmill.functions.text import LINE_WHITESPACE, fingerprint, split_line, word_count
from starmill.session import create_local_df, temporary_settings

batch_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def text_batches(alphabet: str, max_size: int):
    return st.lists(st.text(alphabet, max_size=max_size), min_size=60, max_size=120)


def evaluate(spark, expression, texts: list) -> list:
    df = create_local_df(spark, [[text] for text in texts], "text string")
    return [row[0] for row in df.select(expression(col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_edge_cases(spark, ansi):
    expected = {
        "4.7": 4,
        "4.": 4,
        ".5": 0,
        "-.5": 0,
        "-2.9": -2,
        " 5\t": 5,
        "2\n": 2,
        "+4": 4,
        "0" * 30 + "7": 7,
    }
    expected |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "\x0b3\x0c": 3}
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "+.",
        "1e2",
        "5 5",
        "5.a",
        "0x1",
        "4,5",
        "1.2.3",
        "2147483648",
        "5d",
    ]
    invalid_inputs += [
        "\N{FULLWIDTH DIGIT FIVE}",
        "\N{NO-BREAK SPACE}5",
        "\x005",
        "5\x85",
        "- 5",
        "5 .0",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(expected, evaluate(spark, lenient_int, list(expected))))
            == expected
        )


@batch_test_settings
@given(text_batches("0129.+- \te", 11))
def test_lenient_int_truncates_toward_zero(spark, texts):
    def parse_expected_int(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text.strip()):
            return None
        number = int(Decimal(text))
        return number if -(2**31) <= number < 2**31 else None

    assert evaluate(spark, lenient_int, texts) == list(map(parse_expected_int, texts))


def test_strict_date(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid_inputs = [
        None,
        "",
        "2023-02-29",
        "2024-2-09",
        "2024-13-01",
        "0000-01-01",
        "20240229",
        "+12345-01-01",
    ]
    expected |= dict.fromkeys(
        [
            *invalid_inputs,
            " 2024-02-29",
            "2024-02-29\n",
            "2024-02-29 10:00",
            "2024-02-29T",
        ]
    )
    assert dict(zip(expected, evaluate(spark, strict_date, list(expected)))) == expected


def test_word_count_edge_cases(spark):
    expected = {
        None: 0,
        "": 0,
        " ": 0,
        " \t\n ": 0,
        "a": 1,
        " a ": 1,
        "a b": 2,
        " a\t\tb \n c ": 3,
        "a\x0bb\x0cc": 3,
    }
    expected |= {
        "a\N{NO-BREAK SPACE}b": 1,
        "a\x1cb\x85c": 1,
        "\x00": 1,
        "word " * 50_000: 50_000,
    }
    assert evaluate(spark, word_count, list(expected)) == list(expected.values())


@batch_test_settings
@given(
    text_batches("ab    \t\n\x0b\x0c\r\x85\N{IDEOGRAPHIC SPACE}\N{GRINNING FACE}", 9)
)
def test_word_count_splits_on_ascii_whitespace_only(spark, texts):
    assert evaluate(spark, word_count, texts) == [
        len(text.encode().split()) for text in texts
    ]


def test_line_whitespace_matches_python_isspace():
    assert set(LINE_WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


@batch_test_settings
@given(
    text_batches('a"\t\t \r\x1f\N{EM SPACE}\N{ZERO WIDTH SPACE}\N{GRINNING FACE}', 8)
)
def test_split_line_strips_whitespace_before_splitting(spark, texts):
    assert evaluate(spark, split_line, texts) == [
        text.strip().split("\t") for text in texts
    ]


def test_fingerprint_avoids_concatenation_collisions(spark):
    values = [None, "", ":", "-1", "0:", "1:a", "a", "a:0", "a:-1"]
    pairs = [(left, right) for left in values for right in values]
    df = create_local_df(spark, pairs * 2, "left string, right string")
    assert df.select(fingerprint(df.columns)).distinct().count() == len(pairs)
