"""Small test corpora and naive reference implementations of the operators. All texts are synthetic."""

import re
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmill.session import create_local_df
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "12 34 !!",
    "\x00\x01 \x1c\x85\xa0 　x",
    "It's  two\n\n\nlines, isn't it?\n\n",
    "İstanbul ΟΔΟΣ Straße é ́x ǅ 😀 日本語の文。 \U000e0100",
    "a <|endoftext|>\n\n<|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "x" * 70_000,
    "same line\nsame line\n \n \nsame line\r\nsame line",
]


def words(
    seed, count: int, syllables: str = "ba ce di fo gu ha ke li mo nu pa re si to vu"
) -> list[str]:
    rng, choices = Random(seed), syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed, num_sentences: int) -> str:
    """Generate ten-word sentences, each containing two English stop words."""
    word_iter = iter(words(seed, 8 * num_sentences))
    return " ".join(
        "The {} {} {} {} of {} {} {} {}.".format(*(next(word_iter) for _ in range(8)))
        for _ in range(num_sentences)
    )


def edited(tokens: list[str], seed, num_edits: int) -> list[str]:
    rng, result = Random(seed), list(tokens)
    for i in rng.sample(range(len(tokens)), num_edits):
        result[i] = f"edit{rng.randrange(10**9)}"
    return result


def create_documents_df(spark, rows):
    """Create a documents DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, list(rows), "doc_id long, text string").repartition(3)


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def write_documents(data_dir: Path, texts: list) -> str:
    columns = {
        "doc_id": range(len(texts)),
        "text": pa.array(texts, pa.string()),
        "lang": ["en"] * len(texts),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def assert_leading_columns_match(result_df, data_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(sql)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            [tuple(row) for row in result_df.select(expected.columns).collect()],
            expected.fetchall(),
        )


def shingles(text: str | None) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def brute_force_components(sets_by_id: dict, threshold_percent: int) -> dict:
    """Find connected components by comparing the Jaccard similarity of every pair with ``threshold_percent``."""
    non_empty_sets = [
        (doc_id, elements) for doc_id, elements in sets_by_id.items() if elements
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(non_empty_sets, 2)
        if 100 * (overlap := len(left & right))
        >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    return find_connected_components(sets_by_id, edges)
