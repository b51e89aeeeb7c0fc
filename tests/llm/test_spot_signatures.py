import re
import string

import pytest

from starmill.llm import queries
from starmill.llm.spot_signatures import (
    SpotSignatureConfig,
    compare_texts,
    group_similar_documents,
)
from starmill.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    create_documents_df,
    generate_prose,
    read_sample_texts,
    brute_force_components,
    words,
    write_documents,
)


def signatures(
    text: str | None, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> set:
    tokens = re.findall(
        f"[^\\x09-\\x0d {re.escape(string.punctuation)}]+",
        (text or "").encode().lower().decode(),
    )
    content_words = [
        (i, word)
        for i, word in enumerate(tokens)
        if word not in {*spots.anchors, *spots.stop_words}
    ]
    result = set()
    for i, word in enumerate(tokens):
        if word in spots.anchors or set(spots.anchors).isdisjoint(
            tokens[max(i - spots.max_gap, 0) : i]
        ):
            following_words = [
                content_word for position, content_word in content_words if position > i
            ]
            result.add(
                (
                    word,
                    *following_words[spots.distance - 1 :: spots.distance][
                        : spots.chain_words
                    ],
                )
            )
    return result


def assert_matches_brute_force(result_df, texts: list, threshold_percent: int):
    signature_sets = dict(enumerate(map(signatures, texts)))
    expected = [
        (doc_id, len(signature_sets[doc_id]), component_id)
        for doc_id, component_id in brute_force_components(
            signature_sets, threshold_percent
        ).items()
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize(
    "spots, percent",
    [(SpotSignatureConfig(), 1), (SpotSignatureConfig(("of",), ("the",), 3, 2, 4), 60)],
)
def test_similarity_equals_jaccard_unless_pruned_by_length_filter(
    spark, spots, percent
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(1, count) for count in (6, 10, 20)),
        generate_prose(2, 10),
        " ".join(words(1, 90)),
    ]
    pairs_df = create_local_df(
        spark,
        [(text, other_text) for text in texts for other_text in texts],
        "text string, other string",
    )
    for row in compare_texts(pairs_df, ["other"], spots, percent).collect():
        smaller, larger = sorted(
            (signatures(row.text, spots), signatures(row.other, spots)), key=len
        )
        jaccard = len(smaller & larger) / len(smaller | larger) if larger else 1
        assert row.near_other == (
            jaccard if 100 * len(smaller) >= percent * len(larger) else 0
        )
        assert (row.fingerprint == row.other_fingerprint) == (smaller == larger)


def test_fingerprint_ignores_case_and_trailing_boilerplate(spark):
    pair_df = create_local_df(
        spark,
        [(generate_prose(1, 9), generate_prose(1, 9).upper() + " Home | Login")],
        "text string, other string",
    )
    assert compare_texts(pair_df, ["other"]).first().near_other == 1


def test_groups_match_brute_force(spark, tmp_path, tiny_dir):
    texts = [
        text for text in read_sample_texts(tiny_dir) if len(text) < 5000
    ] + EDGE_CASE_TEXTS * 2
    assert_matches_brute_force(
        queries.fingerprint_groups(spark, write_documents(tmp_path, texts)), texts, 70
    )


def test_finds_matches_across_length_partitions_and_blocks(spark, scratch):
    varying_length_texts = [
        generate_prose(seed, count)
        for seed in range(20)
        for count in (seed + 1, (seed + 1) * 10 // 7, 3 * seed + 3)
    ]
    cluster_texts = [
        " ".join(edited(generate_prose("base", 30).split(), seed, seed % 40))
        for seed in range(80)
    ]
    texts = varying_length_texts + cluster_texts
    assert_matches_brute_force(
        group_similar_documents(
            create_documents_df(spark, enumerate(texts)), scratch, block_docs=8
        ),
        texts,
        70,
    )
