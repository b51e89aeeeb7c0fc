from random import Random

import pytest

from starmill.errors import ConfigurationError
from starmill.llm import queries
from starmill.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, LicenseTemplate
from starmill.llm.licenses import scan_licenses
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


def min_edit_distance(pattern: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_base_phrases_match_sql(spark, tmp_path, tiny_dir):
    rng = Random(1)
    fragments = [
        "CC BY-NC",
        "cc",
        "by_nc",
        "under the",
        "MIT\nLicense",
        "Apache License,",
        "Version 2.0",
        "é",
        "2é",
    ]
    random_texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
    ]
    input_dir = write_documents(
        tmp_path,
        [
            *read_sample_texts(tiny_dir),
            *EDGE_CASE_TEXTS,
            *random_texts,
            "cc by nc " * 3000,
        ],
    )
    assert_leading_columns_match(
        queries.license_labels(spark, input_dir), input_dir, queries.BASE_PHRASES_SQL
    )


def test_each_template_matches_only_its_own_label(spark, scratch):
    texts = [
        f"{generate_prose(1, 3)} {template.text.upper()}. {generate_prose(2, 3)}"
        for template in TEMPLATES
    ]
    rows = collect_by_id(
        scan_licenses(
            create_documents_df(spark, enumerate([*texts, generate_prose(3, 50)])),
            scratch,
        )
    )
    actual = [
        (rows[doc_id].labels, rows[doc_id].score) for doc_id in range(len(texts) + 1)
    ]
    assert actual == [*((template.label, 1.0) for template in TEMPLATES), ("", 0.0)]


def test_candidate_voting_finds_all_matches_within_edit_tolerance(spark, scratch):
    pattern = words("notice", 30)
    rng = Random(1)
    texts = []
    for seed in range(200):
        notice = list(pattern)
        for _ in range(seed % 11):
            position = rng.randrange(len(notice))
            notice[position : position + rng.randrange(2)] = ["other"] * rng.randrange(
                3
            )
        texts.append(words(seed, seed % 9) + notice + words(-seed, seed % 4))
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    rows = collect_by_id(
        scan_licenses(docs, scratch, [LicenseTemplate("own", " ".join(pattern), 0.2)])
    )
    distances = [min_edit_distance(pattern, text) for text in texts]
    assert {0, 6, 7} <= set(distances)
    assert [rows[doc_id].score for doc_id in range(200)] == [
        1 - edits / 30 if edits <= 6 else 0 for edits in distances
    ]


def test_reports_span_for_each_notice_occurrence(spark, scratch):
    notice = NOTICE_TEMPLATES[-1].text
    row = scan_licenses(
        create_documents_df(
            spark, [(1, f"a b {notice}. {notice.replace('the', 'the very')} c")]
        ),
        scratch,
    ).first()
    assert [(match.start, match.end) for match in row.matches] == [(2, 13), (13, 25)]


def test_rejects_template_too_short_for_candidate_voting(spark, scratch):
    with pytest.raises(ConfigurationError):
        scan_licenses(
            create_documents_df(spark, []),
            scratch,
            [LicenseTemplate("short", "two words")],
        )
