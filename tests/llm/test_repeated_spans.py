from itertools import product
from random import Random
from textwrap import fill

import pyarrow as pa

from starmill.llm import queries
from starmill.llm.repeated_spans import (
    SpanConfig,
    _flag_repeats_in_batch,
    remove_repeated_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    words,
    write_documents,
)


def deduplicate_spans_sequentially(
    documents: list[list[str]], config: SpanConfig
) -> list[str]:
    """Remove previously seen spans from each document in order. Each document is a list of sentences."""
    seen, results = set(), []
    for sentences in documents:
        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = b"".join("".join(sentences[start:stop]).encode().lower().split())
                if len(span) >= (
                    config.min_bytes
                    if stop - start >= config.sentences
                    else config.enough_bytes
                ):
                    removed_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
                    break
        results.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    return results


def test_matches_sequential_deduplication_in_id_order(spark, scratch):
    rng = Random(1)
    sentence_pool = [
        " ".join(words(seed, rng.choice([1, 4, 9, 30]), "bé ca Do ü"))
        for seed in range(9)
    ]
    sentence_pool = [
        sentence + rng.choice([". ", "!\n\n", "\n", '?" ', "。"])
        for sentence in sentence_pool
    ]
    documents = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(150)]
    config = SpanConfig(edges=False)
    rows = collect_by_id(
        remove_repeated_spans(
            create_documents_df(spark, enumerate(map("".join, documents))),
            scratch,
            config,
        )
    )
    for doc_id, expected in enumerate(
        deduplicate_spans_sequentially(documents, config)
    ):
        original, row = "".join(documents[doc_id]), rows[doc_id]
        assert (row.text, row.n_removed_chars) == (
            expected,
            len(original) - len(expected),
        )
        assert sum(end - start for start, end in row.removed) == len(
            original.encode()
        ) - len(expected.encode())


def test_keeps_only_first_occurrence_of_passage_and_preserves_other_texts(
    spark, tmp_path
):
    passage = generate_prose("passage", 6)
    texts_with_passage = [
        f"{generate_prose(seed, 5)} {passage} {generate_prose(-seed - 1000, 5)}"
        for seed in range(60)
    ]
    short_repeats = ["Yes. No. Maybe. So it goes."] * 2
    texts = [
        *texts_with_passage,
        passage.upper().replace(" ", "  "),
        *EDGE_CASE_TEXTS,
        *short_repeats,
    ]
    rows = collect_by_id(
        queries.texts_without_repeats(spark, write_documents(tmp_path, texts))
    )
    expected = [
        texts_with_passage[0],
        *(text.replace(f"{passage} ", "") for text in texts_with_passage[1:]),
        "",
        *texts[61:],
    ]
    assert [rows[doc_id].text for doc_id in range(len(texts))] == expected
    assert [rows[doc_id].n_removed_spans for doc_id in (0, 1, 60, 61)] == [0, 1, 1, 0]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark, scratch):
    text = generate_prose(1, 5)
    cleaned_df = remove_repeated_spans(
        create_documents_df(
            spark, [(None, text), (5, text), (5, text), (6, text), (6, "own")]
        ),
        scratch,
    )
    actual = sorted(((row.doc_id, row.text) for row in cleaned_df.collect()), key=str)
    assert actual == [(5, text), (5, text), (6, ""), (6, "own"), (None, "")]


def test_removes_repeat_around_sentence_boundary_when_no_full_sentence_matches(
    spark, scratch
):
    before, after = (
        " ".join(f"{prefix}{i:04}" for i in range(30)) for prefix in ("early", "later")
    )
    texts = [
        f"{unique_word} wrote {before}. {after} and {unique_word} left."
        for unique_word in ("One", "Another")
    ]
    rows = collect_by_id(
        remove_repeated_spans(
            create_documents_df(spark, enumerate([*texts, texts[0]])), scratch
        )
    )
    expected_text = f"Another wrote {before[:180]}{after[130:]} and Another left."
    assert [rows[doc_id].text for doc_id in range(3)] == [texts[0], expected_text, ""]


def test_result_is_independent_of_batch_size_and_partitioning(spark, scratch):
    shared_passage = generate_prose("shared", 4)
    docs = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id, 1)} {shared_passage}")
            for doc_id in reversed(range(4000))
        ],
    )
    expected = {
        doc_id: f"{generate_prose(doc_id, 1)} {'' if doc_id else shared_passage}"
        for doc_id in range(4000)
    }
    for input_df, batch_size in (
        (docs, 1),
        (docs.coalesce(1), 5000),
        (docs.repartition(17), 10**6),
    ):
        cleaned_df = remove_repeated_spans(input_df, scratch, lot_spans=batch_size)
        assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_batch_flags_all_but_first_occurrence_of_hot_span_with_distinct_or_duplicate_ids():
    for ids in (range(500, 0, -1), [7] * 500):
        batch = pa.record_batch(
            {
                "row_id": ids,
                "text_hash": [1, 2] * 250,
                "text": [generate_prose("hot", 3)] * 500,
            }
        )
        span_rows = _flag_repeats_in_batch(
            pa.Table.from_batches([SpanConfig().of_rows(batch)])
        ).to_pylist()
        first_occurrences = [row for row in span_rows if not row["is_repeat"]]
        assert len(first_occurrences) == len(
            {(row["high"], row["low"]) for row in span_rows}
        )
        assert {row["row_id"] for row in first_occurrences} == {min(ids)}


def test_keeps_shared_prefix_once_when_ids_are_null(spark, scratch):
    prefix = generate_prose("opening", 4)
    cleaned_df = remove_repeated_spans(
        create_documents_df(
            spark, [(None, f"{prefix} {generate_prose(seed, 2)}") for seed in range(9)]
        ),
        scratch,
    )
    assert sorted(prefix in row.text for row in cleaned_df.collect()) == [False] * 8 + [
        True
    ]


def test_removes_repeated_passage_from_unpunctuated_text(spark, scratch):
    passage = [f"quoted{i}" for i in range(51)]
    surrounding_words = [
        [
            [f"{side}{doc_id}x{i}" for i in range(60 + doc_id)]
            for side in ("before", "after")
        ]
        for doc_id in range(30)
    ]
    texts = [" ".join(before + passage + after) for before, after in surrounding_words]
    rows = collect_by_id(
        remove_repeated_spans(create_documents_df(spark, enumerate(texts)), scratch)
    )
    assert rows[0].text == texts[0]
    for doc_id, (before, after) in enumerate(surrounding_words[1:], start=1):
        remaining_words = rows[doc_id].text.split()
        assert [
            word for word in remaining_words if word not in passage
        ] == before + after
        assert (
            sum(word in passage for word in remaining_words)
            <= len(passage) - SpanConfig().run_words
        )


def test_span_is_not_detected_as_duplicate_of_itself():
    rng = Random(2)
    for _ in range(3000):
        unique_words = [
            f"{i:03}" + "x" * rng.choice([0] * 30 + [60])
            for i in range(rng.randrange(5, 70))
        ]
        text = "".join(
            rng.choice([" "] * 30 + ["  ", " \t"]) + word for word in unique_words
        )
        occurrences = {
            (high, low, start)
            for high, low, start, _ in SpanConfig().of_text(text.encode())
        }
        assert len(occurrences) == len(
            {(high, low) for high, low, _ in occurrences}
        ), text


def test_removes_repeated_passage_at_every_offset_in_short_sentences(spark, scratch):
    texts, passages_by_id = [], {}
    for passage_length, sentence_length, terminator in product(
        (50, 51), (7, 18, 19, 20), (". ", "\n")
    ):
        for offset in range(sentence_length):
            unique_words = (f"{100 * len(texts) + i:05}" for i in range(100))
            source_words = [
                word + (" " if (i + 1) % sentence_length else terminator)
                for i, word in enumerate(unique_words)
            ]
            doc_id, passage = len(texts) + 1, "".join(
                source_words[offset : offset + passage_length]
            )
            passages_by_id[doc_id] = passage.split()
            texts += ["".join(source_words), f"a{doc_id} {passage}z{doc_id}"]
    rows = collect_by_id(
        remove_repeated_spans(create_documents_df(spark, enumerate(texts)), scratch)
    )
    assert [
        doc_id for doc_id in range(len(texts)) if rows[doc_id].text != texts[doc_id]
    ] == list(passages_by_id)
    for doc_id, passage in passages_by_id.items():
        assert [word for word in rows[doc_id].text.split() if word not in passage] == [
            f"a{doc_id}",
            f"z{doc_id}",
        ]


def test_removes_rewrapped_passages_between_repeated_sentences(spark, scratch):
    passages = [[f"q{seed}x{i}" for i in range(50)] for seed in range(12)]

    def build_text(marker: str, width: int) -> str:
        wrapped_passages = [
            fill(" ".join([marker, *passage, marker]), width) for passage in passages
        ]
        return "".join(
            f"{wrapped}\n{generate_prose(seed, 4)}\n"
            for seed, wrapped in enumerate(wrapped_passages)
        )

    rows = collect_by_id(
        remove_repeated_spans(
            create_documents_df(
                spark, enumerate([build_text("one", 43), build_text("other", 101)])
            ),
            scratch,
        )
    )
    remaining_words = set(rows[1].text.split())
    assert (
        rows[0].n_removed_chars == 0
        and "The" not in remaining_words
        and rows[1].text.count("other") == 2 * len(passages)
    )
    assert all(
        len(remaining_words.intersection(passage))
        <= len(passage) - SpanConfig().run_words
        for passage in passages
    )
