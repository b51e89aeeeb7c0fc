import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.errors import ConfigurationError
from starmill.llm import queries
from starmill.llm.packing import assemble_sequences, pack_documents
from starmill.llm.tokens import token_ids, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_texts,
    write_documents,
)

WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*"aZé İΣ'.1\n\t\xa0́　≠", "'s", "<|endoftext|>", "word", "  "]


def encode_with_reference_tokenizer(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch([t or "" for t in texts], False, False)
    return [encoding.ids for encoding in encodings]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def create_documents_with_lengths(spark, lengths):
    """Create documents with the given token counts, including the end-of-document token."""
    return create_documents_df(
        spark, [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    )


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@settings(max_examples=2, deadline=None)
@given(random=st.randoms(use_true_random=True))
def test_token_ids_match_reference_tokenizer(spark, name, random):
    unicode_text = " ".join(
        f"{chr(code_point)}a{chr(code_point)}" for code_point in range(1, 0x600)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        *(
            "".join(random.choices(FRAGMENTS, k=random.randrange(12)))
            for _ in range(3000)
        ),
    ]
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", token_ids(resolve_tokenizer_path(name)))
        .collect()
    )
    assert [
        unpack_token_ids(ids) for _, ids in sorted(rows)
    ] == encode_with_reference_tokenizer(name, texts)


def test_packs_each_token_exactly_once_and_fills_sequences(spark, tmp_path, tiny_dir):
    texts = read_sample_texts(tiny_dir) + EDGE_CASE_TEXTS
    pieces = queries.packed_pieces(spark, write_documents(tmp_path, texts)).collect()
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, ids in enumerate(encode_with_reference_tokenizer(WORD_BPE, texts)):
        ids, position = np.array([*ids, 2], "<u4"), 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(ids)

    padding_lengths = []
    for sequence in group_rows(pieces, "sequence_id", "offset").values():
        end_offsets = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *end_offsets[:-1]]
        padding_lengths.append(sequence[0].context - end_offsets[-1])
    assert min(padding_lengths) == 0 and np.count_nonzero(padding_lengths) <= 1
    assert {piece.context for piece in pieces} >= {1024, 4096}


def test_fills_gaps_with_whole_documents_from_shorter_tiers(spark):
    pieces_df = pack_documents(
        create_documents_with_lengths(spark, [12, 4, 13, 3, 2, 2]),
        resolve_tokenizer_path(WORD_BPE),
        2,
        (4, 16),
    )
    sequences = assemble_sequences(pieces_df).collect()
    assert sorted((row.context, row.lengths) for row in sequences) == [
        (4, [2, 2]),
        (16, [12, 4]),
        (16, [13, 3]),
    ]
    assert all(
        len(unpack_token_ids(row.ids)) == row.context
        and unpack_token_ids(row.ids)[-1] == 2
        for row in sequences
    )


def test_steps_balance_tokens_and_attention_cost_across_devices(spark):
    lengths = np.random.default_rng(1).integers(1, 65, 1500).tolist()
    pieces = pack_documents(
        create_documents_with_lengths(spark, lengths),
        resolve_tokenizer_path(WORD_BPE),
        2,
        (16, 64),
        devices=4,
    ).collect()
    imbalances = []
    for step_pieces in group_rows(pieces, "step_id", "offset").values():
        assert len({piece.context for piece in step_pieces}) == 1
        device_batches = group_rows(step_pieces, "device", "offset").values()
        if [sum(piece.length for piece in batch) for batch in device_batches] == [
            64
        ] * 4:
            attention_costs = [
                sum(piece.length**2 for piece in batch) for batch in device_batches
            ]
            imbalances.append(max(attention_costs) / np.mean(attention_costs))
    assert len(imbalances) >= sum(lengths) // 256 - 2
    assert np.mean(imbalances) < 1.02


def test_pools_are_independent_of_partitioning_and_keep_duplicate_rows(spark):
    docs = create_documents_with_lengths(spark, range(1, 200)).union(
        create_documents_df(spark, [(7, "b c"), (7, "b c"), (None, "d"), (None, None)])
    )
    results = [
        Counter(
            map(
                str,
                pack_documents(
                    input_df,
                    resolve_tokenizer_path(WORD_BPE),
                    2,
                    (8, 32),
                    pool_bytes=9000,
                ).collect(),
            )
        )
        for input_df in (docs.coalesce(1), docs.repartition(7))
    ]
    assert results[0] == results[1]
    pieces = pack_documents(
        docs, resolve_tokenizer_path(WORD_BPE), 2, (8, 32), pool_bytes=9000
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(range(1, 200)) + 3 + 3 + 2 + 1
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 5


def test_context_lengths_must_divide_max_context_length(spark):
    with pytest.raises(ConfigurationError):
        pack_documents(
            create_documents_df(spark, []),
            resolve_tokenizer_path(WORD_BPE),
            2,
            (100, 256),
        )


def test_preserves_all_tokens_when_small_pools_exhaust_filler_documents(spark):
    lengths = np.random.default_rng(2).integers(1, 80, 1500).tolist()
    pieces_df = pack_documents(
        create_documents_with_lengths(spark, lengths),
        resolve_tokenizer_path(WORD_BPE),
        2,
        (4, 16, 64),
        pool_bytes=1500,
    )
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == dict(
        enumerate(lengths)
    )
