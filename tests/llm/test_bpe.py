from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.errors import ConfigurationError
from starmill.llm import bpe, queries
from starmill.llm.arrays import Ragged, sizes_to_offsets
from starmill.llm.tokens import resolve_tokenizer_path
from starmill.llm.transducer import Transducer, compile_transducer
from starmill.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_sample_texts,
    words,
    write_documents,
)

FRAGMENTS = [
    *"aZé '.1\n\r\t\xa0\x85\x1c 　́’日😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
    "\n\n",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))


def translate_spellings(serialized_transducer: bytes, spellings: list[bytes]) -> list:
    ragged = Ragged(
        np.frombuffer(b"".join(spellings), np.uint8),
        sizes_to_offsets([len(word) for word in spellings]),
    )
    accepted, ids = Transducer(np.frombuffer(serialized_transducer, "<i8")).translate(
        ragged
    )
    return [tuple(ids[i]) if accepted[i] else None for i in range(len(spellings))]


def test_token_digests_match_reference_tokenizer(spark, tmp_path, tiny_dir, library):
    texts = read_sample_texts(tiny_dir) + EDGE_CASE_TEXTS * 2
    rows = collect_by_id(queries.token_digests(spark, write_documents(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), library.decode(ids, False))
        ]
        assert tuple(rows[doc_id]) == (doc_id, len(ids), *digests)


@pytest.mark.parametrize("max_words", [0, 40, 100_000])
def test_encoding_matches_reference_and_round_trips_for_any_lexicon_size(
    spark, library, vocabulary, max_words
):
    rng = Random(max_words)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]
    texts += [
        "".join(words(1, 3000)),
        "".join(map(chr, range(0xD800))),
        "".join(map(chr, range(0x10000, 0x20000, 7))),
    ]
    docs = create_documents_df(spark, enumerate(texts))
    encoded_df = bpe.encode(
        docs, vocabulary, bpe.build_lexicon(docs, vocabulary, max_words)
    )
    for row in bpe.decode(encoded_df, vocabulary).collect():
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids, repr(
            row.text
        )
        assert row.decoded == row.text


def test_lexicon_contains_most_frequent_words(spark, vocabulary):
    docs = create_documents_df(
        spark,
        enumerate(
            [" one" * 5 + " two" * 2, " two" * 2 + " six" * 3 + " ten" * 2 + " rare"]
        ),
    )
    ids_per_word = translate_spellings(
        bpe.build_lexicon(docs, vocabulary, 2),
        [b" one", b" two", b" six", b" ten", b" rare"],
    )
    assert [ids is not None for ids in ids_per_word] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(8)]
        for _ in range(500)
    ]
    ids_df = create_local_df(
        spark,
        [(ids,) for ids in [*id_lists, [], None, [None, -1, 64]]],
        "ids array<int>",
    )
    for ids, decoded in bpe.decode(ids_df, vocabulary).collect():
        assert decoded == library.decode(
            [token for token in ids or [] if token not in (None, -1)], False
        )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), max_size=4).map(tuple),
    ),
    st.lists(st.text("abé", max_size=6).map(str.encode)),
)
def test_transducer_matches_dict_lookup(entries, extra_words):
    lookup_words = [*entries, *extra_words]
    assert translate_spellings(compile_transducer(entries), lookup_words) == [
        entries.get(word) for word in lookup_words
    ]


def test_transducer_shares_states_for_common_suffixes():
    entries = {
        bytes([stem]) + suffix: (stem, len(suffix))
        for stem in range(50)
        for suffix in (b"ation", b"ing")
    }
    n_arcs = np.frombuffer(compile_transducer(entries), "<i8")[1]
    assert n_arcs == 50 + len("ation") + len("ing") + 1


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ConfigurationError):
        bpe.Vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))
