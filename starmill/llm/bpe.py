"""Byte-level BPE encoding and decoding, with a precomputed lexicon of the corpus's frequent words.

Word counts are computed in Spark. Frequent words are encoded once and compiled into a minimal transducer that executors
memory-map; all other words go through the full BPE merges on the fly. The lexicon only affects performance: token ids
always match those of the ``tokenizers`` library without added special tokens, truncation or padding.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from starmill.errors import ConfigurationError
from starmill.llm.arrays import SLICE_ROWS, Ragged, sizes_to_offsets, flatten_bytes
from starmill.llm.chunks import (
    CHUNKED_SLICE_BYTES,
    are_literal_tokens,
    split_into_chunks,
    flat_map_lists,
)
from starmill.llm.columns import with_struct_fields
from starmill.llm.merges import MergeTable
from starmill.llm.transducer import Transducer, compile_transducer
from starmill.llm.workers import (
    map_slices,
    apply_text_udf,
    distribute_file,
    ship_package,
)
from starmill.sources.scratch import Scratch

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 64

# A run of Latin, Greek or Cyrillic letters with an optional leading space is a single word in every Unicode version.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{0530}-\x{10FFFF}]+$"
# The vocabulary maps these bytes to their own code points, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ConfigurationError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )

        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._merges = MergeTable(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token, token_id in (vocab | self.special).items()
        }
        # The last entry is an empty placeholder for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into words, treating each special token as a separate word."""
        is_word = pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        single_words = pa.ListArray.from_arrays(
            np.arange(is_word.sum() + 1, dtype=np.int32), chunks.filter(is_word)
        )
        special_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True))) or '(?!)'})"
        )
        pre_tokenizer = ByteLevel(add_prefix_space=False)

        def iter_words(chunk: str) -> Iterator[str]:
            for part in special_re.split(chunk):
                if part in self.special:
                    yield part
                else:
                    yield from (
                        part[start:end]
                        for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
                    )

        split_words = pa.array(
            [list(iter_words(chunk)) for chunk in chunks.filter(~is_word).to_pylist()],
            single_words.type,
        )
        indices = (
            np.where(
                is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays([single_words, split_words]).take(indices)

    def merge(self, word_bytes: Ragged) -> Ragged:
        """Apply BPE merges to each word's bytes and return the token ids."""
        return self._merges.apply(
            Ragged(self._byte_ids[word_bytes.values], word_bytes.bounds)
        )

    def spell(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        unk_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        data, token_offsets = flatten_bytes(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
            )
        )
        offsets = token_offsets[
            sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize the corpus and return each distinct ``word`` with its ``count``."""

    def count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks, counts = (
            split_into_chunks(batch["text"], list(vocabulary.special))
            .values.value_counts()
            .flatten()
        )
        words = vocabulary.split(chunks)
        return pa.record_batch(
            {
                "word": words.flatten(),
                "count": counts.take(pc.list_parent_indices(words)),
            }
        )

    partial_counts_df = map_slices(
        docs.select("text"), count_slice, "word string, count long", CHUNKED_SLICE_BYTES
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> bytes:
    """Build a serialized transducer from up to ``max_words`` of the most frequent words that occur more than once.

    The result can be saved and reused for other corpora with the same vocabulary.
    """
    is_eligible = (col("count") > 1) & (octet_length("word") <= MAX_LEXICON_WORD_BYTES)
    with Scratch(docs.sparkSession) as scratch:
        counts_df = scratch.keep(count_words(docs, vocabulary).where(is_eligible))
        # Derive a frequency cutoff from the histogram so that each task need not send its own top-k list.
        histogram_df = (
            counts_df.groupBy("count")
            .agg(count("*").alias("words"))
            .orderBy(desc("count"))
        )
        buckets = histogram_df.limit(max_words + 1).collect()
        running_totals = accumulate(bucket["words"] for bucket in buckets)
        cutoff = next(
            (
                bucket["count"]
                for bucket, total in zip(buckets, running_totals)
                if total > max_words
            ),
            0,
        )
        frequent_df = counts_df.where(
            (col("count") > cutoff) & ~col("word").isin(list(vocabulary.special))
        )
        words = (
            frequent_df.select("word")
            .toArrow()["word"]
            .combine_chunks()
            .cast(pa.binary())
        )
    ids = vocabulary.merge(_to_ragged_bytes(words)).to_arrow().to_pylist()
    return compile_transducer(dict(zip(words.to_pylist(), map(tuple, ids))))


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon: bytes) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column without a shuffle. Null or empty text produces an empty array."""
    encoder = _Encoder(
        vocabulary, distribute_file(docs.sparkSession, lexicon, ".lexicon")
    )
    return docs.withColumn(
        "ids",
        apply_text_udf(encoder.encode, "array<int>", slice_bytes=CHUNKED_SLICE_BYTES),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` string column, keeping special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), SLICE_ROWS):
                yield vocabulary.spell(ids[start : start + SLICE_ROWS])

    ship_package(df.sparkSession)
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary, lexicon: bytes) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode``, using one Python worker instead of two."""
    encoder = _Encoder(
        vocabulary, distribute_file(docs.sparkSession, lexicon, ".lexicon")
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.spell(ids)], ["ids", "decoded"]
        )

    result = apply_text_udf(
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        slice_bytes=CHUNKED_SLICE_BYTES,
    )
    return with_struct_fields(docs, result)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and are_literal_tokens(
            [token | {"normalized": False} for token in config["added_tokens"]]
        )
    )


def _to_ragged_bytes(words: pa.Array) -> Ragged:
    data, offsets = flatten_bytes(words)
    return Ragged(np.frombuffer(data, np.uint8), offsets)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, lexicon_file: str):
        self._vocabulary = vocabulary
        self._lexicon_file = lexicon_file

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer.open(SparkFiles.get(self._lexicon_file))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_into_chunks(texts, list(self._vocabulary.special))
        return flat_map_lists(
            chunks,
            lambda distinct: flat_map_lists(
                self._vocabulary.split(distinct), self._word_ids
            ),
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        special_tokens = self._vocabulary.special
        word_bytes = _to_ragged_bytes(words)
        is_special = pc.is_in(
            words, pa.array(list(special_tokens), pa.string())
        ).to_numpy(zero_copy_only=False)
        in_lexicon, lexicon_ids = self._lexicon.translate(word_bytes)
        merged_ids = self._vocabulary.merge(
            word_bytes.where(np.repeat(~in_lexicon & ~is_special, word_bytes.sizes()))
        )
        special_ids = np.array(
            [special_tokens[word] for word in words.filter(is_special).to_pylist()],
            np.int64,
        )
        ids = np.concatenate(
            [lexicon_ids.values, merged_ids.values, special_ids]
        ).astype(np.int32)
        row_ids = np.concatenate(
            [lexicon_ids.owners(), merged_ids.owners(), np.flatnonzero(is_special)]
        )
        return Ragged.gather(ids, row_ids, len(words)).to_arrow()
