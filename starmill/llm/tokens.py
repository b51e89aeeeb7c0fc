"""Tokenization with the ``tokenizers`` library, using a per-task cache to avoid re-encoding repeated words."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from starmill.errors import ConfigurationError
from starmill.llm.arrays import Ragged, unflatten_bytes
from starmill.llm.chunks import (
    CHUNKED_SLICE_BYTES,
    are_literal_tokens,
    split_into_chunks,
    flat_map_lists,
)
from starmill.llm.workers import apply_text_udf

TOKEN_ID_BYTES = 4
# Per-task memory limit for cached chunks and their token ids. New chunks are not cached beyond it.
MAX_CACHE_BYTES = 2**25

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Pre-tokenizer and normalizer steps that are known to be safe to apply to each chunk independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# End of the Latin, Greek and Cyrillic code point range. None of these letters combines with another.
_SIMPLE_LETTERS_END = 0x530


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def token_ids(tokenizer_path: str, text: Column | str = "text") -> Column:
    """Tokenize ``text`` into a binary column of little-endian uint32 ids, without adding special tokens.

    Accepts any ``tokenizers`` JSON file, which only needs to exist on the driver. Tokenizers that split on words
    and drop whitespace run on chunks, producing the same ids several times faster; all others run on whole texts.
    """
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    return apply_text_udf(encoder.encode, "binary", text, CHUNKED_SLICE_BYTES)


def _supports_chunking(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and are_literal_tokens(config["added_tokens"])
        and not config["model"].get("dropout")
    )


class _Encoder:
    """Per-task tokenizer with a cache of token ids by chunk."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._by_chunks = _supports_chunking(config)
        self._reserved = [token["content"] for token in config["added_tokens"]]
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], _TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each simple letter to its normalized, pre-tokenized form."""
        tokenizer, char_map = self._tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(_SIMPLE_LETTERS_END))):
            normalized = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            if normalized.isalpha():
                char_map[ord(letter)] = tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )[0][0]
        return char_map

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._by_chunks:
            ids = flat_map_lists(split_into_chunks(texts, self._reserved), self._recall)
        else:
            ids = pa.array(
                list(map(self._text_ids, texts.to_pylist())), _TOKEN_IDS_TYPE
            )
        flat = Ragged.from_arrow(ids)
        return unflatten_bytes(
            flat.values.astype("<u4", copy=False).tobytes(),
            flat.bounds * TOKEN_ID_BYTES,
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks. Single words of simple letters go directly to the model, which is three times faster."""
        char_map = self._spellings
        tokenize = self._tokenizer.model.tokenize
        word_mask = pc.match_substring_regex(
            chunks, f"^ ?[{''.join(map(chr, char_map))}]+$"
        )
        ids = [
            (
                [token.id for token in tokenize(chunk.lstrip().translate(char_map))]
                if is_word
                else self._text_ids(chunk)
            )
            for chunk, is_word in zip(chunks.to_pylist(), word_mask.to_pylist())
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        # Look up the cached chunks in this slice, not the reverse, so the hash table is built on the smaller side.
        matches = pc.index_in(self._seen, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._seen_ids, self._chunk_ids(uncached)])
        if self._seen.nbytes + uncached.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._seen, self._seen_ids = pa.concat_arrays([self._seen, uncached]), ids
        return ids.take(cache_indices)
