"""Split texts into chunks that can be tokenized independently, so each distinct chunk is tokenized only once.

Standard BPE pre-tokenizer patterns always split between an ASCII letter and a following ASCII non-letter, and before
the last character of a non-trailing whitespace run. Each chunk contains one or more of the resulting words.
"""

import re
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import WHITESPACE, unflatten_bytes, flatten_bytes, bytes_isin

# Larger than the default slice size because each distinct word is processed once per slice.
CHUNKED_SLICE_BYTES = 2**22

_LETTERS = string.ascii_letters.encode()
_NON_LETTER_ASCII = bytes(byte for byte in range(128) if byte not in _LETTERS)
# Possible first bytes of a UTF-8 encoded Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = WHITESPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def are_literal_tokens(added_tokens: Sequence[dict]) -> bool:
    """Check that a tokenizer's added tokens match only their literal content, as ``split_into_chunks`` requires."""
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        re.search(r"\s", token["content"]) or any(map(token.get, match_options))
        for token in added_tokens
    )


def split_into_chunks(texts: pa.Array, special_tokens: Sequence[str]) -> pa.ListArray:
    """Split each text into chunks that concatenate back to the original. Special tokens are never split."""
    data, text_offsets = flatten_bytes(texts)
    is_non_space = ~bytes_isin(data, _WHITESPACE_LEAD_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        bytes_isin(data, _LETTERS)[:-1] & bytes_isin(data, _NON_LETTER_ASCII)[1:]
    )
    is_boundary[1:-1] |= bytes_isin(data, b"\n")[:-1] & is_non_space[1:]
    is_boundary[:-2] |= bytes_isin(data, WHITESPACE)[:-1] & is_non_space[1:]
    # Whitespace at the end of a text or before a special token counts as trailing, so the run is not split.
    for token in special_tokens:
        for match in re.finditer(re.escape(token.encode()), data):
            is_boundary[max(match.start() - 1, 0) : match.end()] = False
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    list_offsets = pa.array(np.searchsorted(chunk_offsets, text_offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, unflatten_bytes(data, chunk_offsets).view(pa.string())
    )


def flat_map_lists(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``func`` over the items of each list. ``func`` receives only the distinct items."""
    encoded = lists.values.dictionary_encode()
    mapped = func(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(mapped.offsets.take(lists.offsets), mapped.values)
