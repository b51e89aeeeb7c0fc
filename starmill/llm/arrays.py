"""NumPy utilities for working with the bytes, words and word hashes of a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
# Process texts in slices of this size to bound task memory and keep arrays in the CPU cache.
SLICE_BYTES = 2**19
SLICE_ROWS = 1024

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def gather(cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> "Ragged":
        """Group values into rows by ``row_ids``, preserving their order within each row."""
        return cls(
            values[np.argsort(row_ids, kind="stable")],
            sizes_to_offsets(np.bincount(row_ids, minlength=num_rows)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes())

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_run_start = mark_run_starts(sorted_rows.values)
        is_run_start[self.bounds[:-1][self.sizes() > 0]] = True
        return sorted_rows.where(is_run_start)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices capped at ``max_bytes`` and ``SLICE_ROWS`` per ``SLICE_BYTES``. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    max_rows = SLICE_ROWS * max(max_bytes // SLICE_BYTES, 1)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def unflatten_bytes(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the data."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def pad_with_newlines(texts: pa.Array) -> pa.StringArray:
    """Pad each text with a newline on both sides so that matches cannot span adjacent texts."""
    return pc.binary_join_element_wise(
        "\n", texts.cast(pa.string()).fill_null(""), "\n", ""
    )


def bytes_isin(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_set``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[np.frombuffer(byte_set, np.uint8)] = True
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Ragged:
    """Return each text's 64-bit word hashes, lowercasing ASCII letters first. ``separators`` must include newline."""
    data, offsets = flatten_bytes(pad_with_newlines(texts))
    data = data.lower()
    boundaries = np.flatnonzero(np.diff(bytes_isin(data, separators))) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    for byte_pos in range(0, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > byte_pos) if byte_pos else slice(None)
        block = (
            uint64_windows[starts[active] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active] - byte_pos, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ block)
    for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return Ragged(hashes, np.searchsorted(starts, offsets))


def hash_ngrams(word_hashes: Ragged, n: int, include_short: bool = False) -> Ragged:
    """Hash each word n-gram. With ``include_short``, a text of fewer than ``n`` words is hashed as a single n-gram."""
    num_words = len(word_hashes.values)
    positions = word_hashes.places()
    remaining = np.repeat(word_hashes.sizes(), word_hashes.sizes()) - positions
    padded = np.concatenate([word_hashes.values, np.zeros(n, np.uint64)])
    hashes = word_hashes.values
    for shift in range(1, n):
        hashes = hashes * _HASH_MULTIPLIER + padded[shift : shift + num_words] * (
            remaining > shift
        )
    return Ragged(mix64(hashes), word_hashes.bounds).where(
        (remaining >= n) | (include_short & (positions == 0))
    )
