"""Hierarchical packing of documents into training sequences of several context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are split into windows of the longest context
and hash-partitioned into pools of bounded size, which is the only shuffle. In each pool

1. every window is assigned to the tier of the shortest context it fits in;
2. each tier, from longest to shortest, is packed from its own windows, longest first;
3. the remaining gaps are filled with windows from shorter tiers, splitting a window only if none fits;
4. a tier's sequences are sorted by attention cost and grouped into steps to balance load across devices.

Every sequence fills its context length exactly, except at most one per pool.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.errors import ConfigurationError
from starmill.llm.columns import let
from starmill.llm.joins import group_by_round_robin
from starmill.llm.tokens import TOKEN_ID_BYTES, token_ids
from starmill.llm.workers import lean_memory

CONTEXT_LENGTHS = (256, 1024, 4096)
POOL_BYTES = 2**23
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context long, step_id long, device long, ids binary"
)
# Per-row overhead added to the text size, so that pools of tiny documents are also bounded.
_ROW_BYTES = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    context_lengths: Sequence[int] = CONTEXT_LENGTHS,
    devices: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with only the ``PIECE_SCHEMA`` columns.

    A document is its token ids followed by ``eos_token_id``; null or empty text yields only that id. A piece holds
    ``length`` tokens from ``start``, as little-endian 32-bit ``ids``, and is placed at ``offset`` in its sequence.
    A step gives each of the ``devices`` the same number of tokens, in sequences of one ``context`` length; a pool's
    last step for each context length may be partial. Sequence and step ids are unique but not consecutive.

    Duplicate rows and rows with a null id are packed like any other. The result does not depend on partitioning.
    """
    context_lengths = sorted(set(context_lengths), reverse=True)
    if (
        devices < 1
        or not context_lengths
        or any(length < 1 or context_lengths[0] % length for length in context_lengths)
    ):
        raise ConfigurationError(
            "Packing needs a device, and contexts that divide the longest one"
        )
    doc_bytes = coalesce(octet_length(col("text").cast("string")), lit(0)) + _ROW_BYTES
    num_pools = math.ceil((docs.agg(F.sum(doc_bytes)).first()[0] or 1) / pool_bytes)

    ids = concat(
        token_ids(tokenizer_path), lit(eos_token_id.to_bytes(TOKEN_ID_BYTES, "little"))
    )
    windows = _split_into_windows(
        docs.select(col("doc_id").cast("long"), ids.alias("ids")), context_lengths[0]
    )
    # Avoid skew: doc_id spreads duplicate texts, start spreads very long texts, and ids spreads rows with a null id.
    pooled = windows.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids"), lit(num_pools))
    )
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))

    def pack_pool(key: tuple, pool_windows: pa.Table) -> pa.Table:
        with lean_memory():
            rows = _pack_pool(key[0].as_py(), pool_windows, context_lengths, devices)
            return pa.table([list(column) for column in zip(*rows)], schema=schema)

    return group_by_round_robin(pooled, col("pool"), "pool").applyInArrow(
        pack_pool, PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and the piece ``lengths`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("step_id", "device", "sequence_id", "context").agg(
        sorted_pieces
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.withColumns({"lengths": col("parts.length"), "ids": ids}).drop(
        "parts"
    )


def _split_into_windows(tokenized: DataFrame, window_size: int) -> DataFrame:
    def split_ids(ids: Column) -> Column:
        num_tokens = (F.length(ids) / TOKEN_ID_BYTES).cast("long")
        return transform(
            F.sequence(lit(0), num_tokens - 1, lit(window_size)),
            lambda start: struct(
                start.alias("start"),
                num_tokens.alias("doc_tokens"),
                substring(
                    ids,
                    (start * TOKEN_ID_BYTES + 1).cast("int"),
                    window_size * TOKEN_ID_BYTES,
                ).alias("ids"),
            ),
        )

    return tokenized.select("doc_id", inline(let(col("ids"), split_ids)))


class _Piece(NamedTuple):
    window: int
    skipped: int
    length: int


@dataclass
class _Sequence:
    gap: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


class _PendingPieces:
    """Pieces not yet assigned to a sequence, indexed by length. A tier is a range of lengths."""

    def __init__(self, pieces: Iterable[_Piece], max_length: int):
        self._by_length = defaultdict(list)
        self._has = np.zeros(max_length + 1, bool)
        self.put(pieces)

    def __bool__(self) -> bool:
        return bool(self._has.any())

    def put(self, pieces: Iterable[_Piece]) -> None:
        for piece in pieces:
            self._by_length[piece.length].append(piece)
            self._has[piece.length] = True

    def take(self, gap: int, longer_than: int = 0) -> _Piece | None:
        """Pop the longest piece that fits, preferring one that fills the gap exactly, alone or with another."""
        candidate_lengths = (
            self._has[longer_than + 1 : gap + 1].nonzero()[0] + longer_than + 1
        )
        if not len(candidate_lengths):
            return None
        exact_fits = candidate_lengths[
            (candidate_lengths == gap) | self._has[gap - candidate_lengths]
        ]
        return self._pop(
            int(exact_fits[-1] if len(exact_fits) else candidate_lengths[-1])
        )

    def cut(self, gap: int) -> _Piece:
        """Split off the head of the shortest piece. The remainder stays the shortest, so few documents are split."""
        window_index, window_offset, length = self._pop(int(self._has.argmax()))
        self.put([_Piece(window_index, window_offset + gap, length - gap)])
        return _Piece(window_index, window_offset, gap)

    def _pop(self, length: int) -> _Piece:
        self._has[length] = len(self._by_length[length]) > 1
        return self._by_length[length].pop()


def _pack_tier(
    pending: _PendingPieces, context_length: int, next_context_length: int
) -> list[_Sequence]:
    """Pack all pieces longer than ``next_context_length``, and no others, into sequences."""
    sequences = []
    while piece := pending.take(context_length, next_context_length):
        sequences.append(sequence := _Sequence(context_length))
        while piece:
            sequence.add(piece)
            piece = pending.take(sequence.gap, next_context_length)
    return sequences


def _fill_gaps(
    sequences: list[_Sequence], pending: _PendingPieces
) -> Iterator[_Sequence]:
    """Fill gaps with pieces from shorter tiers. When those run out, redistribute the emptiest sequence's pieces."""
    queue = deque(sorted(sequences, key=lambda sequence: sequence.gap))
    while queue:
        sequence = queue.popleft()
        while sequence.gap and (pending or queue):
            if not pending:
                pending.put(queue.pop().pieces)
            sequence.add(pending.take(sequence.gap) or pending.cut(sequence.gap))
        yield sequence


def _build_balanced_steps(
    lengths: Sequence[int], context_lengths: Sequence[int], devices: int
) -> Iterator[tuple[int, list]]:
    """Yield each step's context length and its sequences, which have similar attention costs, highest first."""
    pending = _PendingPieces(
        (
            _Piece(window_index, 0, length)
            for window_index, length in enumerate(lengths)
        ),
        context_lengths[0],
    )
    for context_length, next_context_length in zip(
        context_lengths, [*context_lengths[1:], 0]
    ):
        filled = []
        # Redistributing a sequence can leave pieces of this tier pending, so repeat until all are packed.
        while packed := _pack_tier(pending, context_length, next_context_length):
            filled += _fill_gaps(packed, pending)
        sorted_by_cost = sorted(filled, key=_Sequence.attention_cost, reverse=True)
        sequences_per_step = devices * context_lengths[0] // context_length
        for start in range(0, len(sorted_by_cost), sequences_per_step):
            yield context_length, sorted_by_cost[start : start + sequences_per_step]


def _pack_pool(
    pool_id: int, windows: pa.Table, context_lengths: Sequence[int], devices: int
) -> Iterator[tuple]:
    columns = ("doc_id", "start", "doc_tokens", "ids")
    order = pc.sort_indices(windows, [(name, "ascending") for name in columns])
    doc_ids, starts, doc_tokens, ids = (
        windows[name].take(order).to_pylist() for name in columns
    )
    # Assign a step's sequences in zigzag order to balance the total attention cost across devices.
    device_order = [*range(devices), *reversed(range(devices))]
    sequence_id = pool_id << 32
    steps = _build_balanced_steps(
        [len(window) // TOKEN_ID_BYTES for window in ids], context_lengths, devices
    )
    for step_id, (context_length, sequences) in enumerate(steps, start=pool_id << 32):
        for sequence, device in zip(sequences, cycle(device_order)):
            offset = 0
            for window_index, window_offset, length in sequence.pieces:
                doc_fields = (
                    doc_ids[window_index],
                    starts[window_index] + window_offset,
                    length,
                    doc_tokens[window_index],
                )
                piece_ids = ids[window_index][
                    window_offset
                    * TOKEN_ID_BYTES : (window_offset + length)
                    * TOKEN_ID_BYTES
                ]
                yield *doc_fields, sequence_id, offset, context_length, step_id, device, piece_ids
                offset += length
            sequence_id += 1
