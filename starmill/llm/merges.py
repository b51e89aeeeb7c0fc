"""Exact byte-pair encoding (BPE) merges: repeatedly merge a word's lowest-rank pair, leftmost first on ties."""

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from starmill.llm.arrays import Ragged, mark_run_starts

# Words up to this length use the vectorized merge, which is quadratic in word length.
_SHORT_WORD_LENGTH = 64


class MergeTable:
    """BPE merge rules as (left id, right id, merged id), highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def apply(self, words: Ragged) -> Ragged:
        """Apply the merges to each word's byte-level token ids and return the resulting ids."""
        word_indices = words.owners()
        is_short = words.sizes() <= _SHORT_WORD_LENGTH
        parts = list(
            self._merge_in_step(
                words.values[is_short[word_indices]].astype(np.int64),
                word_indices[is_short[word_indices]],
            )
        )
        for word_index in np.flatnonzero(~is_short):
            ids = self._merge_by_heap(words[word_index].tolist())
            parts.append((np.array(ids), np.full(len(ids), word_index)))
        return (
            Ragged.gather(*map(np.concatenate, zip(*parts)), len(words))
            if parts
            else words
        )

    def _merge_in_step(
        self, ids: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per word in each pass, yielding the token ids and word indices of fully merged words."""
        no_merge_rank = len(self._merged)
        while len(ids):
            word_starts = np.flatnonzero(mark_run_starts(word_indices))
            ranks = self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ranks[ranks < 0] = no_merge_rank
            ranks[word_starts - 1] = no_merge_rank
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), word_starts),
                2**32,
            )
            can_merge = min_ranks < no_merge_rank
            is_active = np.repeat(can_merge, np.diff(word_starts, append=len(ids)))
            yield ids[~is_active], word_indices[~is_active]
            ids[positions[can_merge]] = self._merged[min_ranks[can_merge]]
            is_active[positions[can_merge] + 1] = False
            ids = ids[is_active]
            word_indices = word_indices[is_active]

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge a long word using a doubly linked list of tokens and a min-heap of mergeable pairs."""
        sentinel = -1
        ids = [sentinel, *ids, sentinel]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(1, len(ids) - 1)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = int(self._merged[rank]), sentinel
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in ids if token != sentinel]
