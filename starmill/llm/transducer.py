"""A minimal acyclic transducer from words to token ids, in a flat layout that can be memory-mapped.

Each arc consumes one byte and emits the ids common to all words that pass through it. Pushing outputs towards the
start state lets words with a common suffix share their trailing states (Mihov and Maurel, "Direct Construction of
Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

from starmill.llm.arrays import Ragged, sizes_to_offsets

# End-of-word label, appended after a word's last byte.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1


def compile_transducer(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize the minimal transducer that maps each word to its ids and rejects all other words."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
        """Return the state after the ``depth``-byte common prefix of ``words``, deduplicating states by their arcs."""
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth] if depth < len(word) else _END_LABEL
        ):
            arc_words = list(group)
            output_prefix = _common_prefix([entries[word] for word in arc_words])
            target = (
                0
                if label == _END_LABEL
                else build_state(arc_words, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted(entries), 0, 0)
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    output_offsets = sizes_to_offsets([len(output) for output in outputs])
    ids = [token for output in outputs for token in output]
    return np.array(
        [start, len(keys), *keys, *targets, *output_offsets, *ids], "<i8"
    ).tobytes()


def _common_prefix(outputs: list[tuple[int, ...]]) -> tuple[int, ...]:
    lowest, highest = min(outputs), max(outputs)
    for i, token in enumerate(lowest):
        if token != highest[i]:
            return lowest[:i]
    return lowest


class Transducer:
    """Array views over a serialized transducer: arcs sorted by state and label, their targets, and their outputs."""

    def __init__(self, buffer: np.ndarray):
        self.start, num_arcs = buffer[:2].tolist()
        self._keys, self._targets, self._output_bounds, self._ids = np.split(
            buffer[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @classmethod
    def open(cls, path: str) -> "Transducer":
        """Memory-map a serialized transducer so that all workers on a machine share one copy."""
        return cls(np.asarray(np.memmap(path, "<i8", mode="r")))

    def translate(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Look up byte-encoded words in lockstep. Return an accepted mask and token ids (empty for rejected words)."""
        accepted = np.zeros(len(words), bool)
        labels = np.insert(words.values.astype(np.int16), words.bounds[1:], _END_LABEL)
        active = np.arange(len(words) if len(self._keys) else 0)
        positions = words.bounds[active] + active
        states = np.full(len(active), self.start)
        emitting_arcs = [active[:0]]
        emitting_words = [active[:0]]
        while len(active):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == lookup_keys
            is_end = labels[positions] == _END_LABEL
            has_output = has_arc & (
                self._output_bounds[arcs + 1] > self._output_bounds[arcs]
            )
            emitting_arcs.append(arcs[has_output])
            emitting_words.append(active[has_output])
            accepted[active[has_arc & is_end]] = True
            has_next = has_arc & ~is_end
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        arcs = np.concatenate(emitting_arcs)
        word_indices = np.concatenate(emitting_words)
        sizes = (self._output_bounds[arcs + 1] - self._output_bounds[arcs]) * accepted[
            word_indices
        ]
        starts = Ragged(
            np.repeat(self._output_bounds[arcs], sizes), sizes_to_offsets(sizes)
        )
        return accepted, Ragged.gather(
            self._ids[starts.values + starts.places()],
            np.repeat(word_indices, sizes),
            len(words),
        )
