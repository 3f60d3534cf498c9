"""A mapping from words to lists of ids, stored as a minimal acyclic finite-state transducer in one flat file.

Each arc consumes a byte and emits ids as soon as they are common to all words that pass through it. Equivalent states,
which have the same remaining inputs and outputs, are merged, so words share suffixes as well as prefixes (Mihov and
Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2000).
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tastegrid.llm.batches import to_binary_buffers, concat_ranges

# End-of-word arc label, following the 256 byte values.
_END_LABEL = 256
_N_LABELS = 257
_INT_DTYPE = np.dtype("<i8")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the transducer as: root state, arc count, arc keys, targets, output offsets, outputs."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], n_read: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            words, lambda word: word[n_read] if n_read < len(word) else _END_LABEL
        ):
            group = list(group)
            output_prefix = commonprefix([tuple(entries[word]) for word in group])
            target = (
                0
                if label == _END_LABEL
                else build_state(group, n_read + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(sorted(entries), 0, 0)
    arcs = [
        (state * _N_LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    # Append a sentinel arc that never matches, so lookups need no bounds check.
    keys, targets, outputs = zip(*arcs, (sys.maxsize, 0, ()))
    values = chain(
        [root, len(keys)],
        keys,
        targets,
        accumulate(map(len, outputs), initial=0),
        *outputs,
    )
    return np.fromiter(values, _INT_DTYPE).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that all workers on a machine share one copy without parsing it."""

    def __init__(self, path: str) -> None:
        values = np.asarray(np.memmap(path, _INT_DTYPE, mode="r"))
        self._root, n_arcs = values[:2]
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            values[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    @property
    def n_states(self) -> int:
        return int(self._root) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words at once. Return a known-word mask, each id's word index, and the ids, ordered per word."""
        data, offsets = to_binary_buffers(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        active = np.arange(len(words))
        is_known = np.zeros(len(words), bool)
        positions = offsets[:-1] + active
        states = np.full(len(words), self._root)
        traversed = [(active[:0], active[:0])]
        while len(active):
            lookup_keys = states * _N_LABELS + labels[positions]
            arcs = self._keys.searchsorted(lookup_keys)
            is_match = self._keys[arcs] == lookup_keys
            active = active[is_match]
            positions = positions[is_match]
            arcs = arcs[is_match]
            traversed.append((active, arcs))
            is_end = labels[positions] == _END_LABEL
            is_known[active[is_end]] = True
            active = active[~is_end]
            positions = positions[~is_end] + 1
            states = self._targets[arcs[~is_end]]
        word_indices, arcs = map(np.concatenate, zip(*traversed))
        word_indices, arcs = (
            word_indices[is_known[word_indices]],
            arcs[is_known[word_indices]],
        )
        n_ids = self._offsets[arcs + 1] - self._offsets[arcs]
        return (
            is_known,
            word_indices.repeat(n_ids),
            self._outputs[concat_ranges(self._offsets[arcs], n_ids)],
        )
