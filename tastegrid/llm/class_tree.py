"""A hierarchy of frequency classes with one leaf per symbol, for vocabularies of any size.

Symbols of equal frequency are split into blocks whose sizes are powers of `width`, and the blocks form the leaves of
a Huffman tree. Within a block, the base-`width` digits of a symbol's offset give the rest of its path. Memory
therefore scales with the number of distinct counts, which is below sqrt(2 * n_tokens), not with the vocabulary size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from tastegrid.llm.batches import concat_ranges


class ClassTree:
    """A `width`-ary tree over symbols numbered from 0, in runs of `sizes[i]` symbols of weight `weights[i]` each."""

    def __init__(self, weights: np.ndarray, sizes: np.ndarray, width: int) -> None:
        blocks = list(_iter_blocks(weights, sizes, width))
        heap = sorted(
            (weight * width**n_digits, block_id)
            for block_id, (weight, n_digits) in enumerate(blocks)
        )
        parents, node_weights = {}, []
        while len(heap) > 1:
            # Only the first node, which has the lowest weight, can have fewer than `width` children.
            children = [
                heapq.heappop(heap) for _ in range((len(heap) - 2) % (width - 1) + 2)
            ]
            parents.update(
                (child, (len(node_weights), branch))
                for branch, (_, child) in enumerate(children)
            )
            child_weights = [weight for weight, _ in children]
            heapq.heappush(heap, (sum(child_weights), len(blocks) + len(node_weights)))
            node_weights.append(child_weights + [0] * (width - len(child_weights)))
        # The last row is a uniform prior shared by all nodes inside blocks.
        uniform_row, node_weights = len(node_weights), np.array(
            [*node_weights, [1] * width], float
        ).clip(min=1e-30)
        self.log_priors = np.log(
            node_weights / node_weights.sum(axis=1, keepdims=True)
        ).astype(np.float32)

        steps = []
        step_offsets = [0]
        n_nodes = uniform_row
        for child, (_, n_digits) in enumerate(blocks):
            for digit in range(n_digits):
                steps.append((n_nodes, uniform_row, 0, width**digit))
                n_nodes += width ** (n_digits - digit - 1)
            while child in parents:
                node, branch = parents[child]
                steps.append((node, node, branch, width**n_digits))
                child = len(blocks) + node
            step_offsets.append(len(steps))
        self._steps = np.array(steps, np.uint32).reshape(-1, 4)
        self._first_steps = np.array(step_offsets[:-1])
        self._depths = np.diff(step_offsets)
        self._first_symbols = np.cumsum(
            [0] + [width**n_digits for _, n_digits in blocks[:-1]]
        ).astype(np.uint32)

    def paths(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the input index, node, `log_priors` row and child index for each step of each symbol's path."""
        blocks = self._first_symbols.searchsorted(symbols, side="right") - 1
        depths = self._depths.take(blocks)
        offsets = symbols - self._first_symbols.take(blocks)
        nodes, priors, children, spans = self._steps.take(
            concat_ranges(self._first_steps.take(blocks), depths), axis=0
        ).T
        node_offsets, digits = np.divmod(
            offsets.repeat(depths) // spans, self.log_priors.shape[1]
        )
        return (
            np.arange(len(symbols)).repeat(depths),
            nodes + node_offsets,
            priors,
            children + digits,
        )


def _iter_blocks(
    weights: np.ndarray, sizes: np.ndarray, width: int
) -> Iterator[tuple[float, int]]:
    """Yield the per-symbol weight and `n_digits` for each block of `width ** n_digits` symbols, in symbol order."""
    for weight, size in zip(weights.tolist(), sizes.tolist()):
        n_digits = 0
        while size:
            size, n_blocks = divmod(size, width)
            yield from [(weight, n_digits)] * n_blocks
            n_digits += 1
