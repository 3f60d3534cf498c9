"""Helpers for tiles: score matrices of a few requests (rows) by one block of items (columns, sorted by id)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.functions.arrow import entries
from tastegrid.functions.scores import TIE_DECIMALS

# Sentinel score for cells that are not candidates.
EXCLUDED_SCORE = -np.inf

# 4 MB of doubles, so a tile stays in the CPU cache between scoring and top-k selection.
_TILE_CELLS = 1 << 19
_MIN_TILE_ROWS = 32
_CHUNKS_PER_RANK = 4


class CellIndices(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray


def split_into_tiles(
    requests: Iterable[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Split request batches into slices whose scores for `n_columns` items form one tile."""
    rows_per_tile = max(_MIN_TILE_ROWS, _TILE_CELLS // n_columns)
    for batch in requests:
        for start in range(0, batch.num_rows, rows_per_tile):
            yield batch.slice(start, rows_per_tile)


def find_excluded_cells(tile: pa.RecordBatch, item_ids: np.ndarray) -> CellIndices:
    """Return the cell indices of each request's `excluded` items, ignoring items outside the block."""
    rows, excluded_ids = entries(tile, "excluded")
    excluded_ids = excluded_ids.to_numpy()
    columns = np.searchsorted(item_ids, excluded_ids).clip(max=len(item_ids) - 1)
    in_block = item_ids[columns] == excluded_ids
    return CellIndices(rows[in_block], columns[in_block])


def select_top_k_cells(scores: np.ndarray, k: int) -> tuple[CellIndices, np.ndarray]:
    """Return the top `k` candidates in each row and their 1-based ranks, consistent with `ranking_order`."""
    # The k-th largest chunk maximum is a tight lower bound on the k-th largest score, and is cheaper to compute.
    chunk_size = max(1, scores.shape[1] // (_CHUNKS_PER_RANK * k))
    chunk_maxima = np.maximum.reduceat(
        scores, np.arange(0, scores.shape[1], chunk_size), axis=1
    )
    kth_index = max(0, chunk_maxima.shape[1] - k)
    lower_bound = np.partition(chunk_maxima, kth_index, axis=1)[:, kth_index]
    # Keep any score that could tie with the bound after rounding for the exact sort.
    threshold = np.maximum(lower_bound - 2 * 10.0**-TIE_DECIMALS, np.finfo(float).min)
    rows, columns = np.divmod(
        np.flatnonzero(scores >= threshold[:, None]), scores.shape[1]
    )
    columns = columns[np.lexsort((-scores[rows, columns].round(TIE_DECIMALS), rows))]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    in_top_k = ranks <= k
    return CellIndices(rows[in_top_k], columns[in_top_k]), ranks[in_top_k].astype(
        np.int32
    )
