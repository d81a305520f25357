"""Block multiplication of a sparse binary matrix, used to count the columns shared by pairs of rows."""

import numpy as np

from rosterlake.llm.arrays import Ragged, batch_by_weight, lookup_sorted, run_offsets

# One scatter-add into the result costs about as much as this many cells of a dense product.
DENSE_SPEEDUP = 512
CELLS_PER_STEP = 1 << 20
COLUMNS_PER_PANEL = 1_024


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the column keys shared by each pair of left and right rows. Keys must be distinct within a row.

    Each column contributes 1 to every pair of rows that contain it. Sparse columns are scatter-added, and
    dense columns are multiplied in panels. Both paths use bounded memory beyond the result.
    """
    left_keys, left_columns = _build_inverted_index(left)
    right_keys, right_columns = (
        (left_keys, left_columns) if right is left else _build_inverted_index(right)
    )
    matched, right_indices = lookup_sorted(right_keys, left_keys)
    left_columns = left_columns.take(matched)
    right_columns = right_columns.take(right_indices[matched])
    counts = np.zeros((len(left), len(right)), np.int64)

    n_cells = left_columns.lengths * right_columns.lengths
    is_dense = n_cells * DENSE_SPEEDUP > counts.size
    sparse_indices = np.flatnonzero(~is_dense)
    dense_indices = np.flatnonzero(is_dense)
    for batch in batch_by_weight(n_cells[sparse_indices], CELLS_PER_STEP):
        left_rows = left_columns.take(sparse_indices[batch])
        right_rows = right_columns.take(
            np.repeat(sparse_indices[batch], left_rows.lengths)
        )
        np.add.at(
            counts.ravel(),
            np.repeat(left_rows.values * len(right), right_rows.lengths)
            + right_rows.values,
            1,
        )
    for start in range(0, len(dense_indices), COLUMNS_PER_PANEL):
        panel = dense_indices[start : start + COLUMNS_PER_PANEL]
        product = _to_dense(left_columns.take(panel), len(left)).T @ _to_dense(
            right_columns.take(panel), len(right)
        )
        counts += product.astype(np.int64)
    return counts


def _build_inverted_index(rows: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the sorted distinct keys and the indices of the rows that contain each key."""
    order = np.argsort(rows.values)
    keys = rows.values[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], Ragged(rows.owners()[order], offsets)


def _to_dense(columns: Ragged, n_rows: int) -> np.ndarray:
    matrix = np.zeros((len(columns), n_rows), np.float32)
    matrix[columns.owners(), columns.values] = 1
    return matrix
