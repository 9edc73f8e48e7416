"""Sparse matrices implementing the subset of the NumPy array interface that linear models need."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from coursepulse.llm.arrays import run_offsets, batch_slices

# Values per block, sized so that the products stay in the CPU cache until they are summed.
_BLOCK_VALUES = 1 << 15


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format, with `values` at (`rows`, `columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def stacked(cls, blocks: Iterable["Sparse"], shape: tuple[int, int]) -> "Sparse":
        """Stack the blocks vertically, using the smallest index dtype that fits `shape`."""
        index_dtype = np.min_scalar_type(max(shape))
        parts = [(np.empty(0, index_dtype), np.empty(0, index_dtype), np.empty(0))]
        row_offset = 0
        for block in blocks:
            rows = block.rows.astype(index_dtype) + row_offset
            parts.append((rows, block.columns.astype(index_dtype), block.values))
            row_offset += block.shape[0]
        return cls(*map(np.concatenate, zip(*parts)), shape)

    @cached_property
    def T(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    @cached_property
    def _blocks(self) -> list[tuple[np.ndarray, ...]]:
        """Blocks of complete rows, as (row indices, row start offsets, column indices, values)."""
        order = np.argsort(
            self.rows.astype(np.min_scalar_type(self.shape[0])), kind="stable"
        )
        row_offsets = run_offsets(self.rows[order])
        blocks = []
        for row_slice in batch_slices(np.diff(row_offsets), _BLOCK_VALUES):
            indices = order[row_offsets[row_slice.start] : row_offsets[row_slice.stop]]
            starts = row_offsets[row_slice] - row_offsets[row_slice.start]
            blocks.append(
                (
                    self.rows[indices[starts]],
                    starts,
                    self.columns[indices],
                    self.values[indices],
                )
            )
        return blocks

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[0])
        for rows, starts, columns, values in self._blocks:
            sums[rows] = np.add.reduceat(vector.take(columns) * values, starts)
        return sums

    def __pow__(self, exponent: int) -> "Sparse":
        return Sparse(self.rows, self.columns, self.values**exponent, self.shape)

    def __getitem__(self, row_mask: np.ndarray) -> "Sparse":
        """Select rows with a boolean mask."""
        entry_mask = row_mask[self.rows]
        shape = (int(row_mask.sum()), self.shape[1])
        rows = (np.cumsum(row_mask) - 1).astype(self.rows.dtype)[self.rows[entry_mask]]
        return Sparse(rows, self.columns[entry_mask], self.values[entry_mask], shape)

    def beside(self, dense: np.ndarray) -> "Sparse":
        """Return this matrix with the columns of `dense` appended."""
        rows, columns = np.nonzero(dense)
        return Sparse(
            np.append(self.rows, rows),
            np.append(self.columns, self.shape[1] + columns),
            np.append(self.values, dense[rows, columns]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )
