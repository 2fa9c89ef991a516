"""A sparse binary matrix and a matrix-free linear solver."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from areascore.llm.tokens import RaggedArray
from areascore.session import register_module_by_value

register_module_by_value(__name__)

_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IncidenceMatrix:
    """A binary matrix stored as per-row column indices, with NumPy-style masking and products."""

    ones: RaggedArray
    width: int

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __len__(self) -> int:
        return len(self.ones)

    @property
    def shape(self) -> tuple[int, int]:
        return len(self), self.width

    def __getitem__(
        self, mask: np.ndarray | tuple[slice, np.ndarray]
    ) -> IncidenceMatrix:
        """Select rows (``matrix[mask]``) or columns (``matrix[:, mask]``) with a boolean mask."""
        if not isinstance(mask, tuple):
            return IncidenceMatrix(self.ones.take(np.flatnonzero(mask)), self.width)
        _, column_mask = mask
        selected = self.ones.where(column_mask[self.ones.values])
        new_indices = np.cumsum(column_mask) - 1
        return IncidenceMatrix(
            RaggedArray(new_indices[selected.values], selected.offsets),
            int(column_mask.sum()),
        )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        nonempty = np.flatnonzero(self.ones.sizes())
        sums[nonempty] = np.add.reduceat(
            vector.take(self.ones.values), self.ones.offsets[nonempty]
        )
        return sums

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.ones.values, self.ones.spread(vector), self.width)


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = residual / diagonal
        error, prev_error = residual @ preconditioned, error
        direction = preconditioned + error / prev_error * direction
    return solution
