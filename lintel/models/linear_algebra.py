"""Solver for the sparse linear systems that arise when fitting linear models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Operator = Callable[[np.ndarray], np.ndarray]


def conjugate_gradients(
    matvec: Operator, precondition: Operator, rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve matvec(x) = rhs for a positive semi-definite operator, to a relative residual of `tolerance`."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    sq_norm = initial_sq_norm = np.sum(residual * direction)
    for _ in range(1_000 + 10 * rhs.size):
        if sq_norm <= tolerance**2 * initial_sq_norm:
            return solution
        product = matvec(direction)
        step_size = sq_norm / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        sq_norm, prev_sq_norm = np.sum(residual * preconditioned), sq_norm
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    raise ArithmeticError("The linear system did not converge")
