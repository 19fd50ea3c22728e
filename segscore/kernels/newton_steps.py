"""Compute one Newton step per group from its summed derivatives. Arrays are indexed by slot (see ``derivatives``)."""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from itertools import chain

import numpy as np
import pyarrow as pa

from segscore.kernels.derivatives import (
    FIRST_VARIABLE_SLOT,
    INTERCEPT_SLOT,
    Batches,
    SparseSums,
    added_up,
    to_record_batches,
    rows_by_group,
    sums_in,
)

SEARCH_SCHEMA = "group string, support binary, weights binary, step binary, objective double, is_done boolean"
WEIGHT_SCHEMA = "group string, position long, n_rows long, coefficient double"
INTERCEPT_POSITION = INTERCEPT_SLOT - FIRST_VARIABLE_SLOT

# Convergence is quadratic, so a step this small leaves an error of about 1e-6.
STEP_TOLERANCE = 2e-3
# Cap the step size: far from the minimum, a full step can overshoot by many units of log odds.
MAX_STEP = 4.0
# Slots with the largest Hessian diagonal share a block preconditioner; the rest use a diagonal one.
N_JOINT_SLOTS = 1024
# The L2 penalty gives every direction a curvature of about 1 or more, so the residual bounds the step's error.
RESIDUAL_TOLERANCE = 1e-7
MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class Search:
    """Optimizer state for one group. ``support`` counts the rows in which each slot is active."""

    support: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    objective: float
    is_done: bool

    @classmethod
    def begin(cls, sums_at_zero: SparseSums) -> "Search":
        """Initialize weights to each variable's log odds relative to the group's, shrunk to approximate the penalty.

        At zero weights, each row contributes 0.25 to the Hessian and ``0.5 - label`` to the gradient.
        """
        rows, columns = sums_at_zero.slots
        n_rows = 4 * np.bincount(
            columns, sums_at_zero.amounts * (rows == columns) * (rows > 0)
        )
        n_positive = n_rows / 2 - np.bincount(
            columns, sums_at_zero.amounts * (rows == 0) * (columns > 0)
        )
        base_rate = n_positive[INTERCEPT_SLOT] / n_rows[INTERCEPT_SLOT]
        weights = np.zeros(len(n_rows))
        if base_rate in (0, 1):
            weights[INTERCEPT_SLOT] = np.inf if base_rate else -np.inf
        else:
            log_odds = np.log(
                (n_positive + 1 / (1 - base_rate))
                / (n_rows - n_positive + 1 / base_rate)
            )
            weights = (log_odds - log_odds[INTERCEPT_SLOT]) * (n_rows > 0)
            weights[INTERCEPT_SLOT] = log_odds[INTERCEPT_SLOT]
        return cls(n_rows, weights, np.zeros(len(weights)), np.inf, base_rate in (0, 1))

    def advance(self, sums: SparseSums) -> "Search":
        """Take a Newton step, or backtrack by half of the previous step if the objective increased."""
        (rows, columns), penalty = sums.slots, 1.0 * (
            np.arange(len(self.weights)) != INTERCEPT_SLOT
        )
        loss_and_gradient = np.bincount(
            columns, sums.amounts * (rows == 0), len(penalty)
        )
        objective = loss_and_gradient[0] + penalty @ self.weights**2 / 2
        if objective > self.objective * (1 + 1e-12):
            return replace(
                self, weights=self.weights - self.step / 2, step=self.step / 2
            )
        gradient = np.append(0, loss_and_gradient[1:]) + penalty * self.weights
        step, cg_converged = _solve_conjugate_gradient(
            SparseSums(sums.cells[rows > 0], sums.amounts[rows > 0]), penalty, -gradient
        )
        step_norm = np.abs(step).max()
        step *= MAX_STEP / max(step_norm, MAX_STEP)
        return Search(
            self.support,
            self.weights + step,
            step,
            objective,
            cg_converged and bool(step_norm < STEP_TOLERANCE),
        )

    @classmethod
    def of_row(cls, row: dict) -> "Search":
        """Deserialize the optimizer state from a ``SEARCH_SCHEMA`` row."""
        values = [row[field.name] for field in fields(cls)]
        return cls(
            *[
                np.frombuffer(value) if isinstance(value, bytes) else value
                for value in values
            ]
        )

    def as_row(self) -> dict:
        """Serialize the optimizer state to the ``SEARCH_SCHEMA`` columns, excluding ``group``."""
        return {
            name: value.tobytes() if isinstance(value, np.ndarray) else value
            for name, value in vars(self).items()
        }


def _solve_conjugate_gradient(
    hessian: SparseSums, penalty: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Solve the Newton system with preconditioned conjugate gradients and return ``(solution, converged)``.

    Systems with up to ``N_JOINT_SLOTS`` slots converge in one or two iterations.
    """
    (rows, columns), size = hessian.slots, len(target)
    diagonal = penalty + np.bincount(rows, hessian.amounts * (rows == columns), size)
    off_diagonal = hessian.amounts * (rows != columns)

    block_slots = np.sort(np.argsort(-diagonal)[:N_JOINT_SLOTS])
    in_block = np.isin(rows, block_slots) & np.isin(columns, block_slots)
    # Add diagonal jitter to keep the block positive definite despite rounding errors in the sums.
    block = np.diag(diagonal[block_slots] * (1 + 1e-13) + 1e-13)
    block[
        np.searchsorted(block_slots, columns[in_block]),
        np.searchsorted(block_slots, rows[in_block]),
    ] += off_diagonal[in_block]
    inverse_factor = np.linalg.inv(np.linalg.cholesky(block))

    solution = np.zeros(size)
    residual = target
    direction = np.zeros(size)
    prev_rho = np.inf
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual) < RESIDUAL_TOLERANCE:
            return solution, True
        preconditioned = residual / diagonal
        preconditioned[block_slots] = inverse_factor.T @ (
            inverse_factor @ residual[block_slots]
        )
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        hessian_product = diagonal * direction + np.bincount(
            rows, off_diagonal * direction[columns], size
        )
        hessian_product += np.bincount(columns, off_diagonal * direction[rows], size)
        step_size = rho / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
    return solution, False


def advance_searches(batches: Batches) -> Batches:
    """Compute the next optimizer state for each group.

    A group's input is its current state (if initialized), followed by its derivative sums (if not converged).
    """

    def compute_next_state(rows: Iterator[dict]) -> Search:
        first_row = next(rows)
        if first_row["is_done"] is None:
            return Search.begin(added_up(map(sums_in, chain([first_row], rows))))
        state = Search.of_row(first_row)
        return state if state.is_done else state.advance(added_up(map(sums_in, rows)))

    return to_record_batches(
        {"group": group, **compute_next_state(rows).as_row()}
        for group, rows in rows_by_group(batches)
    )


def list_weights(batches: Batches) -> Batches:
    """Explode each optimizer state into one row per coefficient, including the intercept."""
    for batch in batches:
        support = [
            np.frombuffer(blob)[INTERCEPT_SLOT:]
            for blob in batch["support"].to_pylist()
        ]
        weights = [
            np.frombuffer(blob)[INTERCEPT_SLOT:]
            for blob in batch["weights"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "group": batch["group"].take(
                    np.repeat(np.arange(len(batch)), [*map(len, weights)])
                ),
                "position": np.concatenate(
                    [np.arange(len(coefs)) + INTERCEPT_POSITION for coefs in weights]
                ),
                "n_rows": np.concatenate(support).astype(np.int64),
                "coefficient": np.concatenate(weights),
            }
        )
