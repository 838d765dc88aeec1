"""Matrix-free solver for the largest eigenpairs of a symmetric matrix.

Implements a block version of the Jacobi-Davidson method (Sleijpen and van der Vorst, SIAM Review,
2000), so one pass over distributed data multiplies a whole block of vectors. It stores a small
multiple of the requested number of vectors and never materializes the matrix.
"""

from collections.abc import Callable

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(np.float64).eps
# Extra vectors per block, so a nearby eigenvalue does not slow the last requested eigenpair.
_GUARD_VECTORS = 4
# Restart with _KEPT_BLOCKS blocks when the search subspace would exceed _MOST_BLOCKS.
_KEPT_BLOCKS, _MOST_BLOCKS = 4, 10


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.inf, denominator)


def minres(
    matmul: MatrixProduct, rhs: np.ndarray, steps: int, reduction: float
) -> np.ndarray:
    """Approximately solve one symmetric system per column of ``rhs`` (Paige and Saunders, 1975).

    Stops after ``steps`` matrix products, or once every relative residual is at most ``reduction``.
    """
    rhs_norm = np.linalg.norm(rhs, axis=0)
    v = _safe_divide(rhs, rhs_norm)
    residual = rhs_norm
    solution, v_prev, direction, prev_direction = (np.zeros_like(rhs) for _ in range(4))
    beta, sine, prev_sine = (np.zeros_like(rhs_norm) for _ in range(3))
    cosine = prev_cosine = np.ones_like(rhs_norm)
    for _ in range(steps):
        v_next = matmul(v) - beta * v_prev
        alpha = (v * v_next).sum(axis=0)
        v_next -= alpha * v
        beta_next = np.linalg.norm(v_next, axis=0)

        # Apply the last two Givens rotations to the new Lanczos column; a third zeroes its subdiagonal.
        epsilon = prev_sine * beta
        delta = cosine * prev_cosine * beta + sine * alpha
        gamma_bar = cosine * alpha - sine * prev_cosine * beta
        gamma = np.hypot(gamma_bar, beta_next)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(gamma_bar, gamma)
        sine = _safe_divide(beta_next, gamma)
        prev_direction, direction = direction, _safe_divide(
            v - delta * direction - epsilon * prev_direction, gamma
        )
        solution += cosine * residual * direction
        residual = -sine * residual
        if (np.abs(residual) <= reduction * rhs_norm).all():
            break
        v_prev = v
        v = _safe_divide(v_next, beta_next)
        beta = beta_next
    return solution


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _orthonormalize_against(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthonormalize ``vectors`` against an orthonormal ``basis``, dropping dependent directions."""
    vectors = _project_out(
        basis, _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
    )
    directions, singular_values, _ = np.linalg.svd(
        _project_out(basis, vectors), full_matrices=False
    )
    return np.linalg.qr(_project_out(basis, directions[:, singular_values > 1e-8])).Q


def _solve_correction_equations(
    matmul: MatrixProduct,
    basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve (I - QQ')(A - shift)(I - QQ') t = -residual, where Q is ``basis``."""

    def apply_projected(block: np.ndarray) -> np.ndarray:
        block = _project_out(basis, block)
        return _project_out(basis, matmul(block) - shifts * block)

    return minres(apply_projected, -residuals, steps, reduction=0.05)


def jacobi_davidson(
    matmul: MatrixProduct,
    dim: int,
    k: int,
    *,
    inner_steps: int = 4,
    max_rounds: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    ``matmul`` multiplies the matrix by a block of columns. Each round computes the Ritz pairs of
    the search subspace, locks the leading pairs whose residuals are within rounding error, and
    expands the subspace with corrections for the rest, using ``inner_steps`` MINRES iterations.
    """
    k = min(k, dim)
    tolerance = 4 * _EPSILON * np.sqrt(dim)
    locked, subspace, products = (np.zeros((dim, 0)) for _ in range(3))
    eigenvalues = np.zeros(0)
    scale = 0.0
    block_size = min(k + _GUARD_VECTORS, dim)
    new_vectors = _orthonormalize_against(
        subspace, np.random.default_rng(0).normal(size=(dim, block_size))
    )
    for _ in range(max_rounds):
        subspace = np.hstack([subspace, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
        projected = subspace.T @ products
        ritz_values, rotation = np.linalg.eigh(-(projected + projected.T) / 2)
        ritz_values = -ritz_values
        subspace = subspace @ rotation
        products = products @ rotation
        # Residuals are orthogonal to the subspace; any component in it is uncorrectable rounding error.
        residuals = _project_out(
            np.hstack([locked, subspace]), products - ritz_values * subspace
        )
        scale = max(scale, np.abs(ritz_values).max(initial=0))
        converged = np.linalg.norm(residuals, axis=0) <= tolerance * scale
        n_converged = int(np.cumprod(converged[: k - len(eigenvalues)]).sum())
        locked = np.hstack([locked, subspace[:, :n_converged]])
        eigenvalues = np.append(eigenvalues, ritz_values[:n_converged])
        if len(eigenvalues) == k:
            order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[order], locked[:, order]

        needs_restart = len(ritz_values) + block_size > _MOST_BLOCKS * block_size
        retained = slice(
            n_converged,
            n_converged + _KEPT_BLOCKS * block_size if needs_restart else None,
        )
        active = slice(n_converged, n_converged + block_size - len(eigenvalues))
        deflation_basis = np.hstack([locked, subspace[:, active]])
        residuals = residuals[:, active]
        corrections = _solve_correction_equations(
            matmul, deflation_basis, ritz_values[active], residuals, inner_steps
        )
        subspace = subspace[:, retained]
        products = products[:, retained]
        # Include the residuals so the subspace grows even if a correction adds no new direction.
        new_vectors = _orthonormalize_against(
            np.hstack([locked, subspace]), np.hstack([corrections, residuals])
        )
    raise ArithmeticError(f"{k - len(eigenvalues)} eigenpairs have not converged")
