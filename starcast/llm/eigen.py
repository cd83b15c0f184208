"""Leading eigenvalues and eigenvectors of a symmetric matrix the size of one vector's components.

Householder reflections turn the matrix into a tridiagonal one. There, the number of negative
pivots at a shift counts the eigenvalues below it, and bisection on that count closes in on each
leading eigenvalue. Inverse iteration gives its vector; vectors of eigenvalues that lie close
together are kept orthogonal to each other. The reflections turn the vectors back.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(np.float64).tiny
EPSILON = np.finfo(np.float64).eps
# Eigenvalues closer together than this share of the matrix's norm form a cluster.
CLUSTER_GAP = 1e-3
ITERATIONS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, and the unit reflection vectors."""
    a = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            below = a[k + 1:, k:]
            below -= 2 * np.outer(v, v @ below)
            right = a[k:, k + 1:]
            right -= 2 * np.outer(right @ v, v)
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each shift."""
    smallest = TINY / EPSILON * max(1.0, float((off ** 2).max(initial=0)))
    pivot = diagonal[0] - shifts
    count = (pivot < 0).astype(np.int64)
    for d, b in zip(diagonal[1:], off ** 2):
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        pivot = d - shifts - b / pivot
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, largest first, each to the last bits of the matrix's norm."""
    n = len(diagonal)
    around = np.abs(np.r_[0.0, off]) + np.abs(np.r_[off, 0.0])
    low = np.full(k, (diagonal - around).min())
    high = np.full(k, (diagonal + around).max())
    margin = EPSILON * n * max(abs(low[0]), abs(high[0])) + TINY
    low, high = low - margin, high + margin
    place = n - 1 - np.arange(k)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = eigenvalues_below(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """x with (T - shift I) x = right, by elimination with row exchanges; zero pivots become tiny ones."""
    n = len(diagonal)
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), TINY)
    main, upper, second, x = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n, right.tolist()
    for i in range(n - 1):
        lower = float(off[i])
        if abs(lower) > abs(main[i]):
            factor = main[i] / lower
            main[i], upper[i], main[i + 1], x[i], x[i + 1] = (
                lower, main[i + 1], upper[i] - factor * main[i + 1], x[i + 1], x[i] - factor * x[i + 1])
            second[i], upper[i + 1] = upper[i + 1], -factor * upper[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > least else least
            factor = lower / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    for i in range(n - 1, -1, -1):
        after = upper[i] * x[i + 1] if i + 1 < n else 0.0
        x[i] = (x[i] - after - (second[i] * x[i + 2] if i + 2 < n else 0.0)) / main[i]
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, largest first, and their unit eigenvectors as columns."""
    n = len(matrix)
    k = min(k, n)
    scale = float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.zeros(k), np.eye(n)[:, :k]
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, k)
    norm = float((np.abs(diagonal) + np.abs(np.r_[0.0, off]) + np.abs(np.r_[off, 0.0])).max())
    starts = np.random.default_rng(0).standard_normal((n, k))
    vectors = np.zeros((n, k))
    cluster, shift = 0, np.inf
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * norm:
            cluster = i
        # Equal eigenvalues need slightly different shifts, or all would give the same vector.
        shift = min(value, shift - 10 * EPSILON * norm)
        near = vectors[:, cluster:i]
        x = starts[:, i]
        for _ in range(ITERATIONS):
            x = _solve(diagonal, off, shift, x)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, i] = x
    for at in range(len(reflections) - 1, -1, -1):
        v, rows = reflections[at], vectors[at + 1:]
        rows -= 2 * np.outer(v, v @ rows)
    return values * scale, vectors
