"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal.  A Sturm sequence tells
how many of its eigenvalues lie below a number, so each one is found by
bisection; inverse iteration then gives its vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, the one beside it, q): the matrix is q @ tridiagonal @ q.T."""
    a, q = np.array(matrix, float), np.eye(len(matrix))
    beside = np.zeros(max(0, len(a) - 1))
    for k in range(len(a) - 1):
        column = a[k + 1:, k]
        beside[k] = -np.copysign(np.linalg.norm(column), column[0])
        v = column.copy()
        v[0] -= beside[k]
        size = np.linalg.norm(v)
        if not size:
            continue
        v /= size
        rest = a[k + 1:, k + 1:]
        turned = rest @ v
        turned -= v * (v @ turned)
        rest -= 2 * (np.outer(v, turned) + np.outer(turned, v))
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), beside, q


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each number of ``at``."""
    least = EPS * max(1e-300, np.abs(diagonal).max() + np.abs(beside).max(initial=0))
    below, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.append(0, beside)):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < least * EPS, -least * EPS, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` greatest eigenvalues, greatest first, each by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    place = len(diagonal) - 1 - np.arange(min(most, len(diagonal)))
    low, high = np.full(len(place), (diagonal - reach).min()), np.full(len(place), (diagonal + reach).max())
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (tridiagonal - shift) @ x = right, exchanging rows where the pivot is small."""
    n, least = len(diagonal), EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) or EPS
    d, right = (diagonal - shift).tolist(), right.tolist()
    upper, far, lower = [*beside.tolist(), 0.0], [0.0] * n, beside.tolist()
    for k in range(n - 1):
        if abs(lower[k]) > abs(d[k]):
            d[k], upper[k], far[k], lower[k], d[k + 1], upper[k + 1] = lower[k], d[k + 1], upper[k + 1], d[k], upper[k], 0.0
            right[k], right[k + 1] = right[k + 1], right[k]
        factor = lower[k] / (d[k] or least)
        d[k + 1] -= factor * upper[k]
        upper[k + 1] -= factor * far[k]
        right[k + 1] -= factor * right[k]
    x = [0.0] * (n + 2)
    for k in reversed(range(n)):
        x[k] = (right[k] - upper[k] * x[k + 1] - far[k] * x[k + 2]) / (d[k] if abs(d[k]) > least else least)
    return np.array(x[:n])


def leading_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues and their unit eigenvectors as columns.

    Vectors of values that lie close together are kept at right angles in each
    step of the iteration.
    """
    diagonal, beside, q = tridiagonalise(matrix)
    values = leading_values(diagonal, beside, most)
    close = 1e-3 * np.abs(values).max(initial=0)
    random, vectors = np.random.default_rng(0), np.zeros((len(diagonal), len(values)))
    cluster = 0  # where the run of close values begins
    for k, value in enumerate(values):
        if k and values[k - 1] - value > close:
            cluster = k
        vector = random.standard_normal(len(diagonal))
        for _ in range(5):
            vector = _solve(diagonal, beside, value, vector / np.linalg.norm(vector))
            for _ in range(2):  # once more, for what rounding left
                vector -= vectors[:, cluster:k] @ (vectors[:, cluster:k].T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, q @ vectors
