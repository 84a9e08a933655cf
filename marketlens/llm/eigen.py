"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is first made tridiagonal with Householder reflections. How many
eigenvalues lie above a number follows from the signs of a short recurrence (a
Sturm count), so halving intervals finds each wanted eigenvalue alone. Inverse
iteration then gives its eigenvector. Where eigenvalues lie close together, the
vectors are kept orthogonal to one another. Work and memory depend on the size of
the matrix only.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_CLOSE = 1e-3  # eigenvalues nearer than this part of the norm belong to one cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the reflections that led there, in order."""
    a = np.array(matrix, float)
    n, mirrors = len(a), []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            w = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] = a[k, k + 1] = -np.copysign(length, v[0])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_above(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at``, how many eigenvalues are larger."""
    least = _EPS * _EPS * max(1e-300, float(np.abs(diagonal).max(initial=0) + np.abs(side).max(initial=0)))
    pivot, above = np.ones(len(at)), np.zeros(len(at), np.int64)
    for d, b in zip(diagonal, np.concatenate(([0.0], side * side))):
        pivot = d - at - b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def leading_values(diagonal: np.ndarray, side: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling."""
    reach = np.abs(np.concatenate((side, [0.0]))) + np.abs(np.concatenate(([0.0], side)))
    wanted = np.arange(min(most, len(diagonal)))
    low = np.full(len(wanted), (diagonal - reach).min())
    high = np.full(len(wanted), (diagonal + reach).max())
    for _ in range(1100):  # ends when no double lies between the bounds
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        more = count_above(diagonal, side, middle) > wanted
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return low + (high - low) / 2


def _solve(diagonal: np.ndarray, side: np.ndarray, at: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - at) x = right by elimination with row exchange; tiny pivots count as ``least``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # each row after elimination: its pivot and two entries beside it
    x = right.copy()
    now = [diagonal[0] - at, side[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [side[i], diagonal[i + 1] - at, side[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(now[0]) < least:
            now[0] = least
        ratio = below[0] / now[0]
        rows[i] = now
        x[i + 1] -= ratio * x[i]
        now = [below[1] - ratio * now[1], below[2] - ratio * now[2], 0.0]
    rows[-1] = now
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            x[i] -= rows[i, 1] * x[i + 1]
        if i + 2 < n:
            x[i] -= rows[i, 2] * x[i + 2]
        x[i] /= rows[i, 0]
    return x


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    if not len(matrix):
        return np.zeros(0), np.zeros((0, 0))
    # A power of two changes no digit, and keeps squares within range.
    scale = 2.0 ** np.frexp(np.abs(matrix).max())[1] if np.any(matrix) else 1.0
    diagonal, side, mirrors = tridiagonal(matrix / scale)
    values = leading_values(diagonal, side, most)
    norm = float(np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0)) or 1.0
    vectors = np.zeros((len(matrix), len(values)))
    start, cluster = np.random.default_rng(1), 0  # any start will do; a fixed one makes reruns agree
    for j, value in enumerate(values):
        if j and values[j - 1] - value > _CLOSE * norm:
            cluster = j
        near, x = vectors[:, cluster:j], start.standard_normal(len(matrix))
        for _ in range(5):
            x = _solve(diagonal, side, value, x / np.linalg.norm(x), _EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):  # once more takes off what rounding left
                x -= near @ (near.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for k in range(len(mirrors) - 1, -1, -1):
        v = mirrors[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values * scale, vectors
