"""Singular values and right singular vectors of a small matrix through its bidiagonal form, in numpy."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector ``v`` such that ``x - 2 v (v.x)`` has ``head`` first and zeros after it."""
    size = np.linalg.norm(x)
    head = -size if x[0] >= 0 else size
    v = x.copy()
    v[0] -= head
    length = np.linalg.norm(v)
    return (v / length if length else v), head


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, upper neighbours and the right Householder reflectors of a square matrix."""
    a = np.array(matrix, float)
    n = len(a)
    diagonal, upper, right = np.zeros(n), np.zeros(max(n - 1, 0)), []
    for k in range(n):
        v, diagonal[k] = _reflector(a[k:, k])
        a[k:, k + 1:] -= 2 * np.outer(v, v @ a[k:, k + 1:])
        if k < n - 1:
            v, upper[k] = _reflector(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2 * np.outer(a[k + 1:, k + 1:] @ v, v)
            right.append(v)
    return diagonal, upper, right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One differential quotient-difference step; None if the shift exceeds the least eigenvalue."""
    d, new_q, new_e, seen = q[0] - shift, [], [], []
    for below, right in zip(q[1:], e):
        if d < 0:
            return None
        seen.append(d)
        total = d + right
        part = below / total if total else 0.0
        new_q.append(total)
        new_e.append(right * part)
        d = d * part - shift if total else below - shift
    return None if d < 0 else (new_q + [d], new_e, seen + [d])


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of all singular values of an upper bidiagonal matrix, by dqds, falling.

    A step without a shift also bounds the least value from below; shifting by
    that bound closes in on it, until the last neighbour vanishes.
    """
    found, blocks = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, sum_ = blocks.pop()
        cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS**2 * (sum_ + min(q[k], q[k + 1]))), None)
        if len(q) == 1:
            found.append(sum_ + q[0])
        elif cut is not None:
            blocks += [(q[:cut + 1], e[:cut], sum_), (q[cut + 1:], e[cut + 1:], sum_)]
        else:
            q, e, seen = _sweep(q, e, 0.0)
            least = min(seen)
            bound = 1 / sum(1 / d for d in seen) * (1 - 4 * EPS * len(q)) if least > 0 else 0.0
            for shift in (least / 2, bound):
                shifted = _sweep(q, e, shift) if shift >= bound > EPS**2 * sum_ else None
                if shifted:
                    q, e, sum_ = shifted[0], shifted[1], sum_ + shift
                    break
            blocks.append((q, e, sum_))
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue, orthogonal to ``others``.

    B'B less the value is factorised from the top and from the bottom; the two
    meet where the vector is largest, and it follows from there both ways.
    """
    n, tiny = len(diagonal), EPS**2 * max(value, np.finfo(float).tiny / EPS**2)
    squares, ratio = diagonal**2, upper / diagonal[:-1]
    down, up = np.zeros(n), np.zeros(n)
    lower, higher = np.zeros(n - 1), np.zeros(n - 1)
    down[0], up[-1] = -value, squares[-1] - value
    for i in range(n - 1):
        pivot = down[i] + squares[i]
        lower[i] = diagonal[i] * upper[i] / (pivot if abs(pivot) > tiny else tiny)
        down[i + 1] = lower[i] * ratio[i] * down[i] - value
    for i in reversed(range(n - 1)):
        pivot = upper[i]**2 + up[i + 1]
        part = squares[i] / (pivot if abs(pivot) > tiny else tiny)
        higher[i] = ratio[i] * part
        up[i] = up[i + 1] * part - value
    best, most = np.zeros(n), -1.0
    for twist in np.argsort(np.abs(down + up + value), kind="stable")[: len(others) + 2]:
        z = np.zeros(n)
        z[twist] = 1
        for i in reversed(range(twist)):
            z[i] = -lower[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -higher[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z = z - (z @ other) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / max(left, np.finfo(float).tiny), left
        if left > 0.5:
            break
    return best


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix and their right singular vectors as rows.

    Values that rounding cannot tell from zero are left out.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    size = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not size:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, upper = diagonal / size, upper / size
    diagonal = np.where(np.abs(diagonal) < EPS**2, EPS**2, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= EPS * np.minimum(np.abs(diagonal[:-1]), np.abs(diagonal[1:]))) + 1), len(diagonal)]
    values = [(value, start, end) for start, end in zip(cuts, cuts[1:])
              for value in squared_singular_values(diagonal[start:end], upper[start:end - 1])]
    values = sorted(values, reverse=True)[:count]
    values = [v for v in values if v[0] > (len(matrix) * EPS)**2 * values[0][0]]
    vectors: list[np.ndarray] = []
    for value, start, end in values:
        vector = np.zeros(len(matrix))
        vector[start:end] = _twisted(diagonal[start:end], upper[start:end - 1], value, [v[start:end] for v in vectors if v[start:end].any()])
        vectors.append(vector)
    for vector in vectors:
        for k in reversed(range(len(right))):
            vector[k + 1:] -= 2 * right[k] * (right[k] @ vector[k + 1:])
    return np.array([v[0] for v in values]) * size**2, np.array(vectors)
