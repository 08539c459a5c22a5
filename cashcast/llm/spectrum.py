"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

By Sylvester's law, the LDLᵀ factorisation of A - sI has as many positive pivots as A has eigenvalues
above s. Such counts bracket the k-th largest eigenvalue, however close others are. From there Rayleigh
quotient iteration converges cubically, and two more counts certify that it ended at number k.
The counts are made on a tridiagonal matrix with the same eigenvalues, where a factorisation is one sweep.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(np.float64).eps)


def _tridiagonal(a: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix similar to ``a``, by Householder reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :, k] -= 2 * mirror * (mirror @ a[k + 1 :, k])
        part = a[k + 1 :, k + 1 :]
        image = part @ mirror
        turn = 2 * (image - (mirror @ image) * mirror)
        part -= np.outer(mirror, turn) + np.outer(turn, mirror)
    return np.diag(a).tolist(), (np.diag(a, -1) ** 2).tolist()


class Slicer:
    """Counts and finds the eigenvalues of a symmetric matrix."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.diagonal, self.squares = _tridiagonal(matrix)
        self.scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
        #: Eigenvalues of the matrix and of its tridiagonal form differ by less than this.
        self.blur = 4 * len(matrix) * _EPS * self.scale

    def above(self, shift: float) -> int:
        """Number of eigenvalues larger than ``shift``."""
        count, pivot = 0, 1.0
        tiny = _EPS * self.scale * _EPS
        for d, square in zip(self.diagonal, [0.0, *self.squares], strict=True):
            pivot = d - shift - square / pivot
            if abs(pivot) < tiny:
                pivot = -tiny
            count += pivot > 0
        return count

    def _bracket(self, k: int, low: float, high: float) -> tuple[float, float]:
        """Halve the range until eigenvalue k is alone in it with as much room on either side."""
        while high - low > self.blur:
            width = high - low
            if self.above(low - width) == k and self.above(high + width) == k - 1:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return low, high

    def _polish(self, shift: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration from ``shift``, at right angles to the vectors found before."""
        vector = np.random.default_rng(len(found)).standard_normal(len(self.matrix))
        quotient, steps = shift, 0
        while True:
            try:
                vector = np.linalg.solve(self.matrix - quotient * np.eye(len(vector)), vector)
            except np.linalg.LinAlgError:
                quotient += _EPS * self.scale
                continue
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                for other in found:
                    vector -= (other @ vector) * other
            vector /= np.linalg.norm(vector)
            steps += 1
            if steps < 3:
                # The first steps keep the shift, so that the vector turns towards the bracketed eigenvalue.
                continue
            last, quotient = quotient, float(vector @ self.matrix @ vector)
            if abs(quotient - last) <= _EPS * self.scale or steps > 20:
                return quotient, vector

    def leading(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest eigenvalues, at most ``most``, that are clearly above 0, and their unit vectors as rows."""
        values, vectors = [], []
        positive = self.above(self.blur) if self.scale else 0
        for k in range(1, min(most, positive) + 1):
            low, high = 0.0, self.scale + self.blur
            while True:
                low, high = self._bracket(k, low, high)
                value, vector = self._polish((low + high) / 2, vectors)
                if self.above(value - self.blur) >= k > self.above(value + self.blur):
                    break
                # It went to a neighbour, so a narrower range is needed.
                middle = (low + high) / 2
                low, high = (middle, high) if self.above(middle) >= k else (low, middle)
            # Either sign is right; this one doesn't depend on the start.
            vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
            values.append(value)
        return np.array(values), np.array(vectors).reshape(len(values), len(self.matrix))
