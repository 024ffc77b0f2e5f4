"""Leading eigenvalues and eigenvectors of a covariance matrix by spectrum slicing.

An LDLᵀ factorisation of the matrix less a shift shows how many eigenvalues lie above that
shift.  Bisection on these counts isolates one eigenvalue after the other; Rayleigh
quotient iteration then converges to it cubically, and two more counts certify its number.
"""

from __future__ import annotations

import numpy as np

PIVOT = (1 + 17**0.5) / 8  # keeps the factors of an indefinite matrix small


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    Every step takes out the largest diagonal entry, or two rows at once where an entry off
    the diagonal is much larger: such a pair has one positive and one negative eigenvalue.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal()
        one, pair = int(diagonal.argmax()), np.unravel_index((size - np.diag(diagonal)).argmax(), size.shape)
        if diagonal[one] >= PIVOT * size[pair]:
            if diagonal[one] == 0:
                break  # nothing but zeros is left
            out = np.array([one])
            above += int(rest[one, one] > 0)
        else:
            out = np.array(pair)
            above += 1
        stay = np.delete(np.arange(len(rest)), out)
        side = rest[np.ix_(stay, out)]
        rest = rest[np.ix_(stay, stay)] - side @ np.linalg.solve(rest[np.ix_(out, out)], side.T)
    return above


def _rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the ``known`` ones."""
    vector, unit = np.random.default_rng(0).normal(size=len(matrix)), np.eye(len(matrix))
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + tiny) * unit, vector)
        for _ in range(2):
            vector -= known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= tiny / 4:
            break
        if turn > 1:  # two steps at the middle of the interval lead to its eigenvalue
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, largest first, and their unit vectors as rows.

    Eigenvalues that rounding could have made are left out.  Equal ones get any vectors at right angles.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = len(matrix) * np.finfo(float).eps * bound
    values, vectors = [], np.zeros((0, len(matrix)))
    positive = count_above(matrix, 4 * tiny) if bound else 0
    for number in range(1, min(most, positive) + 1):
        low, high, above_low, above_high = 4 * tiny, bound * (1 + 1e-12), positive, 0
        while True:
            if above_low == number and above_high == number - 1 or high - low <= tiny:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, tiny)
                if count_above(matrix, value + 2 * tiny) < number <= count_above(matrix, value - 2 * tiny):
                    break
                if high - low <= tiny:
                    raise ArithmeticError(f"eigenvalue {number} near {low} isn't confirmed by the counts around it")
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            low, above_low, high, above_high = (middle, above, high, above_high) if above >= number else (low, above_low, middle, above)
        values.append(value)
        vectors = np.r_[vectors, vector[None]]
    return np.array(values), vectors
