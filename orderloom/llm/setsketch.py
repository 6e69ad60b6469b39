"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch with two-byte registers.

Each register draws an exponential random variable for every element of a set and stores the
minimum, quantized on a logarithmic scale. The probability that two sets match in a register is at
least their Jaccard similarity, and the sketch of a union is the element-wise maximum.
"""

from __future__ import annotations

import numpy as np

from orderloom.llm import words

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_SEARCH_STEPS = 20


def sketch(elements: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Return one row of registers per set, given the concatenated 64-bit hashes in ``elements``.

    An empty set produces all zeros. Duplicate elements do not affect the result.
    """
    odd_hashes = elements.astype(np.uint32) | 1
    multipliers = (
        words.mix64(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    starts = words.start_offsets(sizes)[sizes > 0]
    min_hashes = np.array(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in multipliers]
    )
    minima = -np.log1p(-(min_hashes.T / 2**32)) / RATE
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    sketches = np.zeros((len(sizes), n_registers), REGISTER_DTYPE)
    sketches[sizes > 0] = levels.clip(0, np.iinfo(REGISTER_DTYPE).max)
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of their union."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood estimate of Jaccard similarity for each pair of sketches.

    Given the set sizes, the likelihood also uses which side is larger in each unequal register.
    The log-likelihood is concave, so a ternary search finds its maximum.
    """
    n_greater = (left > right).sum(axis=1)
    n_less = (left < right).sum(axis=1)
    n_equal = left.shape[1] - n_greater - n_less
    u = left_sizes / (left_sizes + right_sizes)
    v = right_sizes / (left_sizes + right_sizes)

    def mismatch_prob(fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE)

    def log_likelihood(jaccard: np.ndarray) -> np.ndarray:
        p_greater = mismatch_prob(u - v * jaccard)
        p_less = mismatch_prob(v - u * jaccard)
        return (
            n_greater * np.log(p_greater)
            + n_less * np.log(p_less)
            + n_equal * np.log1p(-p_greater - p_less)
        )

    low = np.zeros(len(left))
    high = np.minimum(u / v, v / u)
    for _ in range(_SEARCH_STEPS):
        third = (high - low) / 3
        is_increasing = log_likelihood(low + third) < log_likelihood(high - third)
        low = np.where(is_increasing, low + third, low)
        high = np.where(is_increasing, high, high - third)
    return (low + high) / 2
