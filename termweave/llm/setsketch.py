"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each set element generates points with exponentially distributed gaps and assigns them to random registers. A register
stores the truncated negative logarithm of its minimum point. The sketch of a union is the element-wise maximum, and
the probability that two sets collide in a register is almost exactly their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from termweave.llm.arrays import GOLDEN_GAMMA, segment_ids, mix64

NUM_REGISTERS = 192
REGISTER_BYTES = 2

# Base and rate from the paper for two-byte registers.
BASE, RATE = 1.001, 20


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set gets all zeros."""
    min_points = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids = segment_ids(np.diff(offsets))
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_ids = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)
        draws = mix64(elements + GOLDEN_GAMMA * draw_ids[:, None])
        gaps = np.log(((draws >> 16).view(np.int64) + 0.5) / (1 << 48)) / (
            -RATE * NUM_REGISTERS
        )
        points = last_points + (gaps if len(draw_ids) == 1 else np.cumsum(gaps, axis=0))
        registers = (draws & 0xFFFF).view(np.int64) * NUM_REGISTERS >> 16
        np.minimum.at(
            min_points.ravel(),
            (set_ids * NUM_REGISTERS + registers).ravel(),
            points.ravel(),
        )
        # Points only increase, so an element can be dropped once its last point exceeds all of its set's minimums.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_draws = num_draws + len(draw_ids)
    return (
        np.floor(1 - np.log(min_points) / np.log(BASE))
        .clip(0, 0xFFFF)
        .astype(np.uint16)
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return maximum-likelihood estimates of the Jaccard similarity between one set and others, given their sizes.

    A register is greater, equal or smaller with probabilities u - vJ, J and v - uJ, where u and v are each set's
    fraction of the combined size. This holds for a base close to 1, and makes the estimate the root of a quadratic.
    """
    num_greater = (sketch > other_sketches).sum(axis=1)
    num_smaller = (sketch < other_sketches).sum(axis=1)
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u**2 * (NUM_REGISTERS - num_greater)
    v_term = v**2 * (NUM_REGISTERS - num_smaller)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * num_greater * num_smaller * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * NUM_REGISTERS * u * v)


def estimate_lower_bound(similarity: float) -> float:
    """Return a bound that the estimate for a pair with this similarity falls below with probability about 1e-6."""
    return (
        similarity
        - 5 * np.sqrt(similarity * (1 - similarity) / NUM_REGISTERS)
        - 4 / NUM_REGISTERS
    )


def choose_band_width(similarity: float) -> int:
    """Return the most registers per LSH band with a false negative rate of at most 1e-6 at this similarity, or 1."""
    valid_widths = (
        width
        for width in range(1, NUM_REGISTERS + 1)
        if (1 - similarity**width) ** (NUM_REGISTERS // width) <= 1e-6
    )
    return max(valid_widths, default=1)
