"""Discount estimation for interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

An n-gram's count c is discounted to c - D(c), and the mass removed from its context's total becomes
the interpolation weight of the next lower-order model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Discounts for counts of 0, 1, 2 and 3+ when the corpus is too small or uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def estimate_discounts(histogram: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if all(histogram):
        scale = histogram[0] / (histogram[0] + 2 * histogram[1])
        discounts = [
            c - (c + 1) * scale * histogram[c] / histogram[c - 1] for c in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(_FALLBACK_DISCOUNTS)
