"""Hashing utilities for uint64 arrays. Arithmetic wraps on overflow."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014).
ODD_BASE = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31
