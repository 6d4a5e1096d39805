"""Percentiles and ranks of one day's names, with missing values as NaN."""

from __future__ import annotations

import numpy as np


def percentiles(ordered: np.ndarray, n: np.ndarray, p: float) -> np.ndarray:
    """The percentile of each column of sorted values, of which the first `n` count, by linear interpolation."""
    place = np.maximum(n - 1, 0) * p
    low, high = np.floor(place).astype(int), np.ceil(place).astype(int)
    below, above = np.take_along_axis(ordered, np.vstack([low, high]), 0)
    return np.where(below == above, below, (high - place) * below + (place - low) * above)


def percent_ranks(x: np.ndarray, descending: bool = False) -> np.ndarray:
    """The share of the other values that are strictly below each value (above it if `descending`).

    Missing values have no rank, and neither has a value alone.
    """
    ordered = np.sort(x[~np.isnan(x)])
    better = len(ordered) - np.searchsorted(ordered, x, "right") if descending else np.searchsorted(ordered, x, "left")
    return np.where(np.isnan(x) | (len(ordered) < 2), np.nan, better / max(len(ordered) - 1, 1))
