"""Rolling statistics of many frames at once, for one sorted series of rows at a time.

Spark evaluates a sliding frame anew for every row and every statistic, which costs most of a pass that needs dozens
of them.  Here each step through a frame handles all rows of a series together.  Steps and formulas are those of
Spark's own aggregates, so both ways give the same doubles.  Missing values are NaN, and are skipped.
"""

from __future__ import annotations

import numpy as np


def _frame(x: np.ndarray, low: int, high: int):
    """For each place of the frame, from its first row on: the value there for every row of the series."""
    padded = np.concatenate([np.full(max(0, -low), np.nan), x])
    for offset in range(low, high + 1):
        yield padded[offset - low:offset - low + len(x)]


def _average(x, low, high):
    total, n = np.zeros(len(x)), np.zeros(len(x))
    for v in _frame(x, low, high):
        there = ~np.isnan(v)
        total += np.where(there, v, 0.0)
        n += there
    return total, n


def _deviation(x, low, high):
    n, mean, square = np.zeros(len(x)), np.zeros(len(x)), np.zeros(len(x))
    for v in _frame(x, low, high):
        there = ~np.isnan(v)
        n += there
        delta = np.where(there, v - mean, 0.0)
        step = delta / np.maximum(n, 1)
        mean += step
        square += delta * (delta - step)
    return np.sqrt(square / np.where(n > 1, n - 1, np.nan))


def _covariance(x, y, low, high):
    n, x_mean, y_mean, both = (np.zeros(len(x)) for _ in range(4))
    for v, w in zip(_frame(x, low, high), _frame(y, low, high)):
        there = ~np.isnan(v) & ~np.isnan(w)
        n += there
        dx, dy = np.where(there, v - x_mean, 0.0), np.where(there, w - y_mean, 0.0)
        x_mean += dx / np.maximum(n, 1)
        y_mean += dy / np.maximum(n, 1)
        both += np.where(there, dx * (w - y_mean), 0.0)
    return both / np.where(n > 1, n - 1, np.nan)


def _extreme(pick, x, low, high):
    out = np.full(len(x), np.nan)
    for v in _frame(x, low, high):
        out = pick(out, v)
    return out


def rolling(kind: str, columns: list[np.ndarray], low: int, high: int) -> np.ndarray:
    """The statistic `kind` of the rows from `low` to `high` (at most 0) around each row; NaN without values."""
    if kind in ("avg", "sum"):
        total, n = _average(*columns, low, high)
        return np.where(n > 0, total / np.maximum(n, 1) if kind == "avg" else total, np.nan)
    if kind == "stddev_samp":
        return _deviation(*columns, low, high)
    if kind == "covar_samp":
        return _covariance(*columns, low, high)
    return _extreme({"max": np.fmax, "min": np.fmin}[kind], *columns, low, high)
