"""Preparing the factor panel for modelling: screens, winsorising, imputation and clip bounds.

The rows of a date, bounded by the names that trade on it, are clipped and filled together: one sort of a
matrix gives the percentiles of all factors.  Pooled bounds are exact too, but found by counting: each pass over
the panel counts the values of ever narrower ranges, so no task holds or sorts a factor's whole column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import clip, clip_if_bounded, fin
from barwise.functions.groups import MISSING, PACKED, is_packed, with_group_columns, with_row_columns
from barwise.functions.ranks import percentiles
from barwise.schema import FACTOR_COLUMNS, LABEL
from barwise.sources.bars import _lit_date


def model_dataset(panel: DataFrame, factors=FACTOR_COLUMNS, start="2015-01-01",
                  end="2025-12-31", keep=()) -> DataFrame:
    """Keys, label, the columns `keep` and factors of labelled rows inside the modelling span."""
    values = [PACKED, MISSING] if is_packed(panel) else factors
    return (panel.select("date", "ticker", LABEL, *keep, *values)
            .filter(F.col(LABEL).isNotNull() & (F.col("date") >= _lit_date(start))
                    & (F.col("date") <= _lit_date(end))))


def finite_or_null(panel: DataFrame, factors=FACTOR_COLUMNS) -> DataFrame:
    """Turn NaN and +-Inf into null in every factor.  Packed panels hold none."""
    if is_packed(panel):
        return panel
    return panel.withColumns({f: fin(F.col(f)) for f in factors})


def winsorize_impute(panel: DataFrame, factors=FACTOR_COLUMNS, lower: float = 0.02,
                     upper: float = 0.98, min_count: int = 5, by=("date",), grouped: bool = False) -> DataFrame:
    """Per date and factor: with more than `min_count` values clip to [p_lower, p_upper] and
    fill gaps with the median; otherwise fill gaps with 0 and do not clip.

    Clipping is monotone and the bounds bracket the median, so the median of the clipped values
    equals the median of the raw ones.  `grouped` panels already come date by date.
    """
    def prepare(x):
        ordered, n = np.sort(x, axis=0), np.sum(~np.isnan(x), axis=0)
        low, middle, high = (percentiles(ordered, n, p) for p in (lower, 0.5, upper))
        filled = np.where(np.isnan(x), middle, np.maximum(np.minimum(x, high), low))
        return np.where(n > min_count, filled, np.nan_to_num(x, nan=0.0))

    return with_group_columns(panel, by, factors, factors, prepare, grouped=grouped)


def winsorize_by_date(panel: DataFrame, factors=FACTOR_COLUMNS, lower: float = 0.01,
                      upper: float = 0.99, by=("date",), grouped: bool = False) -> DataFrame:
    """Per-date clip to [p_lower, p_upper] without filling (the training-set second clip).

    `grouped` panels already come date by date.
    """
    def prepare(x):
        ordered, n = np.sort(x, axis=0), np.sum(~np.isnan(x), axis=0)
        return np.maximum(np.minimum(x, percentiles(ordered, n, upper)), percentiles(ordered, n, lower))

    return with_group_columns(panel, by, factors, factors, prepare, grouped=grouped)


def missing_share_filter(panel: DataFrame, factors=FACTOR_COLUMNS, max_share: float = 0.3) -> DataFrame:
    """Keep rows with strictly fewer than `max_share` of the factors missing.

    The count is one `array_compact` size rather than a 58-term sum, which keeps the filter's
    constraint inference in the optimizer cheap.
    """
    if is_packed(panel):
        return panel.filter(F.col(MISSING) < F.lit(len(factors) * max_share))
    present = F.size(F.array_compact(F.array(*[F.col(f) for f in factors])))
    return panel.filter((F.lit(len(factors)) - present) < F.lit(len(factors) * max_share))


def complete_cases(panel: DataFrame, cols) -> DataFrame:
    """Drop rows with any missing value among `cols`, and among the values of a packed panel."""
    if is_packed(panel):
        return panel.filter(F.col(MISSING) == 0).dropna(subset=[c for c in cols if c in panel.columns])
    return panel.dropna(subset=list(cols))


def time_split(panel: DataFrame, split_date="2020-01-01") -> DataFrame:
    """Label rows 'train' before the split date and 'test' from it; no gap between them."""
    return panel.withColumn(
        "split", F.when(F.col("date") < _lit_date(split_date), F.lit("train")).otherwise(F.lit("test")))


def label_spread(panel: DataFrame, label: str = LABEL, by: str = "split") -> DataFrame:
    """The sample sd of the labels of each split: (split, _sd)."""
    return panel.groupBy(by).agg(F.stddev_samp(label).alias("_sd"))


def label_outlier_trim(panel: DataFrame, label: str = LABEL, n_sd: float = 3.0,
                       by: str = "split", spread: DataFrame | None = None) -> DataFrame:
    """Keep rows with |label| < n_sd * sd, each split judged by its own sample sd (centred on 0).

    Callers that know the `spread` of the labels spare the panel a pass of its own for it.
    """
    sd = label_spread(panel, label, by) if spread is None else spread
    return (panel.join(F.broadcast(sd), by)
            .filter(F.abs(F.col(label)) < n_sd * F.col("_sd")).drop("_sd"))


def _unpivot(panel: DataFrame, factors) -> DataFrame:
    return (panel.select(*factors)
            .unpivot([], list(factors), "factor", "value")
            .filter(F.col("value").isNotNull()))


def _ordinals(x: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the numbers; equal numbers have equal ones."""
    bits = (x + 0.0).view(np.uint64)
    return np.where(bits >> np.uint64(63), ~bits, bits | np.uint64(1 << 63))


def _number(ordinal: int) -> float:
    bits = ordinal ^ (1 << 63) if ordinal >> 63 else ordinal ^ (2**64 - 1)
    return float(np.uint64(bits).view(np.float64))


def _counts_within(panel: DataFrame, factors: list, ranges: list[tuple]) -> list[tuple]:
    """How many values fall to each step of the ranges (factor, lowest, highest ordinal, bits of a step)."""
    def count(batches):
        found = [[] for _ in ranges]
        for batch in batches:
            columns = {}
            for slot, (i, low, high, bits) in enumerate(ranges):
                if i not in columns:
                    x = batch.column(i).to_numpy(zero_copy_only=False).astype(float)
                    columns[i] = _ordinals(x[~np.isnan(x)])
                u = columns[i]
                inside = u[(u >= np.uint64(low)) & (u <= np.uint64(high))] - np.uint64(low)
                found[slot].append(np.unique(inside >> np.uint64(bits), return_counts=True))
        for slot, parts in enumerate(found):
            if parts:
                steps, n = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_pydict({"slot": np.full(len(steps), slot, np.int32), "step": steps.view(np.int64), "n": n.astype(np.int64)})

    counts = panel.select(*factors).mapInArrow(count, "slot int, step long, n long").groupBy("slot", "step").agg(F.sum("n").alias("n")).toArrow()
    slot, step, n = (counts[c].to_numpy() for c in ("slot", "step", "n"))
    order = np.lexsort((step.view(np.uint64), slot))
    edges = np.searchsorted(slot[order], np.arange(len(ranges) + 1))
    return [(step[order[a:b]].view(np.uint64), n[order[a:b]]) for a, b in zip(edges, edges[1:])]


def clip_bounds_fit(panel: DataFrame, factors=FACTOR_COLUMNS, probs=(0.01, 0.99), few: int = 4096) -> DataFrame:
    """Pooled exact percentiles (linear interpolation) of each factor: (factor, q01, q99).

    Each pass over the panel counts the values of at most `few` equal steps of a range, for all factors at
    once; the step that holds the wanted value is the next range.  Once a range holds only `few` values,
    they are counted one by one.  Ranges are cut by the binary form of numbers, so a handful of passes is
    enough for any distribution.
    """
    factors, spark = list(factors), panel.sparkSession
    sizes = panel.agg(*[F.count(f).alias(f) for f in factors]).first()
    places = {(i, p): (sizes[f] - 1) * p for i, f in enumerate(factors) if sizes[f] for p in probs}
    # The range of each wanted value, by factor and rank, with the number of values below it and within it.
    wanted = {(i, int(rank)): (0, 2**64 - 1, 0, sizes[factors[i]])
              for (i, _), place in places.items() for rank in (np.floor(place), np.ceil(place))}
    while any(low < high for low, high, *_ in wanted.values()):
        step_bits = lambda low, high, n: 0 if n <= few else max(0, (high - low).bit_length() - (few.bit_length() - 1))
        ranges = sorted({(i, low, high, step_bits(low, high, n)) for (i, _), (low, high, _, n) in wanted.items() if low < high})
        counted = dict(zip(ranges, _counts_within(panel, factors, ranges)))
        for (i, rank), (low, high, below, n) in wanted.items():
            if low < high:
                bits = step_bits(low, high, n)
                steps, counts = counted[i, low, high, bits]
                upto = below + np.cumsum(counts)
                at = int(np.searchsorted(upto, rank, side="right"))
                first = low + (int(steps[at]) << bits)
                wanted[i, rank] = (first, min(high, first + (1 << bits) - 1), int(upto[at] - counts[at]), int(counts[at]))

    def percentile(i: int, p: float):
        if (i, p) not in places:
            return None
        place = places[i, p]
        low, high = (_number(wanted[i, int(rank)][0]) for rank in (np.floor(place), np.ceil(place)))
        return float(low if low == high else low + (place - np.floor(place)) * (high - low))

    return spark.createDataFrame([(f, *[percentile(i, p) for p in probs]) for i, f in enumerate(factors)], "factor string, q01 double, q99 double")


def clip_bounds_fit_approx(panel: DataFrame, factors=FACTOR_COLUMNS, probs=(0.01, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate pooled bounds: actual values whose rank is within n / accuracy of the target.

    One partial-aggregated pass; memory per factor is bounded by the accuracy, not the rows.
    """
    long = _unpivot(panel, factors)
    out = long.groupBy("factor").agg(F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    out = out.select("factor", F.col("_q")[0].alias("q01"), F.col("_q")[1].alias("q99"))
    names = panel.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return names.join(out, "factor", "left")


def bounds_dict(bounds: DataFrame) -> dict[str, tuple]:
    """Collect clip bounds (one row per factor, a fixed small table) for use as literals."""
    return {r["factor"]: (r["q01"], r["q99"]) for r in bounds.collect()}


def clip_bounds_apply(panel: DataFrame, bounds, factors=FACTOR_COLUMNS) -> DataFrame:
    """Clip each factor to its stored bounds; factors without bounds pass through.

    `bounds` is a (factor, q01, q99) DataFrame or a dict; it holds one row per factor, so it
    is applied as literals inside one projection.
    """
    b = bounds if isinstance(bounds, dict) else bounds_dict(bounds)
    if is_packed(panel):
        given = [b.get(f, (None, None)) for f in factors]
        low, high = np.array([pair if None not in pair else (-np.inf, np.inf) for pair in given], float).T
        return with_row_columns(panel, factors, factors, lambda x: np.maximum(np.minimum(x, high), low), pack=True)

    def one(f: str) -> Column:
        lo, hi = b.get(f, (None, None))
        if lo is None or hi is None:
            return F.col(f)
        return clip_if_bounded(F.col(f), F.lit(float(lo)), F.lit(float(hi)))

    return panel.withColumns({f: one(f) for f in factors})


def live_preprocess(snapshot: DataFrame, bounds, factors=FACTOR_COLUMNS, by=("date",)) -> DataFrame:
    """Live scoring preparation: non-finite to null, stored clip bounds, then the day's median
    of the clipped values (0 if none) fills each gap.

    The missing-share screen of the live path follows the fill, which leaves no factor
    missing, so it can never remove a row and is not applied as a separate filter.
    """
    clipped = clip_bounds_apply(finite_or_null(snapshot, factors), bounds, factors)
    x = Window.partitionBy(*by)
    return clipped.withColumns(
        {f: F.coalesce(F.col(f), F.median(F.col(f)).over(x), F.lit(0.0)) for f in factors})
