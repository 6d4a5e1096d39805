"""The 58 factors: 49 per-ticker time-series factors and 9 per-date cross-sectional factors.

Time-series factors are window expressions over `partitionBy(ticker).orderBy(date)`.  Rows are
numbered per ticker; lags and frames count rows, so gaps in the calendar are bridged.  A factor
is null before its first row (the warm-up); from then on a frame aggregate uses whatever non-null
values the frame holds.  Division by zero, NaN and infinity give null.

The pass is three wide `select`s sharing one window specification, so Spark plans a single
exchange by ticker and a single sort; unused factor columns are pruned by the optimizer when a
caller selects only one family.  A caller that wants all factors has them computed together (`at_once`), ticker by
ticker, with the same results in a fraction of the time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import div, fin, flag, no_negative_zero
from barwise.functions.groups import is_packed, with_group_columns, with_row_columns
from barwise.functions.ranks import percent_ranks, percentiles
from barwise.functions.rolling import rolling
from barwise.schema import (
    CROSS_SECTION_FACTORS,
    FACTOR_COLUMNS,
    HIGH_LOW_WINDOWS,
    LABEL,
    MA_CROSS_PAIRS,
    MOMENTUM_HORIZONS,
    PRICE_MA_WINDOWS,
    PRICE_VOLUME_CORR_WINDOWS,
    RSI_WINDOWS,
    TIME_SERIES_FACTORS,
    VOLATILITY_RATIO_PAIRS,
    VOLATILITY_WINDOWS,
    VOLUME_MOMENTUM_WINDOWS,
)

# Columns of each factor family, for callers that want one family.
FAMILIES = {
    "momentum": [f"tech_mom_{k}d" for k in MOMENTUM_HORIZONS],
    "volatility": [f"tech_vol_{w}d" for w in VOLATILITY_WINDOWS],
    "volatility_ratio": [f"tech_vol_ratio_{s}_{l}" for s, l in VOLATILITY_RATIO_PAIRS],
    "volume_momentum": [f"tech_vol_mom_{w}d" for w in VOLUME_MOMENTUM_WINDOWS],
    "price_volume_corr": [f"tech_vol_price_corr_{w}d" for w in PRICE_VOLUME_CORR_WINDOWS],
    "price_to_ma": [f"tech_price_ma_{w}" for w in PRICE_MA_WINDOWS],
    "ma_cross": [f"tech_ma_cross_{s}_{l}" for s, l in MA_CROSS_PAIRS],
    "rsi": [f"tech_rsi_{w}" for w in RSI_WINDOWS],
    "macd": ["tech_macd", "tech_macd_signal", "tech_macd_histogram"],
    "high_low_range": [f"tech_hl_range_{w}d" for w in HIGH_LOW_WINDOWS],
    "year_extremes": ["tech_52w_high_ratio", "tech_52w_low_ratio"],
    "breakout": ["tech_breakout_21d", "tech_breakdown_21d"],
    "reversal": ["tech_reversal_1d", "tech_reversal_2d", "tech_reversal_5d"],
    "risk_adjusted_momentum": ["tech_mom_vol_21d", "tech_mom_vol_63d"],
    "factor_interactions": ["tech_vol_mom_strength", "tech_rsi_mom"],
    "cross_section_ranks": CROSS_SECTION_FACTORS[:7],
    "relative_strength": ["tech_relative_strength", "tech_rs_rank"],
}


def _lag_cols(horizons) -> list[int]:
    return sorted({k + 1 for k in horizons} | {1, 2})


def _lagged(x: np.ndarray, k: int) -> np.ndarray:
    return np.concatenate([np.full(k, np.nan), x])[:len(x)]


def _finite(x: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(x), x, np.nan)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        return _finite(a / b)


def _above(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(a) | np.isnan(b), np.nan, a > b)


# Columns of the rows that `_ticker_factors` reads.
SERIES = ["high", "low", "close", "volume", "_rn"]


# Factors that are made of other factors of the same row.  Packed rows leave them out until they have been moved.
COMBINED = ["tech_macd_histogram", *FAMILIES["volatility_ratio"], *FAMILIES["risk_adjusted_momentum"], *FAMILIES["factor_interactions"]]
OWN_FACTORS = [f for f in TIME_SERIES_FACTORS if f not in COMBINED]


def _with_combined(own: dict) -> dict:
    """Add the factors `COMBINED` to the others."""
    out = own | {"tech_macd_histogram": own["tech_macd"] - own["tech_macd_signal"]}
    for s, lng in VOLATILITY_RATIO_PAIRS:
        out[f"tech_vol_ratio_{s}_{lng}"] = _ratio(own[f"tech_vol_{s}d"], own[f"tech_vol_{lng}d"])
    for n in (21, 63):
        out[f"tech_mom_vol_{n}d"] = _ratio(own[f"tech_mom_{n}d"], own[f"tech_vol_{n}d"])
    out["tech_vol_mom_strength"] = own["tech_vol_mom_21d"] * own["tech_mom_21d"]
    out["tech_rsi_mom"] = (own["tech_rsi_14"] - 50) * own["tech_mom_21d"]
    return out


def _ticker_factors(rows: np.ndarray, names=TIME_SERIES_FACTORS) -> np.ndarray:
    """Time-series factors of one ticker's rows in date order, by the formulas of `time_series_factors`."""
    high, low, close, volume, number = rows.T
    c1, c2 = _lagged(close, 1), _lagged(close, 2)
    r, d = _ratio(close, c1) - 1, c1 - c2
    gain, loss = (np.where(np.isnan(d), np.nan, np.maximum(x, 0.0)) for x in (d, -d))
    warm = lambda first, x: np.where(number >= first, x, np.nan)
    out = {f"tech_mom_{k}d": warm(k + 2, _ratio(c1, _lagged(close, k + 1)) - 1) for k in MOMENTUM_HORIZONS}
    past = lambda kind, n, *x: rolling(kind, list(x), -n, -1)
    deviation = {n: past("stddev_samp", n, r) for n in VOLATILITY_WINDOWS}
    out |= {f"tech_vol_{n}d": warm(n, x) for n, x in deviation.items()}
    for n in VOLUME_MOMENTUM_WINDOWS:
        mean = past("avg", n, volume)
        out[f"tech_vol_mom_{n}d"] = warm(n + 2, _ratio(mean, _lagged(mean, n)) - 1)
    for n in PRICE_VOLUME_CORR_WINDOWS:
        both = past("stddev_samp", n, close) * past("stddev_samp", n, volume)
        out[f"tech_vol_price_corr_{n}d"] = warm(n, _ratio(past("covar_samp", n, close, volume), both))
    means = {n: past("avg", n, close) for n in {n for pair in MA_CROSS_PAIRS for n in pair} | {12, 26} | set(PRICE_MA_WINDOWS)}
    for n in PRICE_MA_WINDOWS:
        out[f"tech_price_ma_{n}"] = warm(n, _ratio(c1, _lagged(means[n], 1)) - 1)
    for s, lng in MA_CROSS_PAIRS:
        out[f"tech_ma_cross_{s}_{lng}"] = warm(lng, _above(means[s], means[lng]))
    for n in RSI_WINDOWS:
        up, down = (rolling("avg", [x], -n + 1, 0) for x in (gain, loss))
        out[f"tech_rsi_{n}"] = warm(n, 100 - 100 / (1 + _ratio(up, np.maximum(down, 0.001))))
    macd = warm(26, means[12] - means[26])
    signal = warm(26, rolling("avg", [macd], -8, 0))
    out |= {"tech_macd": macd, "tech_macd_signal": signal}
    for n in HIGH_LOW_WINDOWS:
        out[f"tech_hl_range_{n}d"] = warm(n, _ratio(past("max", n, high) - past("min", n, low), c1))
    for side, kind in (("high", "max"), ("low", "min")):
        out[f"tech_52w_{side}_ratio"] = warm(252, _ratio(c1, rolling(kind, [close], -253, -2)))
    out["tech_breakout_21d"] = warm(21, _above(c1, rolling("max", [close], -22, -2)))
    out["tech_breakdown_21d"] = warm(21, _above(rolling("min", [close], -22, -2), c1))
    # Adding 0 turns -0.0 into 0.0.
    out["tech_reversal_1d"] = warm(2, -r + 0.0)
    for n in (2, 5):
        out[f"tech_reversal_{n}d"] = warm(n, -np.nan_to_num(past("sum", n, r)) + 0.0)
    out = _with_combined(out)
    return _finite(np.column_stack([out[name] for name in names]))


def time_series_factors(bars: DataFrame, by=("ticker",), keep=("close",), at_once: bool = False,
                        pack: bool = False) -> DataFrame:
    """Add the 49 time-series factors to a bar panel.

    `bars` needs ticker, date, high, low, close and volume.  `by` are the partition columns
    (the ticker, plus an as-of date when several lookback windows are computed at once); `keep`
    are extra input columns carried to the output.  `at_once` suits callers that use most of the factors, and can
    `pack` them.
    """
    keys = list(by) + ["date"]
    w = Window.partitionBy(*by).orderBy("date")

    def frame(lo: int, hi: int):
        return w.rowsBetween(lo, hi)

    carry = [c for c in keep if c not in keys]
    base = ["high", "low", "close", "volume"]
    if at_once:
        # Numbering the rows brings them together by ticker, in date order, unless they already are.
        rows = bars.select(*keys, *dict.fromkeys(base + carry), F.row_number().over(w).alias("_rn"))
        names = OWN_FACTORS if pack else TIME_SERIES_FACTORS
        return with_group_columns(rows, by, SERIES, names, lambda x: _ticker_factors(x, names), grouped=True,
                                  drop=[c for c in SERIES if c not in carry], pack=pack)
    lag_ks = _lag_cols(MOMENTUM_HORIZONS)

    # Layer 1: row numbers, close lags, the daily return and the previous day's price change.
    l1 = bars.select(
        *keys, *[c for c in dict.fromkeys(base + carry)],
        F.row_number().over(w).alias("_rn"),
        *[F.lag("close", k).over(w).alias(f"_c{k}") for k in lag_ks],
    )
    l1 = l1.withColumns({
        "_r": div(F.col("close"), F.col("_c1")) - 1,
        "_d": F.col("_c1") - F.col("_c2"),
        "_vold": F.col("volume").cast("double"),
    })
    l1 = l1.withColumns({
        "_gain": F.when(F.col("_d") > 0, F.col("_d")).when(F.col("_d") <= 0, F.lit(0.0)),
        "_loss": F.when(F.col("_d") < 0, -F.col("_d")).when(F.col("_d") >= 0, F.lit(0.0)),
    })

    rn, c1, r = F.col("_rn"), F.col("_c1"), F.col("_r")

    def warm(first: int, e: Column) -> Column:
        return F.when(rn >= first, e)

    def roll(kind: str, columns: str, low: int, high: int) -> Column:
        """A statistic of the rows from `low` to `high` around each row."""
        return getattr(F, kind)(*[F.col(c) for c in columns.split()]).over(frame(low, high))

    # Layer 2: rolling aggregates.
    l2 = {}
    for k in MOMENTUM_HORIZONS:
        l2[f"tech_mom_{k}d"] = warm(k + 2, div(c1, F.col(f"_c{k + 1}")) - 1)
    for n in VOLATILITY_WINDOWS:
        l2[f"tech_vol_{n}d"] = warm(n, roll("stddev_samp", "_r", -n, -1))
    for n in VOLUME_MOMENTUM_WINDOWS:
        # The earlier window [-2n, -n-1] is the recent window [-n, -1] lagged n rows (layer 3).
        l2[f"_vma{n}"] = roll("avg", "_vold", -n, -1)
    for n in PRICE_VOLUME_CORR_WINDOWS:
        cov = roll("covar_samp", "close _vold", -n, -1)
        sd = roll("stddev_samp", "close", -n, -1) * roll("stddev_samp", "_vold", -n, -1)
        l2[f"tech_vol_price_corr_{n}d"] = warm(n, div(cov, sd))
    # Moving averages of the previous n closes; the price-to-average frame [-n-1, -2] is the
    # same average lagged one row (layer 3).
    ma_lengths = sorted({n for pair in MA_CROSS_PAIRS for n in pair} | {12, 26} | set(PRICE_MA_WINDOWS))
    for n in ma_lengths:
        l2[f"_ma{n}"] = roll("avg", "close", -n, -1)
    for n in RSI_WINDOWS:
        up = roll("avg", "_gain", -n + 1, 0)
        down = roll("avg", "_loss", -n + 1, 0)
        rsi = 100 - 100 / (1 + div(up, F.greatest(down, F.lit(0.001))))
        l2[f"tech_rsi_{n}"] = warm(n, F.when(up.isNotNull() & down.isNotNull(), rsi))
    for n in HIGH_LOW_WINDOWS:
        l2[f"tech_hl_range_{n}d"] = warm(n, div(roll("max", "high", -n, -1) - roll("min", "low", -n, -1), c1))
    l2["tech_52w_high_ratio"] = warm(252, div(c1, roll("max", "close", -253, -2)))
    l2["tech_52w_low_ratio"] = warm(252, div(c1, roll("min", "close", -253, -2)))
    l2["tech_breakout_21d"] = warm(21, flag(c1 > roll("max", "close", -22, -2)))
    l2["tech_breakdown_21d"] = warm(21, flag(c1 < roll("min", "close", -22, -2)))
    l2["tech_reversal_1d"] = warm(2, no_negative_zero(-r))
    l2["tech_reversal_2d"] = warm(2, no_negative_zero(-F.coalesce(roll("sum", "_r", -2, -1), F.lit(0.0))))
    l2["tech_reversal_5d"] = warm(5, no_negative_zero(-F.coalesce(roll("sum", "_r", -5, -1), F.lit(0.0))))
    # The MACD columns reference the layer-2 means, so they are resolved in a second step.
    macd_expr = warm(26, F.col("_ma12") - F.col("_ma26"))
    l2_df = l1.select(*keys, *carry, "_rn", "_c1", *[e.alias(n) for n, e in l2.items()])
    l2_df = l2_df.withColumn("tech_macd", macd_expr)

    # Layer 3: the MACD signal and the ratios and products of layer-2 factors.
    col = F.col
    signal = warm(26, F.avg("tech_macd").over(frame(-8, 0)))
    l3 = {
        "tech_macd_signal": signal,
        "tech_macd_histogram": col("tech_macd") - signal,
    }
    for n in PRICE_MA_WINDOWS:
        l3[f"tech_price_ma_{n}"] = warm(n, div(c1, F.lag(f"_ma{n}", 1).over(w)) - 1)
    for n in VOLUME_MOMENTUM_WINDOWS:
        earlier = F.lag(f"_vma{n}", n).over(w)
        l3[f"tech_vol_mom_{n}d"] = warm(n + 2, div(col(f"_vma{n}"), earlier) - 1)
    for s, lng in VOLATILITY_RATIO_PAIRS:
        l3[f"tech_vol_ratio_{s}_{lng}"] = div(col(f"tech_vol_{s}d"), col(f"tech_vol_{lng}d"))
    for s, lng in MA_CROSS_PAIRS:
        l3[f"tech_ma_cross_{s}_{lng}"] = warm(lng, flag(col(f"_ma{s}") > col(f"_ma{lng}")))
    l3["tech_mom_vol_21d"] = div(col("tech_mom_21d"), col("tech_vol_21d"))
    l3["tech_mom_vol_63d"] = div(col("tech_mom_63d"), col("tech_vol_63d"))
    l3["tech_vol_mom_strength"] = col("tech_vol_mom_21d") * col("tech_mom_21d")
    l3["tech_rsi_mom"] = (col("tech_rsi_14") - 50) * col("tech_mom_21d")
    l3_df = l2_df.withColumns(l3)
    return l3_df.select(*keys, *carry, *[fin(col(n)).alias(n) for n in TIME_SERIES_FACTORS])


def forward_return(bars: DataFrame, horizon: int = 21, by=("ticker",)) -> Column:
    """Column: close `horizon` rows later over today's close, minus 1 (per ticker, in date order)."""
    w = Window.partitionBy(*by).orderBy("date")
    return div(F.lead("close", horizon).over(w), F.col("close")) - 1


def percent_rank(x: Column, by=("date",), descending: bool = False) -> Column:
    """Per-group percent rank over non-null values: (#strictly better) / (n - 1).

    Ties share the lowest rank; a null value ranks null, and a group with one value gives null.
    """
    order = x.desc_nulls_last() if descending else x.asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order)
    n = F.count(x).over(Window.partitionBy(*by))
    return F.when(x.isNotNull(), div(F.rank().over(w) - 1, n - 1))


# What the ranks are taken of, and whether the highest value comes first.
RANKED = {
    "tech_mom_rank_21d": ("tech_mom_21d", False),
    "tech_mom_rank_63d": ("tech_mom_63d", False),
    "tech_mom_rank_126d": ("tech_mom_126d", False),
    "tech_rsi_rank": ("tech_rsi_14", False),
    "tech_vol_rank": ("tech_vol_mom_21d", False),
    "tech_vol_rank_21d": ("tech_vol_21d", True),
    "tech_vol_rank_63d": ("tech_vol_63d", True),
}


# The time-series factors that the cross-sectional ones are made of.
RANK_SOURCES = sorted({source for source, _ in RANKED.values()})


def _day_ranks(x: np.ndarray, keep_market: bool = False) -> np.ndarray:
    """The cross-sectional factors of one day's names, whose columns are `RANK_SOURCES`."""
    new = [percent_ranks(x[:, RANK_SOURCES.index(source)], descending) for source, descending in RANKED.values()]
    momentum = x[:, [RANK_SOURCES.index("tech_mom_21d")]]
    market = percentiles(np.sort(momentum, axis=0), np.sum(~np.isnan(momentum), axis=0), 0.5)
    strength = momentum[:, 0] - market
    new += [strength, percent_ranks(strength)]
    return np.column_stack([*new, np.repeat(market, len(x))] if keep_market else new)


DAY_FACTORS = [*RANKED, "tech_relative_strength", "tech_rs_rank"]


def cross_section_factors(panel: DataFrame, by=("date",), keep_market: bool = False) -> DataFrame:
    """Add the 9 per-date cross-sectional factors to a panel holding the time-series factors.

    One exchange by date; the names that trade on a day are ranked together.  A packed panel then holds all
    time-series factors and these.
    """
    if is_packed(panel):
        def whole(x: np.ndarray) -> np.ndarray:
            series = _with_combined(dict(zip(OWN_FACTORS, x.T)))
            return np.column_stack([*[series[f] for f in TIME_SERIES_FACTORS], _day_ranks(np.column_stack([series[f] for f in RANK_SOURCES]))])

        return with_group_columns(panel, by, OWN_FACTORS, [*TIME_SERIES_FACTORS, *DAY_FACTORS], whole)
    names = [*DAY_FACTORS, *(["market_return_21d"] if keep_market else [])]
    return with_group_columns(panel, by, RANK_SOURCES, names, lambda x: _day_ranks(x, keep_market))


def by_day(factors) -> bool:
    """Whether a panel of these factors comes date by date, since some of them compare the names of a day."""
    return any(f in CROSS_SECTION_FACTORS for f in factors)


def chosen_factors(panel: DataFrame, factors=FACTOR_COLUMNS, carry=()) -> DataFrame:
    """Keys, `carry` and `factors` of a panel holding the time-series factors.

    Cross-sectional factors are added where some are chosen.  Columns that no chosen factor needs are left
    behind first, so Spark never works them out.
    """
    keys = ["ticker", "date", *carry]
    if is_packed(panel):
        held = [*TIME_SERIES_FACTORS, *DAY_FACTORS]
        places = [held.index(f) for f in factors]
        panel = cross_section_factors(panel)
        return panel if places == [*range(len(held))] else with_row_columns(panel, held, factors, lambda x: x[:, places], pack=True)
    if by_day(factors):
        own = [f for f in factors if f in TIME_SERIES_FACTORS]
        panel = cross_section_factors(panel.select(*keys, *dict.fromkeys([*own, *RANK_SOURCES])))
    return panel.select(*keys, *factors)


def factor_panel(liquid: DataFrame, with_label: bool = True, at_once: bool = True, factors=FACTOR_COLUMNS, before=None,
                 since=None, keep=(), pack: bool = False) -> DataFrame:
    """The research factor panel over the liquid panel: keys, close, label, the columns `keep` and `factors`.

    `before` leaves out the rows from that date on.  Factors never look ahead, so the others stay the same;
    their labels still come from all rows.  `since` leaves out the rows before that date, once they have served as
    the past of later ones.  `pack` packs the factors that are worked out `at_once`.
    """
    carry = ["close", *keep]
    if with_label:
        liquid = liquid.withColumn(LABEL, forward_return(liquid))
        carry.append(LABEL)
    if before is not None:
        liquid = liquid.filter(F.col("date") < F.lit(before).cast("date"))
    panel = time_series_factors(liquid, keep=carry, at_once=at_once, pack=pack)
    if since is not None:
        panel = panel.filter(F.col("date") >= F.lit(since).cast("date"))
    return chosen_factors(panel, factors, carry)


def prediction_deciles(scored: DataFrame, score: str = "score", by=("date",),
                       buckets: int = 10) -> DataFrame:
    """Per-date score buckets: decile 1 lowest, larger buckets first, ties by ticker order.

    Rows with a null score are left out.
    """
    w = Window.partitionBy(*by).orderBy(F.col(score).asc(), F.col("ticker").asc())
    return (scored.filter(F.col(score).isNotNull())
            .withColumn("decile", F.ntile(buckets).over(w).cast("int")))
