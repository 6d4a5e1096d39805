"""Column names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a landed vendor bar, in delivery order.
BAR_FEED_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume",
    "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
    "div_cash", "split_factor", "fetched_at", "batch_id",
]

# Columns of the clean price table: everything delivered except the batch id.
BAR_COLUMNS = [c for c in BAR_FEED_COLUMNS if c != "batch_id"]

BAR_FEED_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_open", T.DoubleType()),
    T.StructField("adj_high", T.DoubleType()),
    T.StructField("adj_low", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("adj_volume", T.LongType()),
    T.StructField("div_cash", T.DoubleType()),
    T.StructField("split_factor", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

BAR_SCHEMA = T.StructType([f for f in BAR_FEED_SCHEMA.fields if f.name != "batch_id"])

# Horizons and window lengths of the time-series factor families.
MOMENTUM_HORIZONS = [1, 2, 3, 5, 10, 21, 42, 63, 126, 252]
VOLATILITY_WINDOWS = [5, 10, 21, 42, 63]
VOLATILITY_RATIO_PAIRS = [(5, 21), (10, 42), (21, 63)]
VOLUME_MOMENTUM_WINDOWS = [5, 10, 21]
PRICE_VOLUME_CORR_WINDOWS = [10, 21]
PRICE_MA_WINDOWS = [5, 10, 21, 50, 200]
MA_CROSS_PAIRS = [(5, 21), (10, 50), (50, 200)]
RSI_WINDOWS = [14, 21]
HIGH_LOW_WINDOWS = [5, 21]

# The 49 time-series factors, in the order the factor pass creates them.
TIME_SERIES_FACTORS = (
    [f"tech_mom_{k}d" for k in MOMENTUM_HORIZONS]
    + [f"tech_vol_{w}d" for w in VOLATILITY_WINDOWS]
    + [f"tech_vol_ratio_{s}_{l}" for s, l in VOLATILITY_RATIO_PAIRS]
    + [f"tech_vol_mom_{w}d" for w in VOLUME_MOMENTUM_WINDOWS]
    + [f"tech_vol_price_corr_{w}d" for w in PRICE_VOLUME_CORR_WINDOWS]
    + [f"tech_price_ma_{w}" for w in PRICE_MA_WINDOWS]
    + [f"tech_ma_cross_{s}_{l}" for s, l in MA_CROSS_PAIRS]
    + [f"tech_rsi_{w}" for w in RSI_WINDOWS]
    + ["tech_macd", "tech_macd_signal", "tech_macd_histogram"]
    + [f"tech_hl_range_{w}d" for w in HIGH_LOW_WINDOWS]
    + ["tech_52w_high_ratio", "tech_52w_low_ratio"]
    + ["tech_breakout_21d", "tech_breakdown_21d"]
    + ["tech_reversal_1d", "tech_reversal_2d", "tech_reversal_5d"]
    + ["tech_mom_vol_21d", "tech_mom_vol_63d"]
    + ["tech_vol_mom_strength", "tech_rsi_mom"]
)

# The 9 cross-sectional factors.
CROSS_SECTION_FACTORS = [
    "tech_mom_rank_21d", "tech_mom_rank_63d", "tech_mom_rank_126d", "tech_rsi_rank",
    "tech_vol_rank", "tech_vol_rank_21d", "tech_vol_rank_63d",
    "tech_relative_strength", "tech_rs_rank",
]

FACTOR_COLUMNS = TIME_SERIES_FACTORS + CROSS_SECTION_FACTORS

LABEL = "target_21d"
