"""Liquidity screens applied before any factor window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import is_valid_number
from barwise.sources.bars import _lit_date


def liquid_filter(clean: DataFrame, min_date="2010-01-01", min_close: float = 1.0,
                  min_volume: int = 1000) -> DataFrame:
    """Research screen: drop penny and illiquid bars.

    Rows are removed, not masked, so later per-ticker lags step over them.  The predicates are
    plain comparisons, so they push down to the Parquet scan of a stored table.
    """
    return clean.filter((F.col("date") >= _lit_date(min_date))
                        & (F.col("close") > F.lit(min_close))
                        & (F.col("volume") > F.lit(min_volume)))


def liquid_filter_live(clean: DataFrame, as_of=None, lookback_days: int = 400,
                       basis: str = "close", min_close: float = 1.0,
                       min_volume: int = 1000) -> DataFrame:
    """Live screen: a calendar-day lookback of liquid bars with usable high and low.

    On the adjusted basis the adjusted close must also be non-null, not NaN and positive.
    `as_of` defaults to the latest clean date.
    """
    if as_of is None:
        as_of = clean.select(F.max("date")).scalar()
    a = _lit_date(as_of)
    cond = ((F.col("date") >= F.date_sub(a, lookback_days)) & (F.col("date") <= a)
            & (F.col("close") > F.lit(min_close)) & (F.col("volume") > F.lit(min_volume))
            & F.col("high").isNotNull() & F.col("low").isNotNull())
    if basis == "adjusted":
        cond = cond & is_valid_number(F.col("adj_close")) & (F.col("adj_close") > 0)
    return clean.filter(cond)
