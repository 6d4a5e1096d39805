"""Returns, labels and the joins that line weights up with the sessions they earn on.

As-of lookups (previous market session, next session) go through the trading calendar, a
table with one row per session: the lookup becomes a broadcast equi-join plus a per-ticker lag,
never a range join over bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import div, is_valid_number
from barwise.functions.sizing import broadcast_if_small
from barwise.session import materialize
from barwise.sources.bars import _lit_date, in_range, session_dates


def daily_returns(clean: DataFrame, start_date=None, end_date=None, price: str = "close") -> DataFrame:
    """Return against the ticker's previous stored row, however far back; range applied after."""
    w = Window.partitionBy("ticker").orderBy("date")
    out = clean.select("ticker", "date",
                       (div(F.col(price), F.lag(price).over(w)) - 1).alias("daily_return"))
    return out.filter(in_range(F.col("date"), start_date, end_date))


def _previous_sessions(clean: DataFrame, basis: str) -> DataFrame:
    cal = session_dates(clean, basis)
    return cal.withColumn("prev_date", F.lag("date").over(Window.orderBy("date")))


def session_returns(clean: DataFrame, basis: str = "close") -> DataFrame:
    """Return from the previous market session; a ticker absent on that session gets no row.

    On the adjusted basis both the sessions and the ticker's rows need a valid adjusted close.
    The previous session of each date comes from the calendar (broadcast after a size check);
    the ticker's previous row comes from a lag, and the two must agree.
    """
    price = "adj_close" if basis == "adjusted" else "close"
    rows = clean.filter(is_valid_number(F.col(price)))
    prev = broadcast_if_small(_previous_sessions(clean, basis))
    w = Window.partitionBy("ticker").orderBy("date")
    lagged = rows.select("ticker", "date", price,
                         F.lag("date").over(w).alias("_pd"), F.lag(price).over(w).alias("_pp"))
    out = (lagged.join(prev, "date")
           .filter((F.col("_pd") == F.col("prev_date")) & (F.col("_pp") > 0)))
    name = "adjusted_return" if basis == "adjusted" else "daily_return"
    return out.select("ticker", "date", "prev_date",
                      (div(F.col(price), F.col("_pp")) - 1).alias(name))


def dual_returns(clean: DataFrame, start_date=None, end_date=None, pad_days: int = 5) -> DataFrame:
    """Close and adjusted returns side by side over rows where both prices are positive.

    Reads `pad_days` calendar days before the start so the first day has a previous row.
    """
    lo = None if start_date is None else F.date_sub(_lit_date(start_date), pad_days)
    ok = (is_valid_number(F.col("close")) & (F.col("close") > 0)
          & is_valid_number(F.col("adj_close")) & (F.col("adj_close") > 0))
    rows = clean.filter(ok & in_range(F.col("date"), lo, end_date))
    w = Window.partitionBy("ticker").orderBy("date")
    out = rows.select(
        "ticker", F.col("date").alias("return_date"),
        (div(F.col("close"), F.lag("close").over(w)) - 1).alias("daily_return"),
        (div(F.col("adj_close"), F.lag("adj_close").over(w)) - 1).alias("adjusted_return"))
    out = out.withColumn("return_difference", F.col("adjusted_return") - F.col("daily_return"))
    return out.filter(in_range(F.col("return_date"), start_date, end_date)
                      & F.col("daily_return").isNotNull() & F.col("adjusted_return").isNotNull())


def next_session_map(weight_dates: DataFrame, clean: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Map each weight date to the first session strictly after it.

    Sessions are dates with a bar carrying a non-null close and a valid adjusted close,
    searched from the first weight date to `horizon_days` after the last.  Both inputs are one
    row per date, so the forward-fill window runs over a calendar-sized table.
    """
    # Read several times below, and the weights behind it can be costly.
    wd = materialize(weight_dates.select(F.col("date").alias("d")).distinct(), "weight-dates")
    bounds = wd.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select(F.date_add("hi", horizon_days)).scalar()
    sess = (clean.filter(F.col("close").isNotNull() & is_valid_number(F.col("adj_close")))
            .select(F.col("date").alias("d")).distinct()
            .filter((F.col("d") >= lo) & (F.col("d") <= hi)))
    both = (wd.select("d", F.lit(True).alias("is_weight"), F.lit(None).cast("date").alias("s"))
            .unionByName(sess.select("d", F.lit(False).alias("is_weight"), F.col("d").alias("s"))))
    both = both.groupBy("d").agg(F.max("is_weight").alias("is_weight"), F.max("s").alias("s"))
    nxt = F.first("s", ignorenulls=True).over(
        Window.orderBy("d").rowsBetween(1, Window.unboundedFollowing))
    out = both.withColumn("return_date", nxt).filter(F.col("is_weight"))
    return out.select(F.col("d").alias("weight_date"), "return_date").filter(
        F.col("return_date").isNotNull())


def attach_returns(panel: DataFrame, returns: DataFrame) -> DataFrame:
    """Left join of panel rows to daily returns on (ticker, date); every panel row stays once."""
    return panel.join(returns.select("ticker", "date", "daily_return"), ["ticker", "date"], "left")


def weights_with_returns(weights: DataFrame, clean: DataFrame) -> DataFrame:
    """Each weight row with its next session and that session's close and adjusted returns.

    Weight dates without a next session are dropped; missing returns stay null.
    """
    nmap = materialize(next_session_map(weights, clean), "next-sessions")
    rd = nmap.agg(F.min("return_date").alias("a"), F.max("return_date").alias("b"))
    dual = dual_returns(clean, rd.select("a").scalar(), rd.select("b").scalar())
    w = (weights.select(F.col("date").alias("weight_date"), "ticker", "aggregate_weight")
         .join(broadcast_if_small(nmap), "weight_date"))
    out = w.join(dual.select("ticker", "return_date", "daily_return", "adjusted_return"),
                 ["ticker", "return_date"], "left")
    return out.select("weight_date", "return_date", "ticker", "aggregate_weight",
                      "daily_return", "adjusted_return")
