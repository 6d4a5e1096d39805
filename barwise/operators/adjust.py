"""Prices adjusted for dividends and splits, recomputed from what the vendor delivered of each event.

A vendor adjusts each delivery to the day it is sent, so rows of different deliveries don't fit together:
after a split, stored rows keep their old level until they are fetched again.  The raw closes and the events
are enough to put all of them on one level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import norm_ticker


def corporate_events(*feeds: DataFrame) -> DataFrame:
    """(ticker, date, div_cash, split_factor) of each dividend or split, by its latest delivery.

    The latest `fetched_at` wins, then the later of `feeds`, then the greatest `batch_id`.  An event counts
    whatever the price or volume that came with it.
    """
    rows = reduce(DataFrame.unionByName, [
        feed.select(norm_ticker(F.col("ticker")).alias("ticker"), "date",
                    F.struct("fetched_at", F.lit(i).alias("feed"), "batch_id", "div_cash", "split_factor").alias("event"))
        for i, feed in enumerate(feeds)])
    latest = rows.groupBy("ticker", "date").agg(F.max("event").alias("event")).select("ticker", "date", "event.div_cash", "event.split_factor")
    return latest.select("ticker", "date", _valid(F.col("div_cash"), 0.0).alias("div_cash"), _valid(F.col("split_factor"), 1.0).alias("split_factor")).where(
        "div_cash > 0 or split_factor <> 1")


def _valid(value: Column, none: float) -> Column:
    """A positive number, else `none`."""
    return F.when((value > 0) & ~F.isnan(value), value).otherwise(F.lit(none))


def rebuild_adjusted(bars: DataFrame, events: DataFrame) -> DataFrame:
    """(ticker, date, close, adj_factor, adj_close) of every bar, from closes and `corporate_events`.

    Each event lowers all earlier prices of its ticker by one factor: a dividend by its share of the last close
    before it, a split by its ratio.  A dividend that isn't below that close is ignored.
    """
    rows = bars.select("ticker", "date", "close").join(events, ["ticker", "date"], "full_outer")
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    price = F.last("close", ignorenulls=True).over(before)
    rows = rows.select("ticker", "date", "close", "div_cash", "split_factor", price.alias("price"))
    dividend = F.when(F.col("div_cash") < F.col("price"), F.col("div_cash") / F.col("price")).otherwise(F.lit(0.0))
    rows = rows.withColumn("step", (1 - dividend) / F.coalesce("split_factor", F.lit(1.0)))
    after = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("step").over(after), F.lit(1.0))
    return (rows.select("ticker", "date", "close", factor.alias("adj_factor")).where("close is not null")
            .withColumn("adj_close", F.col("close") * F.col("adj_factor")))
