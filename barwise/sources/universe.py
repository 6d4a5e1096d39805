"""The trading universe from the hand-kept symbol list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import norm_ticker


def universe_load(symbol_list: DataFrame, column: str | None = None) -> DataFrame:
    """One normalised symbol per row.

    The symbol column is `column`, else the first of `ticker`, `Ticker`, `symbol`, `Symbol`
    present, else the first column.  Entries are trimmed (Unicode white space included) and
    upper-cased *before* deduplication, so case and padding never matter; nulls, empty strings
    and `#` comment lines are dropped.
    """
    if column is None:
        names = symbol_list.columns
        column = next((c for c in ("ticker", "Ticker", "symbol", "Symbol") if c in names), names[0])
    t = norm_ticker(F.col(column).cast("string"))
    return (symbol_list.select(t.alias("ticker"))
            .filter(F.col("ticker").isNotNull() & (F.col("ticker") != "")
                    & ~F.col("ticker").startswith("#"))
            .distinct())


def read_universe_csv(spark, path: str) -> DataFrame:
    """Read a universe CSV with a header row; the symbol column is found as in `universe_load`."""
    return universe_load(spark.read.option("header", True).csv(path))
