"""Landed vendor bars to the typed price table, and projected scans of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.columns import is_valid_number, norm_ticker
from barwise.functions.sizing import broadcast_if_small
from barwise.schema import BAR_COLUMNS, BAR_FEED_SCHEMA


def read_bar_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed vendor files (Parquet, CSV or JSON) with the fixed bar schema."""
    reader = spark.read.schema(BAR_FEED_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in BAR_FEED_SCHEMA])


def _lit_date(d) -> F.Column:
    return F.lit(d).cast("date") if not isinstance(d, F.Column) else d


def in_range(date_col: F.Column, start=None, end=None) -> F.Column:
    """Inclusive date-range predicate; a missing bound is unbounded."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date_col >= _lit_date(start))
    if end is not None:
        cond = cond & (date_col <= _lit_date(end))
    return cond


def bars_ingest(bars: DataFrame, universe: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Landed rows of universe symbols within an inclusive date range.

    Tickers are normalised.  All delivered columns stay, and so do faulty and repeated rows, which
    `bars_clean` sorts out.  Rows without a date stay only if there is no range.
    """
    feed = bars.filter(in_range(F.col("date"), start_date, end_date)).withColumn("ticker", norm_ticker(F.col("ticker")))
    return feed.join(broadcast_if_small(universe.select("ticker")), "ticker", "left_semi")


def latest_delivery(bars: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """One row per key: the latest `fetched_at`, then the greatest `batch_id`.

    Expressed as the first row of a window, of which Spark keeps one row per key before the shuffle already; a hot
    symbol whose history is redelivered with every batch is thinned out before it reaches the exchange, and the
    exchange itself hashes on the whole key, spreading that symbol's dates over all reducers.  Sorting rows is
    cheaper than an aggregate of whole rows, which sorts them as well.
    """
    rest = [c for c in bars.columns if c not in keys and c not in ("fetched_at", "batch_id")]
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in ("fetched_at", "batch_id", *rest)])
    return bars.withColumn("_nth", F.row_number().over(newest)).filter(F.col("_nth") == 1).select(*keys, *rest, "fetched_at", "batch_id")


def bars_clean(bars: DataFrame, universe: DataFrame, start_date=None, end_date=None,
               keep_batch_id: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The typed price table: universe symbols only, valid close and volume, latest delivery.

    Tickers are trimmed and upper-cased; rows need a non-null `close > 0`, a non-null
    `volume >= 0` and a date inside the inclusive range.  Faulty open, high, low or adjusted
    values never remove a row.  The universe is broadcast after a size check.

    `columns` restricts the value columns carried through the dedupe.  The winning delivery of
    a key does not depend on them (ties on fetched_at and batch_id are exact repeats), so a job
    that needs four price columns gets the same values while the scan reads only those.
    """
    if columns is not None:
        keep = ["ticker", "date", "close", "volume", "fetched_at", "batch_id"]
        bars = bars.select(*dict.fromkeys(keep + list(columns)))
    valid = (bars.withColumn("ticker", norm_ticker(F.col("ticker")))
             .filter(F.col("close").isNotNull() & (F.col("close") > 0)
                     & F.col("volume").isNotNull() & (F.col("volume") >= 0)
                     & in_range(F.col("date"), start_date, end_date)))
    valid = valid.join(broadcast_if_small(universe.select("ticker")), "ticker", "left_semi")
    out = latest_delivery(valid)
    base = BAR_COLUMNS if columns is None else ["ticker", "date", *[c for c in columns if c not in ("ticker", "date")]]
    cols = base + (["batch_id"] if keep_batch_id else [])
    return out.select(*cols)


def bars_lookback(clean: DataFrame, as_of=None, lookback_days: int | None = 400) -> DataFrame:
    """Projected scan for the factor job: the whole history or a calendar-day lookback.

    `as_of` defaults to the latest date in the table.  Both ends are inclusive.
    """
    cols = ["ticker", "date", "high", "low", "close", "volume", "adj_close"]
    if as_of is None:
        as_of = clean.select(F.max("date")).scalar()
    cond = F.col("date") <= _lit_date(as_of)
    if lookback_days is not None:
        cond = cond & (F.col("date") >= F.date_sub(_lit_date(as_of), lookback_days))
    return clean.select(*cols).filter(cond)


def session_dates(clean: DataFrame, basis: str = "close") -> DataFrame:
    """Distinct dates on which at least one ticker has a usable price on the given basis."""
    cond = F.col("close").isNotNull()
    if basis == "adjusted":
        cond = cond & is_valid_number(F.col("adj_close"))
    return clean.filter(cond).select("date").distinct()


def trading_calendar(clean: DataFrame, basis: str = "close") -> DataFrame:
    """Sessions numbered 1, 2, ... in date order.

    The calendar has one row per session, so the numbering window runs in a single task over a
    table bounded by the number of trading days, not by the number of bars.
    """
    return (session_dates(clean, basis)
            .withColumn("session_idx", F.row_number().over(Window.orderBy("date")).cast("long")))
