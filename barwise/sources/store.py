"""The stored price table: Parquet partitioned by month, rewritten a month at a time.

Writes only touch the months a batch covers (dynamic partition overwrite), so an end-of-day
load rewrites one month, not the history.  A touched month that is left without rows is written
empty.  Reads of a range filter on the month, so other months' files are not opened.  The new content
of the touched months is staged first, so a job never reads files it is overwriting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.schema import BAR_COLUMNS
from barwise.session import materialize
from barwise.functions.sizing import broadcast_if_small
from barwise.sources.bars import _lit_date, in_range, latest_delivery, trading_calendar

MONTH = "month"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("date", "yyyy-MM"))


def write_price_table(df: DataFrame, path: str) -> None:
    """Write a whole price table (one row per ticker and date), clustered by month."""
    _clustered(_with_month(df.select(*BAR_COLUMNS))).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def symbol_coverage(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows and date span of every symbol of the universe; those without bars have no rows."""
    per = bars.groupBy("ticker").agg(F.count("*").alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return universe.join(per, "ticker", "left").select("ticker", (n > 0).alias("has_rows"), n.alias("n_rows"), "first_date", "last_date")


def refetch_ranges(stored: DataFrame, universe: DataFrame) -> DataFrame:
    """What each symbol of the universe lacks: one row for each unbroken run of sessions without its bars.

    A symbol lacks sessions after its first bar only, and all of them if it has none.  A run that `reaches_end`
    may be a failed fetch or a delisting.  Sessions are the stored dates, so weekends never break a run.
    """
    sessions = broadcast_if_small(materialize(trading_calendar(stored), "sessions"))
    last = sessions.agg(F.max("session_idx")).first()[0] or 0
    held = universe.select("ticker").join(stored.select("ticker", "date").join(sessions, "date"), "ticker", "left")
    following = F.lead("session_idx").over(Window.partitionBy("ticker").orderBy("session_idx"))
    gaps = held.select("ticker", (F.coalesce("session_idx", F.lit(0)) + 1).alias("first"),
                       (F.coalesce(following, F.lit(last + 1)) - 1).alias("last")).where("first <= last")
    on = lambda column, name: sessions.select(F.col("session_idx").alias(column), F.col("date").alias(name))
    return (gaps.join(on("first", "start_date"), "first").join(on("last", "end_date"), "last")
            .select("ticker", "start_date", "end_date", (F.col("last") - F.col("first") + 1).alias("n_sessions"),
                    (F.col("last") == last).alias("reaches_end")))


def earliest_change(stored: DataFrame, batch: DataFrame):
    """The first date on which merging `batch` adds a bar or changes one; None if it does neither."""
    values = [c for c in BAR_COLUMNS if c not in ("ticker", "date", "fetched_at")]
    side = lambda df, name: df.select("ticker", "date", F.struct("fetched_at", F.struct(*values).alias("values")).alias(name))
    both = side(batch, "new").join(side(stored, "old"), ["ticker", "date"], "left")
    newer = (F.col("new.fetched_at") >= F.col("old.fetched_at")) & ~F.col("new.values").eqNullSafe(F.col("old.values"))
    return both.where(F.col("old").isNull() | newer).agg(F.min("date")).first()[0]


def _clustered(df: DataFrame) -> DataFrame:
    """Rows of a month together, in as many tasks as its size needs, ordered by ticker and date."""
    return df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, "ticker", "date")


def read_price_table(spark: SparkSession, path: str, start_date=None, end_date=None) -> DataFrame:
    """The stored bars; with dates given, those of all months that the inclusive range touches."""
    stored = spark.read.parquet(path)
    month = F.col(MONTH).cast("string")
    if start_date is not None:
        stored = stored.filter(month >= F.date_format(_lit_date(start_date), "yyyy-MM"))
    if end_date is not None:
        stored = stored.filter(month <= F.date_format(_lit_date(end_date), "yyyy-MM"))
    return stored.select(*BAR_COLUMNS)


def overwrite_months(spark: SparkSession, new_content: DataFrame, path: str, before: DataFrame) -> None:
    """Write `new_content` in place of `before`, which holds all stored rows of the touched months."""
    old = {r[0] for r in _with_month(before.select("date")).select(MONTH).distinct().collect()}
    staged = materialize(_with_month(new_content.select(*BAR_COLUMNS)))
    new = {r[0] for r in staged.select(MONTH).distinct().collect()}
    (_clustered(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))
    # Dynamic overwrite leaves partitions without new rows as they were.
    for month in sorted(old - new):
        staged.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")


def replace_range(stored: DataFrame, batch: DataFrame, start_date, end_date) -> DataFrame:
    """Stored rows outside the inclusive range plus every batch row inside it.

    Rows in the range are removed for every ticker, even those the batch lacks; an empty batch
    changes nothing.  Running twice equals running once.
    """
    b = batch.select(*BAR_COLUMNS).filter(in_range(F.col("date"), start_date, end_date))
    if b.isEmpty():
        return stored.select(*BAR_COLUMNS)
    kept = stored.select(*BAR_COLUMNS).filter(~in_range(F.col("date"), start_date, end_date))
    return kept.unionByName(b)


def replace_range_in_store(spark: SparkSession, path: str, batch: DataFrame, start_date, end_date,
                           delete_when_empty: bool = False) -> int:
    """Apply `replace_range` to the stored table at `path`; returns the rows in range after.

    Only the months overlapping the range are rewritten.  With `delete_when_empty` an empty
    batch still deletes the range (the backfill behaviour).
    """
    touched = read_price_table(spark, path, start_date, end_date)
    b = batch.select(*BAR_COLUMNS).filter(in_range(F.col("date"), start_date, end_date))
    if b.isEmpty() and not delete_when_empty:
        return _count_range(touched, start_date, end_date)
    kept = touched.filter(~in_range(F.col("date"), start_date, end_date))
    new_content = kept.unionByName(b)
    overwrite_months(spark, new_content, path, touched)
    return _count_range(read_price_table(spark, path, start_date, end_date), start_date, end_date)


def _count_range(df: DataFrame, start_date, end_date) -> int:
    return df.filter(in_range(F.col("date"), start_date, end_date)).count()


def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge by (ticker, date): the later `fetched_at` wins, the batch on ties; no key deleted.

    The merge takes the latest delivery of the union, which thins out copies before they are moved and spreads
    a hot ticker over reducers by the full key.
    """
    s = stored.select(*BAR_COLUMNS).withColumn("batch_id", F.lit(0).cast("long"))
    b = batch.select(*BAR_COLUMNS).withColumn("batch_id", F.lit(1).cast("long"))
    return latest_delivery(s.unionByName(b)).select(*BAR_COLUMNS)


def upsert_into_store(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Apply `upsert` to the stored table at `path`, rewriting only the batch's months."""
    months = [r[0] for r in batch.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
    touched = spark.read.parquet(path).filter(F.col(MONTH).cast("string").isin(months)).select(*BAR_COLUMNS)
    overwrite_months(spark, upsert(touched, batch), path, touched)


def ingest_watermark(stored: DataFrame, default="2000-01-01") -> DataFrame:
    """The latest stored date, or `default` for an empty table."""
    return stored.agg(F.coalesce(F.max("date"), _lit_date(default)).alias("last_date"))


def update_range(watermark: DataFrame, as_of="2025-01-20", force_full_refresh: bool = False,
                 min_date="2000-01-01", warn_days: int = 30) -> DataFrame:
    """Dates the next incremental load must fetch: watermark + 1 (or min_date if forced) to as_of."""
    start = _lit_date(min_date) if force_full_refresh else F.date_add(F.col("last_date"), 1)
    end = _lit_date(as_of)
    needed = start <= end
    n = F.datediff(end, start) + 1
    return watermark.select(
        needed.alias("needed"), F.when(needed, start).alias("start_date"),
        F.when(needed, end).alias("end_date"), F.when(needed, n).cast("int").alias("n_days"),
        F.coalesce(F.when(needed, n > warn_days), F.lit(False)).alias("large_gap"))
