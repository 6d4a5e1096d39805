"""Data-quality checks over a price table: profile, fault counts, verdicts and freshness.

Each check is one aggregation pass producing one row; the counts use `count_if`-style
conditional aggregates in the same pass as the profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import norm_ticker
from barwise.sources.bars import _lit_date, in_range


def _select(bars: DataFrame, start_date=None, end_date=None) -> DataFrame:
    return bars.filter(in_range(F.col("date"), start_date, end_date))


def _profile_aggs():
    return [F.min("date").alias("earliest_date"), F.max("date").alias("latest_date"),
            F.count_distinct("date").alias("unique_dates"),
            F.count_distinct(norm_ticker(F.col("ticker"))).alias("unique_tickers"),
            F.count("*").alias("total_records")]


def _count_aggs():
    c, v, hi, lo = F.col("close"), F.col("volume"), F.col("high"), F.col("low")
    return [F.count_if(c.isNull()).alias("null_close"),
            F.count_if(c.isNotNull() & (c <= 0)).alias("invalid_close"),
            F.count_if(v.isNull()).alias("null_volume"),
            F.count_if(v.isNotNull() & (v < 0)).alias("negative_volume"),
            F.count_if(hi.isNotNull() & lo.isNotNull() & (hi < lo)).alias("high_less_than_low")]


def bars_profile(bars: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """First and last date, distinct dates and tickers, and row count."""
    return _select(bars, start_date, end_date).agg(*_profile_aggs())


def bars_quality_counts(bars: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Counts of the five kinds of faulty rows (a row may count in several)."""
    return _select(bars, start_date, end_date).agg(*_count_aggs())


def bars_quality_verdict(bars: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """'error' on null or invalid close, high < low or no rows; else 'healthy'; with a summary."""
    s = _select(bars, start_date, end_date).agg(*_profile_aggs(), *_count_aggs())
    nc, ic, hl = F.col("null_close"), F.col("invalid_close"), F.col("high_less_than_low")
    n = F.col("total_records")
    bad = (nc > 0) | (ic > 0) | (hl > 0)
    parts = F.concat_ws(", ",
                        F.when(nc > 0, F.format_string("%d null close prices", nc)),
                        F.when(ic > 0, F.format_string("%d invalid close prices", ic)),
                        F.when(hl > 0, F.format_string("%d records with high < low", hl)))
    status = F.when((n == 0) | bad, F.lit("error")).otherwise(F.lit("healthy"))
    summary = (F.when(n == 0, F.lit("Price data table missing"))
               .when(bad, F.concat(F.lit("Critical issues: "), parts))
               .otherwise(F.format_string("Data quality good: %s records, %d tickers",
                                          F.format_number(n, 0), F.col("unique_tickers"))))
    return s.select(status.alias("status"), summary.alias("summary"), "total_records", "unique_tickers")


def bars_status(bars: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """The profile plus the share of rows with close > 0 and volume >= 0 (nulls count as bad)."""
    ok = (F.col("close").isNotNull() & (F.col("close") > 0)
          & F.col("volume").isNotNull() & (F.col("volume") >= 0))
    return _select(bars, start_date, end_date).agg(
        *_profile_aggs(), F.avg(F.when(ok, F.lit(1.0)).otherwise(F.lit(0.0))).alias("data_quality"))


def bars_freshness(clean: DataFrame, as_of="2025-01-20", max_age_days: int = 1) -> DataFrame:
    """healthy up to `max_age_days` old, warning up to 3 days, else error; empty is error."""
    s = clean.agg(F.max("date").alias("latest_date"))
    age = F.datediff(_lit_date(as_of), F.col("latest_date"))
    status = (F.when(F.col("latest_date").isNull(), "error")
              .when(age <= max_age_days, "healthy").when(age <= 3, "warning").otherwise("error"))
    return s.select(status.alias("status"), "latest_date", age.cast("int").alias("days_old"))


def data_currency(clean: DataFrame, results: DataFrame | None, as_of="2025-01-20") -> DataFrame:
    """Whether prices (<= 2 days behind as_of) and results (<= 2 days behind as_of - 1) are current."""
    a = _lit_date(as_of)
    p = clean.select(F.max("date")).scalar()
    pb = F.datediff(a, p)
    if results is None:
        rb = F.lit(None).cast("int")
    else:
        rb = F.datediff(F.date_sub(a, 1), results.select(F.max("date")).scalar())
    one = clean.sparkSession.range(1)
    return one.select(pb.cast("int").alias("prices_days_behind"),
                      F.coalesce(pb <= 2, F.lit(False)).alias("prices_current"),
                      rb.cast("int").alias("results_days_behind"),
                      F.coalesce(rb <= 2, F.lit(False)).alias("results_current"))


def update_gate(results: DataFrame, target_date="2025-01-21", force_refresh: bool = False) -> DataFrame:
    """How much work a daily run needs: full refresh, export only, small or large update."""
    s = results.agg(F.max("date").alias("last_date"))
    behind = F.datediff(F.date_sub(_lit_date(target_date), 1), F.col("last_date"))
    action = (F.lit("full_refresh") if force_refresh else
              F.when(behind <= 0, "export_only").when(behind <= 5, "small_update").otherwise("large_update"))
    return s.select("last_date", behind.cast("int").alias("days_behind"), action.alias("action"))
