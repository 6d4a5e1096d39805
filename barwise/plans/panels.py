"""Shared inputs of the jobs: clean bars, the liquid panel, the factor and history panels.

Rows with all factors are ten times as wide as the bars they come from.  They are made anew from the bars for
each span of dates that a job reads, and only what it reads several times is written to the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.groups import unpacked
from barwise.operators.factors import by_day, factor_panel, forward_return
from barwise.operators.preprocess import (
    bounds_dict,
    clip_bounds_apply,
    clip_bounds_fit,
    complete_cases,
    finite_or_null,
    label_outlier_trim,
    label_spread,
    missing_share_filter,
    model_dataset,
    time_split,
    winsorize_by_date,
    winsorize_impute,
)
from barwise.operators.returns import attach_returns, daily_returns
from barwise.operators.screens import liquid_filter
from barwise.schema import FACTOR_COLUMNS, LABEL
from barwise.session import materialize
from barwise.sources.bars import bars_clean, read_bar_feed
from barwise.sources.universe import universe_load


@dataclass
class Inputs:
    """The landed tables of one data folder."""

    bar_feed: DataFrame
    bar_reloads: DataFrame
    symbol_list: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        d = data_dir.rstrip("/")
        return cls(read_bar_feed(spark, f"{d}/bar_feed.parquet"),
                   read_bar_feed(spark, f"{d}/bar_reloads.parquet"),
                   spark.read.parquet(f"{d}/symbol_list.parquet"))

    def universe(self) -> DataFrame:
        return universe_load(self.symbol_list)

    def clean(self, start_date=None, end_date=None, columns=None) -> DataFrame:
        """Clean bars; `columns` limits the value columns read and deduplicated."""
        return bars_clean(self.bar_feed, self.universe(), start_date, end_date, columns=columns)

    def clean_reloads(self, start_date=None, end_date=None) -> DataFrame:
        return bars_clean(self.bar_reloads, self.universe(), start_date, end_date)


# Bar columns the factor pass, the label and the history returns read.
FACTOR_INPUTS = ["high", "low", "close", "volume"]


def research_factor_panel(clean: DataFrame, persist: bool = True, factors=FACTOR_COLUMNS, before=None, since=None, keep=(),
                          pack: bool = False) -> DataFrame:
    """Factors and the 21-row label over the liquid panel, written to the shared folder if `persist`.

    Only `factors` are worked out, so a job that needs one factor does not pay for 58.  `before` and `since` leave
    out the rows from that date on and before it; `keep` are further columns of the bars to carry along.
    """
    fp = factor_panel(liquid_filter(clean), at_once=len(factors) > 10, factors=factors, before=before, since=since, keep=keep, pack=pack)
    return materialize(fp, "factors") if persist else fp


def prepared_panel(fp: DataFrame, factors=FACTOR_COLUMNS, grouped: bool = False, keep=()) -> DataFrame:
    """Labelled rows 2015-2025, non-finite to null, per-date winsorised and imputed, screened.

    They come date by date.  `grouped` factor panels already do.
    """
    return missing_share_filter(winsorize_impute(finite_or_null(model_dataset(fp, factors, keep=keep), factors), factors, grouped=grouped), factors)


def prepared_rows(clean: DataFrame, factors=FACTOR_COLUMNS, before=None, since=None, keep=(), pack: bool = False) -> DataFrame:
    """The prepared panel of clean bars, of the rows before or since a date.

    A date is prepared from its own rows, so leaving out other dates changes nothing.  The wide rows are moved
    once, by day, and not written: callers write what they make of them.  All factors of a row travel packed, and stay
    so with `pack`.
    """
    fp = research_factor_panel(clean, persist=False, factors=factors, before=before, since=since, keep=keep, pack=len(factors) > 10)
    rows = prepared_panel(fp, factors, by_day(factors), keep)
    return rows if pack else unpacked(rows, factors)


def stored_rows(clean: DataFrame, factors=FACTOR_COLUMNS) -> DataFrame | None:
    """The prepared rows of all dates, written once for jobs that read several spans of them; None if there are many factors.

    Rows with few factors are no wider than bars, so reading them back is cheaper than another pass over the bars.
    """
    return materialize(prepared_rows(clean, factors), "prepared") if len(factors) <= 10 else None


def labels_spread(clean: DataFrame, split_date) -> DataFrame:
    """The spread of the training and test labels.  It needs closes only, since preparation keeps every labelled row."""
    liquid = liquid_filter(clean)
    labels = model_dataset(liquid.withColumn(LABEL, forward_return(liquid)), factors=[])
    return materialize(label_spread(time_split(labels, split_date)), "label-spread")


def model_panels(clean: DataFrame, split_date="2020-01-01", factors=FACTOR_COLUMNS, with_test: bool = True, prepared: DataFrame | None = None):
    """The rows that models are fitted and judged on, from clean bars: (train, test, bounds).

    train: rows before the split after the label trim, a second per-date clip and complete cases, written to the
    shared folder.  bounds: the pooled clip bounds of these rows by factor.  test: rows since the split after the
    label trim, these bounds and complete cases, worked out where it is read.  Without `with_test` only train is made.
    `prepared` are the `stored_rows` of the bars, if the caller has them.
    """
    prepared, needed = stored_rows(clean, factors) if prepared is None else prepared, [LABEL, *factors]
    if prepared is None:
        spread = labels_spread(clean, split_date)
    else:
        spread = materialize(label_spread(time_split(prepared, split_date)), "label-spread")

    def kept(before=None, since=None) -> DataFrame:
        if prepared is None:
            rows = prepared_rows(clean, factors, before, since, pack=True)
        else:
            rows = prepared.filter(F.col("date") < F.lit(before).cast("date") if since is None else F.col("date") >= F.lit(since).cast("date"))
        rows = time_split(rows, split_date)
        # Clipping yields null only where the input is null, so complete cases are taken before the clip.
        return complete_cases(label_outlier_trim(rows, spread=spread), needed)

    train = materialize(unpacked(winsorize_by_date(kept(before=split_date), factors, grouped=prepared is None), factors), "train")
    if not with_test:
        return train, None, None
    bounds = bounds_dict(clip_bounds_fit(train, factors))
    return train, unpacked(clip_bounds_apply(kept(since=split_date), bounds, factors), factors), bounds


# Factors a score-only book needs.  Each factor is winsorised and imputed on its own and every
# factor is filled by the imputation, so a history row's completeness depends only on its label
# and return: the narrow panel gives the same rows and scores as the full one.
MOMENTUM_FACTORS = ["tech_mom_21d"]


def history_panel(clean: DataFrame, bounds, start="2021-01-01", factors=FACTOR_COLUMNS, prepared: DataFrame | None = None) -> DataFrame:
    """Complete prepared rows from `start`, as every history book and the ensemble score read them.

    Each row has its bar's daily return from the unscreened bars; rows without a return, label or
    factor are dropped, then the factors are clipped to the pooled training `bounds`.  `prepared` are the `stored_rows`
    of the bars, if the caller has them.
    """
    returns = daily_returns(clean, start_date=start)
    if prepared is None:
        bars = attach_returns(clean.select("ticker", "date", *FACTOR_INPUTS), returns)
        rows = prepared_rows(bars, factors, since=start, keep=["daily_return"], pack=True)
    else:
        rows = attach_returns(prepared.filter(F.col("date") >= F.lit(start).cast("date")), returns)
    return unpacked(clip_bounds_apply(complete_cases(rows, ["daily_return", LABEL, *factors]), bounds, factors), factors)
