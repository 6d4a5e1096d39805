"""Reports over a book's daily results and weights: exposures, performance and drawdowns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import div
from barwise.functions.sizing import broadcast_if_small

TRADING_DAYS = 252


def exposure_summary(weights: DataFrame, date=None) -> DataFrame:
    """One row for `date` (default: the latest): counts and exposures of the aggregate weights."""
    d = weights.select(F.max("date")).scalar() if date is None else F.lit(date).cast("date")
    w = F.col("aggregate_weight")
    day = weights.filter(F.col("date") == d)
    return day.groupBy("date").agg(
        F.count("*").alias("total_positions"),
        F.coalesce(F.sum(F.when(w > 0, w)), F.lit(0.0)).alias("long_exposure"),
        F.coalesce(F.sum(F.when(w < 0, w)), F.lit(0.0)).alias("short_exposure"),
        F.sum(w).alias("net_exposure"),
        F.sum(F.abs(w)).alias("gross_exposure"),
        F.max(F.abs(w)).alias("largest_position"),
        F.count(F.when(w > 0, 1)).alias("long_positions"),
        F.count(F.when(w < 0, 1)).alias("short_positions"))


def running_sum_drawdown(results: DataFrame, ret: str = "portfolio_return") -> DataFrame:
    """|min over days of the running sum of returns| (not peak to trough).

    The running sum is a window over one row per session.
    """
    run = F.sum(ret).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return results.select(run.alias("_cum")).agg(F.abs(F.min("_cum")).alias("max_drawdown"))


def performance_stats(results: DataFrame) -> DataFrame:
    """Statistics over unflagged days: mean, sd, Sharpe, annualised figures, win rate, drawdown."""
    ok = results.filter(~F.col("data_issue"))
    r = F.col("portfolio_return")
    stats = ok.agg(
        F.count("*").alias("n_days"),
        F.avg(r).alias("mean_daily_return"),
        F.stddev_samp(r).alias("daily_volatility"),
        F.avg((r > 0).cast("double")).alias("win_rate"),
        F.avg(F.col("n_positions").cast("double")).alias("avg_positions_per_day"))
    dd = running_sum_drawdown(ok)
    sharpe = div(F.col("mean_daily_return"), F.col("daily_volatility"))
    root = math.sqrt(TRADING_DAYS)
    out = stats.withColumn("max_drawdown", dd.select("max_drawdown").scalar())
    return out.select(
        "n_days", "mean_daily_return", "daily_volatility",
        sharpe.alias("daily_sharpe"),
        (F.col("mean_daily_return") * TRADING_DAYS).alias("annualized_return"),
        (F.col("daily_volatility") * root).alias("annualized_volatility"),
        (sharpe * root).alias("annualized_sharpe"),
        "win_rate", "max_drawdown", "avg_positions_per_day")


def peak_drawdown(results: DataFrame) -> DataFrame:
    """True peak-to-trough drawdown of the compounded value, with the dates of the worst pair.

    The start value 1 counts as a peak (with a null date).  Earliest dates win ties.
    """
    ok = results.filter(~F.col("data_issue"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    v = ok.select("date", F.product(F.lit(1.0) + F.col("portfolio_return")).over(w).alias("v"))
    v = v.withColumn("_prev_peak", F.coalesce(F.max("v").over(before), F.lit(1.0)))
    # The earliest date reaching the current peak is the latest strict new high so far.
    v = v.withColumn("peak", F.greatest(F.lit(1.0), F.max("v").over(w)))
    v = v.withColumn("peak_date", F.max(F.when(F.col("v") > F.col("_prev_peak"), F.col("date"))).over(w))
    v = v.withColumn("dd", (F.col("peak") - F.col("v")) / F.col("peak"))
    worst = v.select("dd", "peak_date", F.col("date").alias("trough_date"))
    start = ok.sparkSession.createDataFrame([(0.0,)], "dd double")
    row = (worst.unionByName(start, allowMissingColumns=True)
           .orderBy(F.col("dd").desc(), F.col("trough_date").asc_nulls_last()).limit(1))
    zero = F.col("dd") <= 0
    return row.select(F.greatest(F.col("dd"), F.lit(0.0)).alias("drawdown"),
                      F.when(~zero, F.col("peak_date")).alias("peak_date"),
                      F.when(~zero, F.col("trough_date")).alias("trough_date"))


def recent_performance(results: DataFrame, n: int = 30) -> DataFrame:
    """The last `n` result rows, flagged days included: annualised return, volatility, Sharpe."""
    last = results.orderBy(F.col("date").desc()).limit(n)
    r = F.col("portfolio_return")
    s = last.agg(F.count("*").alias("n_days"), F.avg(r).alias("_m"), F.stddev_samp(r).alias("_sd"))
    ann_r = F.col("_m") * TRADING_DAYS
    ann_v = F.col("_sd") * math.sqrt(TRADING_DAYS)
    sharpe = F.coalesce(div(ann_r, ann_v), F.lit(0.0))
    return s.select("n_days", ann_r.alias("annualized_return"), ann_v.alias("annualized_volatility"),
                    F.when(F.col("n_days") > 0, sharpe).alias("annualized_sharpe"))


def latest_weights(labelled: DataFrame) -> DataFrame:
    """Rows of the latest date ranked by absolute weight (ties by ticker)."""
    d = labelled.select(F.max("date")).scalar()
    day = labelled.filter(F.col("date") == d)
    w = Window.partitionBy("date").orderBy(F.abs(F.col("aggregate_weight")).desc(), F.col("ticker"))
    return day.withColumn("rank", F.row_number().over(w).cast("int"))


def history_append(old: DataFrame, new: DataFrame, key: str = "date") -> DataFrame:
    """Union by name (missing columns become null); on a repeated key the new row wins."""
    kept = old.join(new.select(key), key, "left_anti")
    return kept.unionByName(new, allowMissingColumns=True).select(
        *new.columns, *[c for c in old.columns if c not in new.columns])


def extension_stats(new_results: DataFrame, final_value) -> DataFrame:
    """Compounded return, sd (0 for one day), annualised Sharpe (0 if sd is 0), final value."""
    r = F.col("portfolio_return")
    s = new_results.agg(F.count("*").alias("n_days"),
                        (F.product(F.lit(1.0) + r) - 1).alias("extension_return"),
                        F.avg(r).alias("_m"), F.stddev_samp(r).alias("_sd"))
    vol = F.when(F.col("n_days") == 1, F.lit(0.0)).otherwise(F.col("_sd"))
    sharpe = F.when(vol > 0, F.col("_m") / vol * math.sqrt(TRADING_DAYS)).otherwise(F.lit(0.0))
    has = F.col("n_days") > 0
    fv = final_value if final_value is not None else F.lit(None).cast("double")
    return s.select("n_days", F.when(has, F.col("extension_return")).alias("extension_return"),
                    F.when(has, vol).alias("volatility"), F.when(has, sharpe).alias("sharpe"),
                    F.when(has, fv).cast("double").alias("final_value"))


def factor_ic_report(panel: DataFrame, factors, label: str, min_names: int = 20) -> DataFrame:
    """Rank correlation of each factor with the label per date, summarised over dates.

    A date counts for a factor with at least `min_names` rows that have both values, unless one of
    them is equal on all rows.  Tied values share their average rank.  A group is one day's names.
    """
    factors = list(factors)

    def daily(day: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for f in factors:
            both = day.loc[day[f].notna(), [f, label]]
            if len(both) >= min_names and both[f].nunique() > 1 and both[label].nunique() > 1:
                x, y = both[f].rank().to_numpy(), both[label].rank().to_numpy()
                rows.append((f, float(np.corrcoef(x, y)[0, 1])))
        return pd.DataFrame(rows, columns=["factor", "ic"])

    labelled = panel.filter(F.col(label).isNotNull()).select("date", label, *factors)
    ics = labelled.groupBy("date").applyInPandas(daily, "factor string, ic double")
    names = panel.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    stats = ics.groupBy("factor").agg(
        F.count("*").alias("n_dates"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("ic_sd"),
        F.avg((F.col("ic") > 1e-9).cast("double")).alias("hit_rate"))
    return names.join(stats, "factor", "left").select(
        "factor", F.coalesce("n_dates", F.lit(0)).cast("long").alias("n_dates"), "mean_ic", "ic_sd",
        F.when(F.col("ic_sd") != 0, F.col("mean_ic") / F.col("ic_sd")).alias("ic_ir"), "hit_rate")


def book_reconciliation(priced: DataFrame, results: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """What exported weights earned on their next session, against what the book reported for it.

    `priced` are the rows of `weights_with_returns`.  Differences are reported, not repaired: the book counts 0
    for names without a usable row that day, and for every name on a gated session.
    """
    earned = lambda ret: F.sum(F.col("aggregate_weight") * F.coalesce(F.col(ret), F.lit(0.0)))
    days = priced.groupBy("weight_date", "return_date").agg(
        F.count("*").alias("n_positions"), F.count("adjusted_return").alias("n_priced"),
        earned("daily_return").alias("realised_close_return"), earned("adjusted_return").alias("realised_adjusted_return"))
    book = results.select(F.col("date").alias("return_date"), F.col("portfolio_return").alias("book_return"))
    same = F.abs(F.col("realised_close_return") - F.col("book_return")) <= tolerance
    return days.join(book, "return_date", "left").select(
        "weight_date", "return_date", "n_positions", "n_priced", "realised_close_return", "realised_adjusted_return",
        "book_return", same.alias("reconciled"))


def restatement_report(old_results: DataFrame, old_weights: DataFrame, new_results: DataFrame, new_weights: DataFrame,
                       tolerance: float = 1e-9) -> DataFrame:
    """How two runs of a book differ: both returns of each date, and how many weights changed."""
    side = lambda df, value, name: df.select("date", *(["ticker"] if "ticker" in df.columns else []), F.col(value).alias(name))
    both = side(old_weights, "aggregate_weight", "old").join(side(new_weights, "aggregate_weight", "new"), ["date", "ticker"], "full_outer")
    moved = F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))) > tolerance
    changed = both.where(moved).groupBy("date").agg(F.count("*").alias("n"))
    days = side(old_results, "portfolio_return", "old_return").join(side(new_results, "portfolio_return", "new_return"), "date", "full_outer")
    return days.join(changed, "date", "left").select("date", "old_return", "new_return", F.coalesce("n", F.lit(0)).cast("long").alias("n_changed_weights"))


def corporate_action_gains(weights: DataFrame, adjusted: DataFrame, sessions: DataFrame) -> DataFrame:
    """Gains and losses that close returns show where a split or dividend only moved the price.

    `adjusted` are the rows of `rebuild_adjusted`, `sessions` those of `trading_calendar`.  Weights earn on the session after
    their date.  Few bars have an event before them, so only these meet the weights.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    was = lambda c: F.lag(c).over(w)
    moves = adjusted.select("ticker", "date", (F.col("close") / was("close") - 1).alias("close_return"),
                            (F.col("adj_close") / was("adj_close") - 1).alias("true_return"),
                            (F.abs(F.col("adj_factor") / was("adj_factor") - 1) > 1e-9).alias("event")).where("event")
    following = sessions.select(F.col("date").alias("weight_date"), F.lead("date").over(Window.orderBy("date")).alias("date"))
    moves = broadcast_if_small(moves.join(broadcast_if_small(following), "date"))
    held = weights.select(F.col("date").alias("weight_date"), "ticker", "aggregate_weight").join(moves, ["weight_date", "ticker"])
    return held.select("weight_date", "date", "ticker", "aggregate_weight", "close_return", "true_return",
                       (F.col("aggregate_weight") * (F.col("close_return") - F.col("true_return"))).alias("false_gain"))


def delayed_execution(weights: DataFrame, sessions: DataFrame, returns: DataFrame, results: DataFrame, cost: float = 0.001) -> DataFrame:
    """What the book earns when its weights are traded one session late, and after trading costs.

    Weights of a date are traded at the close of the next session and earn from the one after, until others
    replace them.  `cost` is charged for each unit of weight traded.
    """
    sessions = sessions.select("date", "session_idx")
    dated = weights.select("date").distinct().join(sessions, "date")
    start = F.col("session_idx") + 2
    end = F.coalesce(F.lead("session_idx").over(Window.orderBy("session_idx")) + 1, start)
    spans = broadcast_if_small(dated.select("date", start.alias("start"), end.alias("end")))
    held = weights.select("date", "ticker", "aggregate_weight").join(spans, "date")
    held = held.select("ticker", F.col("aggregate_weight").alias("w"), "start", "end", F.explode(F.sequence("start", "end")).alias("session_idx"))
    days = spans.select(F.explode(F.sequence("start", "end")).alias("session_idx")).join(sessions, "session_idx")
    moved = returns.join(broadcast_if_small(sessions), "date").select("session_idx", "ticker", "daily_return")
    earned = held.join(moved, ["session_idx", "ticker"], "left").groupBy("session_idx").agg(
        F.sum(F.col("w") * F.coalesce("daily_return", F.lit(0.0))).alias("gross_return"))
    # A holding is bought where it starts and sold after it ends; what stays the same cancels out.
    trades = held.where("session_idx = start").select("ticker", F.col("start").alias("session_idx"), "w").unionByName(
        held.where("session_idx = end").select("ticker", (F.col("end") + 1).alias("session_idx"), (-F.col("w")).alias("w")))
    turnover = trades.groupBy("session_idx", "ticker").agg(F.sum("w").alias("w")).groupBy("session_idx").agg(F.sum(F.abs("w")).alias("turnover"))
    out = days.join(earned, "session_idx", "left").join(turnover, "session_idx", "left").fillna(0.0, ["gross_return", "turnover"])
    book = results.select("date", F.col("portfolio_return").alias("book_return"))
    return out.join(book, "date", "left").select("date", "gross_return", "turnover",
                                                 (F.col("gross_return") - cost * F.col("turnover")).alias("net_return"), "book_return")
