"""The overlapping-slice long/short book as joins, aggregates and windows over all sessions.

Positions depend on scores only, never on portfolio value, so the day-by-day simulation has a
closed form:

1. Number all sessions i = 1..n; session i rebalances slice (i - 1) mod h + 1 and is active or
   gated by its row count.  A gated session still uses up its turn.
2. Positions formed on an active session f stay in their slice until the slice's next active
   session `nxt` (or the end).  They are reported on f <= i < nxt and earn on f < i <= nxt.
3. R(i, s) = sum(weight * return), zero on gated sessions and for empty slices.
4. V(i, s) = V0(s) * running product of (1 + R); total(i) = sum over s; the portfolio return is
   total(i) / total(i - 1) - 1.
5. Aggregate weights are sum over s of V(i, s) / total(i) * weight over reported holdings.

Per-slice and per-session tables have one row per (session, slice): they are small and are
broadcast after a size check.  The holdings expansion is the only table that grows with names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.sizing import broadcast_if_small
from barwise.operators.factors import prediction_deciles
from barwise.session import materialize

WEIGHT_EPS = 1e-10
# Sessions whose returns are joined to holdings together.
SESSION_BLOCK = 32


def session_gates(rows: DataFrame, min_names: int = 20, complete_cols=()) -> DataFrame:
    """(date, n_rows, active): n_rows counts the session's complete rows."""
    ok = F.lit(True)
    for c in complete_cols:
        ok = ok & F.col(c).isNotNull()
    g = rows.groupBy("date").agg(F.count(F.when(ok, 1)).alias("n_rows"))
    return g.withColumn("active", F.col("n_rows") >= F.lit(min_names))


def slice_schedule(gates: DataFrame, h: int = 21, base_idx: int = 0) -> DataFrame:
    """Number sessions from base_idx + 1 and assign slices in strict rotation.

    One row per session: the numbering window runs over a calendar-sized table.
    """
    idx = (F.row_number().over(Window.orderBy("date")) + F.lit(base_idx)).cast("long")
    out = gates.withColumn("session_idx", idx)
    return out.withColumn("slice", (F.pmod(F.col("session_idx") - 1, F.lit(h)) + 1).cast("int"))


def slice_positions(scored: DataFrame, score: str = "score") -> DataFrame:
    """Top decile shares +0.5 equally, bottom decile shares -0.5 equally, per date."""
    d = prediction_deciles(scored, score).filter(F.col("decile").isin(1, 10))
    n = F.count("*").over(Window.partitionBy("date", "decile"))
    w = F.when(F.col("decile") == 10, F.lit(0.5) / n).otherwise(F.lit(-0.5) / n)
    return d.select("date", "ticker", w.alias("weight"))


@dataclass
class BookState:
    """Saved state of a book: slice values and holdings after session `last_idx`."""

    values: DataFrame    # (slice, value)
    holdings: DataFrame  # (slice, ticker, weight, formed_date)
    last_idx: int
    h: int
    last_date: object = None


@dataclass
class Book:
    schedule: DataFrame        # (date, session_idx, slice, n_rows, active)
    positions: DataFrame       # (date, ticker, weight) on active sessions
    holdings: DataFrame        # (date, slice, ticker, weight, formed_date)
    slice_returns: DataFrame   # (date, slice, slice_return)
    slice_values: DataFrame    # (date, slice, value)
    results: DataFrame         # (date, portfolio_return, rebalanced_slice, n_positions, data_issue)
    weights: DataFrame         # (date, ticker, aggregate_weight)


def run_book(schedule: DataFrame, positions: DataFrame, returns: DataFrame, h: int = 21,
             seed: BookState | None = None) -> Book:
    """Account for the book over `schedule` (from `slice_schedule`).

    positions: (date, ticker, weight) formed on active sessions.  returns: (ticker, date,
    daily_return) used to book each held name; a missing return counts as 0.  `seed` continues
    a saved book: its values start the compounding and its holdings stay in force until each
    slice's first new active session.
    """
    spark = schedule.sparkSession
    sched = broadcast_if_small(schedule.select("date", "session_idx", "slice", "active"))
    last_idx = schedule.agg(F.max("session_idx")).scalar()

    new_pos = (positions.join(sched.filter("active"), "date")
               .select("slice", F.col("session_idx").alias("f_idx"),
                       F.col("date").alias("formed_date"), "ticker", "weight"))
    rebal = sched.filter("active").select("slice", F.col("session_idx").alias("f_idx"))
    if seed is not None:
        base = F.lit(seed.last_idx).cast("long")
        seed_pos = seed.holdings.select("slice", base.alias("f_idx"), "formed_date", "ticker", "weight")
        new_pos = new_pos.unionByName(seed_pos)
        rebal = rebal.unionByName(seed.holdings.select("slice").distinct().withColumn("f_idx", base))
    first_idx = schedule.agg(F.min("session_idx")).scalar()
    nxt = F.lead("f_idx").over(Window.partitionBy("slice").orderBy("f_idx"))
    spans = broadcast_if_small(rebal.withColumn("nxt", nxt))
    pos = new_pos.join(spans, ["slice", "f_idx"])
    rep_lo = F.greatest(F.col("f_idx"), first_idx)
    rep_hi = F.coalesce(F.col("nxt") - 1, last_idx)
    earn_lo = F.col("f_idx") + 1
    earn_hi = F.coalesce(F.col("nxt"), last_idx)
    reported = (pos.filter(rep_lo <= rep_hi)
                .withColumn("session_idx", F.explode(F.sequence(rep_lo, rep_hi)))
                .select("session_idx", "slice", "ticker", "weight", "formed_date"))
    # Holdings meet the returns of a block of sessions at once, so that a position moves once or twice and not for every
    # session it earns on.  A session without a return adds nothing.
    block = lambda idx: F.floor(idx / F.lit(SESSION_BLOCK))
    earning = (pos.filter(earn_lo <= earn_hi)
               .select("slice", "ticker", "weight", earn_lo.alias("_lo"), earn_hi.alias("_hi"),
                       F.explode(F.sequence(block(earn_lo), block(earn_hi))).alias("_block")))
    rets = (returns.join(sched, "date").groupBy("ticker", block(F.col("session_idx")).alias("_block"))
            .agg(F.collect_list(F.struct("session_idx", "daily_return")).alias("_returns")))
    booked = (earning.join(rets, ["ticker", "_block"])
              .select("slice", "weight", "_lo", "_hi", F.inline("_returns"))
              .filter(F.col("session_idx").between(F.col("_lo"), F.col("_hi")))
              .groupBy("session_idx", "slice")
              .agg(F.sum(F.col("weight") * F.coalesce(F.col("daily_return"), F.lit(0.0))).alias("_r")))
    grid = sched.select("date", "session_idx", "active",
                        F.explode(F.sequence(F.lit(1), F.lit(h))).alias("slice"))
    # One row per session and slice: written, since values, results and weights all read it, and it takes the widest join.
    r = (grid.join(booked, ["session_idx", "slice"], "left")
         .withColumn("slice_return",
                     F.when(F.col("active"), F.coalesce(F.col("_r"), F.lit(0.0))).otherwise(F.lit(0.0))))
    r = materialize(r.drop("_r"), "slice-returns")
    if seed is not None:
        v0 = seed.values.select("slice", F.col("value").alias("_v0"))
    else:
        v0 = spark.range(1, h + 1).select(F.col("id").cast("int").alias("slice"),
                                          F.lit(1.0 / h).alias("_v0"))
    running = Window.partitionBy("slice").orderBy("session_idx").rowsBetween(Window.unboundedPreceding, 0)
    values = (r.join(F.broadcast(v0), "slice", "left")
              .withColumn("value", F.coalesce(F.col("_v0"), F.lit(0.0))
                          * F.product(F.lit(1.0) + F.col("slice_return")).over(running)))
    values = values.select("date", "session_idx", "slice", "slice_return", "value")
    total0 = v0.agg(F.sum("_v0")).scalar()
    totals = values.groupBy("date", "session_idx").agg(F.sum("value").alias("total"))
    prev = F.coalesce(F.lag("total").over(Window.orderBy("session_idx")), total0)
    totals = totals.withColumn("portfolio_return", F.col("total") / prev - 1)

    n_pos = (positions.join(sched.filter("active").select("date"), "date", "left_semi")
             .groupBy("date").agg(F.count("*").alias("_np")))
    results = (schedule.join(totals.select("date", "portfolio_return"), "date")
               .join(n_pos, "date", "left")
               .select("date", F.when(F.col("active"), F.col("portfolio_return")).otherwise(F.lit(0.0)).alias("portfolio_return"),
                       F.col("slice").alias("rebalanced_slice"),
                       F.when(F.col("active"), F.coalesce(F.col("_np"), F.lit(0))).otherwise(F.lit(0))
                       .cast("long").alias("n_positions"),
                       (~F.col("active")).alias("data_issue")))

    share = broadcast_if_small(values.join(totals.select("session_idx", "total"), "session_idx")
                               .select("session_idx", "slice", "date",
                                       (F.col("value") / F.col("total")).alias("_share")))
    active_idx = sched.filter("active").select("session_idx")
    weights = (reported.join(F.broadcast(active_idx), "session_idx", "left_semi")
               .join(share, ["session_idx", "slice"])
               .groupBy("date", "ticker").agg(F.sum(F.col("_share") * F.col("weight")).alias("aggregate_weight"))
               .filter(F.abs(F.col("aggregate_weight")) > WEIGHT_EPS))
    holdings = (reported.join(sched.select("session_idx", "date"), "session_idx")
                .select("date", "slice", "ticker", "weight", "formed_date"))
    return Book(
        schedule=schedule,
        positions=positions,
        holdings=holdings,
        slice_returns=values.select("date", "slice", "slice_return"),
        slice_values=values.select("date", "slice", "value"),
        results=results,
        weights=weights,
    )


def final_state(book: Book, h: int) -> BookState:
    """Slice values and holdings after the book's last session."""
    last = book.schedule.agg(F.max("session_idx").alias("i"), F.max("date").alias("d")).first()
    values = book.slice_values.filter(F.col("date") == F.lit(last["d"])).select("slice", "value")
    holdings = book.holdings.filter(F.col("date") == F.lit(last["d"])).select(
        "slice", "ticker", "weight", "formed_date")
    return BookState(values, holdings, int(last["i"]), h, last["d"])


def weight_labels(weights: DataFrame, col: str = "aggregate_weight") -> DataFrame:
    """Side and size band of each weight (lower bounds inclusive)."""
    w = F.col(col)
    side = F.when(w > 0, "Long").when(w < 0, "Short").otherwise("Neutral")
    a = F.abs(w)
    band = (F.when(a >= 0.05, "Large (≥5%)").when(a >= 0.02, "Medium (2-5%)")
            .when(a >= 0.01, "Small (1-2%)").otherwise("Tiny (<1%)"))
    return weights.withColumns({"long_short": side, "weight_magnitude": band})
