"""Historical overlapping-slice books and their saved state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.portfolio import (
    Book,
    BookState,
    final_state,
    run_book,
    session_gates,
    slice_positions,
    slice_schedule,
    weight_labels,
)
from barwise.session import materialize


@dataclass
class BookSetup:
    schedule: DataFrame
    complete: DataFrame    # complete rows with a `score`
    positions: DataFrame


def book_setup(history: DataFrame, score: DataFrame | str = "tech_mom_21d", h: int = 21,
               min_names: int = 20) -> BookSetup:
    """Sessions, gates and the new positions of each active session of a history panel.

    `score` names a panel column, or is a (ticker, date, score) DataFrame joined onto the
    complete rows (as a model's predictions are).
    """
    schedule = materialize(slice_schedule(session_gates(history, min_names), h))
    if isinstance(score, str):
        complete = history.withColumn("score", F.col(score))
    else:
        complete = history.join(score.select("ticker", "date", F.col(score.columns[-1]).alias("score")),
                                 ["ticker", "date"], "left")
    active = schedule.filter("active").select("date")
    positions = slice_positions(complete.join(F.broadcast(active), "date", "left_semi"))
    return BookSetup(schedule, complete, positions)


def run_history_book(setup: BookSetup, h: int = 21) -> Book:
    returns = setup.complete.select("ticker", "date", "daily_return")
    return run_book(setup.schedule, materialize(setup.positions), returns, h)


def save_book(spark: SparkSession, book: Book, out_dir: str, h: int) -> BookState:
    """Write daily results, labelled weights and the final slice state (values, holdings,
    session index and h); returns the saved state read back from storage."""
    book.results.write.mode("overwrite").parquet(f"{out_dir}/daily_results")
    weight_labels(book.weights).write.mode("overwrite").parquet(f"{out_dir}/aggregate_weights")
    state = final_state(book, h)
    save_state(spark, state, f"{out_dir}/state")
    return load_state(spark, f"{out_dir}/state")


def save_state(spark: SparkSession, state: BookState, path: str) -> None:
    state.values.write.mode("overwrite").parquet(f"{path}/slice_values")
    state.holdings.write.mode("overwrite").parquet(f"{path}/slice_holdings")
    spark.createDataFrame([(state.last_idx, state.h, state.last_date)],
                          "session_idx long, h int, last_date date").write.mode(
        "overwrite").parquet(f"{path}/meta")


def load_state(spark: SparkSession, path: str) -> BookState:
    meta = spark.read.parquet(f"{path}/meta").first()
    return BookState(spark.read.parquet(f"{path}/slice_values"),
                     spark.read.parquet(f"{path}/slice_holdings"),
                     int(meta["session_idx"]), int(meta["h"]), meta["last_date"])
