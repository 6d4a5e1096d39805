"""End-of-day jobs: ingest new bars, extend the book from saved state, export, save, check.

State is a set of small Parquet tables (slice values, holdings, session index, h, last date)
written as numbered versions under one root.  A version counts only once its row is appended
to the commit log, which happens after all of its files are written; readers take the highest
committed version, else the write-once baseline.  A failed run leaves no half-written state.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barwise.operators import model as M
from barwise.operators import quality as Q
from barwise.operators.portfolio import (
    BookState,
    final_state,
    run_book,
    slice_positions,
    slice_schedule,
    weight_labels,
)
from barwise.operators.preprocess import live_preprocess
from barwise.operators.reports import history_append
from barwise.operators.returns import session_returns
from barwise.plans import backtest as BT
from barwise.plans import live as L
from barwise.session import materialize
from barwise.sources import store as S
from barwise.sources.bars import bars_clean, trading_calendar


INGEST_STEPS = ["update_range", "write", "coverage", "quality"]


def eod_ingest(spark: SparkSession, store: str, new_feed: DataFrame, universe: DataFrame,
               as_of, force_full_refresh: bool = False) -> DataFrame:
    """Load the dates after the stored watermark from a new delivery and check quality.

    Returns one row per step: (step, ok, detail).  Batch rows on or before the watermark
    (corrections) are ignored; a run with the same as_of changes no prices.

    Two tables beside the store keep a record of all runs, told apart by `run_id`: `<store>-steps`
    has the steps, with the one that failed last, and `<store>-coverage` what each symbol delivered.
    """
    run_id, steps = uuid.uuid4().hex, []
    try:
        _ingest(spark, store, new_feed, universe, as_of, force_full_refresh, run_id, steps)
    except Exception as e:
        steps.append((INGEST_STEPS[len(steps)], False, f"{type(e).__name__}: {e}"))
        _record(_steps(spark, steps), f"{store.rstrip('/')}-steps", run_id, as_of)
        raise
    _record(_steps(spark, steps), f"{store.rstrip('/')}-steps", run_id, as_of)
    return _steps(spark, steps)


def _record(rows: DataFrame, path: str, run_id: str, as_of) -> None:
    """Add the rows of one run to a table."""
    rows.select(F.lit(run_id).alias("run_id"), F.lit(as_of).cast("date").alias("as_of"), "*").write.mode("append").parquet(path)


def _ingest(spark, store, new_feed, universe, as_of, force_full_refresh, run_id, steps: list) -> None:
    """Take the steps of `eod_ingest`, and add each to `steps` once it is done."""
    stored = S.read_price_table(spark, store)
    rng = S.update_range(S.ingest_watermark(stored), as_of, force_full_refresh).first()
    steps.append(("update_range", True, f"needed={rng['needed']} {rng['start_date']}..{rng['end_date']}"))
    if not rng["needed"]:
        steps.append(("write", True, "store current, nothing written"))
        return
    batch = bars_clean(new_feed, universe, rng["start_date"], rng["end_date"])
    n = S.replace_range_in_store(spark, store, batch, rng["start_date"], rng["end_date"])
    steps.append(("write", True, f"{n} rows in range after write"))
    path = f"{store.rstrip('/')}-coverage"
    _record(S.symbol_coverage(batch, universe), path, run_id, as_of)
    cov = (spark.read.parquet(path).filter(F.col("run_id") == run_id)
           .agg(F.count_if("has_rows").alias("with_rows"), F.count("*").alias("symbols")).first())
    steps.append(("coverage", True, f"{cov['with_rows']} of {cov['symbols']} symbols delivered bars"))
    verdict = Q.bars_quality_verdict(S.read_price_table(spark, store), rng["start_date"], rng["end_date"]).first()
    steps.append(("quality", verdict["status"] == "healthy", verdict["summary"]))


def backfill(spark: SparkSession, store: str, refetch: DataFrame, universe: DataFrame,
             start_date, end_date) -> DataFrame:
    """Replace a past range from a manual refetch (an empty refetch deletes the range)."""
    batch = bars_clean(refetch, universe, start_date, end_date)
    n = S.replace_range_in_store(spark, store, batch, start_date, end_date, delete_when_empty=True)
    verdict = Q.bars_quality_verdict(S.read_price_table(spark, store), start_date, end_date).first()
    return _steps(spark, [("write", True, f"{n} rows in range after write"),
                          ("quality", verdict["status"] == "healthy", verdict["summary"])])


def _steps(spark, rows) -> DataFrame:
    return spark.createDataFrame([(s, bool(ok), str(d)) for s, ok, d in rows],
                                 "step string, ok boolean, detail string")


@dataclass
class Extension:
    results: DataFrame
    weights: DataFrame
    positions: DataFrame
    state: BookState
    final_value: float | None


def extend_book(spark: SparkSession, clean: DataFrame, state: BookState, bounds: dict, target_date,
                basis: str = "adjusted", out_dir: str | None = None, scorer: M.LinearFit | None = None,
                min_names: int = 20) -> Extension:
    """Continue a saved book over the sessions after its last date up to target_date - 1.

    The rotation continues from the saved session index; positions come from the live panel
    (tech_mom_21d, or `scorer`'s predictions); gates use the live rules; returns are session
    returns on `basis`.  Factors always use close.
    """
    cal = trading_calendar(clean, basis)
    end = F.date_sub(F.lit(target_date).cast("date"), 1)
    new = cal.filter((F.col("date") > F.lit(state.last_date).cast("date")) & (F.col("date") <= end))
    new = materialize(new.select("date"))
    # Only the factors that the score reads; the optimizer drops the windows of the others.
    factors = ["tech_mom_21d"] if scorer is None else list(scorer.coef)
    raw = materialize(L.live_factors(clean, new, basis, factors=factors))
    prepared = materialize(live_preprocess(raw, bounds, factors))
    gates = L.live_gates(clean, new, raw, prepared, basis, min_factor_rows=min_names)
    schedule = materialize(slice_schedule(gates, state.h, state.last_idx))
    if scorer is None:
        scored = prepared.withColumn("score", F.col("tech_mom_21d"))
    else:
        scored = prepared.withColumn("score", M.predict(scorer))
    active = schedule.filter("active").select("date")
    positions = slice_positions(scored.join(F.broadcast(active), "date", "left_semi"))
    rets = session_returns(clean, basis)
    rets = rets.select("ticker", "date", F.col(rets.columns[-1]).alias("daily_return"))
    book = run_book(schedule, materialize(positions), rets, state.h, seed=state)
    results = materialize(book.results)
    weights = materialize(book.weights)
    n_new = results.count()
    if n_new == 0:
        return Extension(results, weights, positions.withColumn("predicted_return", F.lit(None).cast("double")),
                         state, None)
    new_state = final_state(book, state.h)
    if out_dir is not None:
        results.write.mode("overwrite").parquet(f"{out_dir}/daily_results")
        weight_labels(weights).write.mode("overwrite").parquet(f"{out_dir}/aggregate_weights")
        BT.save_state(spark, new_state, f"{out_dir}/state")
        new_state = BT.load_state(spark, f"{out_dir}/state")
    final_value = new_state.values.agg(F.sum("value")).first()[0]
    pos = positions.join(scored.select("ticker", "date", F.col("score").alias("predicted_return")),
                         ["ticker", "date"])
    return Extension(results, weights, pos.select("date", "ticker", "predicted_return", "weight"),
                     new_state, final_value)


# ------------------------------------------------------------------ versioned state

def _commit_log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/commits")
    except AnalysisException:
        return None


def write_baseline(spark: SparkSession, state: BookState, results: DataFrame, weights: DataFrame, root: str) -> None:
    """Write the baseline state once; an existing committed baseline is left untouched."""
    log = _commit_log(spark, root)
    if log is not None and log.filter(F.col("version") == 0).count() > 0:
        return
    BT.save_state(spark, state, f"{root}/v0/state")
    results.write.mode("overwrite").parquet(f"{root}/v0/daily_results")
    weights.write.mode("overwrite").parquet(f"{root}/v0/aggregate_weights")
    _append_commit(spark, root, 0, state)


def _append_commit(spark, root, version: int, state: BookState, parent: int | None = None) -> None:
    row = [(version, state.last_idx, state.last_date, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), parent)]
    spark.createDataFrame(row, "version int, session_idx long, last_date date, committed_at timestamp, parent int") \
        .write.mode("append").parquet(f"{root}/commits")


def load_latest_state(spark: SparkSession, root: str):
    """The highest committed version's state, or None when nothing is committed."""
    log = _commit_log(spark, root)
    if log is None:
        return None, None
    v = log.agg(F.max("version")).first()[0]
    if v is None:
        return None, None
    return BT.load_state(spark, f"{root}/v{v}/state"), int(v)


def load_history(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/v{version}/daily_results")


def load_weights(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/v{version}/aggregate_weights")


def version_before(spark: SparkSession, root: str, date) -> int:
    """The version to replay from when bars of `date` change: the last one that had not booked that session.

    Only the line of versions that the newest one continues is searched; others were restated themselves.  Where
    all of them booked the session, it is the first of the line.  The log has one row for each committed run.
    """
    log = {r["version"]: r for r in _commit_log(spark, root).collect()}
    version = max(log)
    while log[version]["parent"] is not None and log[version]["last_date"] >= date:
        version = log[version]["parent"]
    return version


def commit_extension(spark: SparkSession, ext: Extension, root: str, version: int) -> int:
    """Commit an extended book with its results and weights added to those of `version`.

    Without a new session nothing is written, and `version` stays the latest.
    """
    if ext.results.isEmpty():
        return version
    results = history_append(load_history(spark, root, version), ext.results)
    weights = load_weights(spark, root, version).unionByName(weight_labels(ext.weights))
    return commit_state(spark, ext.state, results, weights, root, version)


def commit_state(spark: SparkSession, state: BookState, history: DataFrame, weights: DataFrame, root: str,
                 parent: int | None = None) -> int:
    """Write a new version (state, full history of results and of weights) and commit it last.

    `parent` is the version that it continues, by default the latest.
    """
    _, v = load_latest_state(spark, root)
    nv = 0 if v is None else v + 1
    BT.save_state(spark, state, f"{root}/v{nv}/state")
    history.write.mode("overwrite").parquet(f"{root}/v{nv}/daily_results")
    weights.write.mode("overwrite").parquet(f"{root}/v{nv}/aggregate_weights")
    _append_commit(spark, root, nv, state, v if parent is None else parent)
    return nv


def state_versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/commits").drop("parent").orderBy("version")


# ------------------------------------------------------------------ late bars

def merge_late_bars(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge a delivery into the stored prices, after noting the first date that it changes.

    The note comes first: should the run end in between, the next one still knows what to restate.
    """
    start = batch.agg(F.min("date")).first()[0]
    if start is None:
        return
    first = S.earliest_change(S.read_price_table(spark, store, start), batch)
    if first is not None:
        _note(spark, store, "late", uuid.uuid4().hex, first)
        S.upsert_into_store(spark, store, batch)


def _note(spark: SparkSession, store: str, kind: str, change: str, first_date=None) -> None:
    spark.createDataFrame([(kind, change, first_date)], "kind string, change string, first_date date") \
        .write.mode("append").parquet(f"{store.rstrip('/')}-changes")


def unbooked_changes(spark: SparkSession, store: str) -> tuple[list, object]:
    """The changes of stored prices that no book has taken up, and the first date of all (None if there are none)."""
    try:
        notes = spark.read.parquet(f"{store.rstrip('/')}-changes").collect()
    except AnalysisException:
        return [], None
    booked = {n["change"] for n in notes if n["kind"] == "booked"}
    late = [n for n in notes if n["kind"] == "late" and n["change"] not in booked]
    return [n["change"] for n in late], min((n["first_date"] for n in late), default=None)


def continue_book(spark: SparkSession, store: str, root: str, scorer: M.LinearFit, bounds: dict, target_date,
                  basis: str = "adjusted", min_names: int = 20) -> tuple[Extension, int, int]:
    """Extend the saved book to the day before `target_date`, and restate sessions whose bars came late.

    The book is replayed from the last version before the earliest changed bar, over the prices as they are
    now.  A session whose bars come in several deliveries is so booked as if they had come in one.  Earlier
    versions stay as they were.  Returns the extension, the version it continues and the one it is committed as.
    """
    changes, since = unbooked_changes(spark, store)
    _, version = load_latest_state(spark, root)
    if since is not None:
        version = version_before(spark, root, since)
    ext = extend_book(spark, S.read_price_table(spark, store), BT.load_state(spark, f"{root}/v{version}/state"), bounds,
                      target_date, basis, f"{root}/extensions/{uuid.uuid4().hex}", scorer, min_names)
    committed = commit_extension(spark, ext, root, version)
    for change in changes:
        _note(spark, store, "booked", change)
    return ext, version, committed


# ------------------------------------------------------------------ the daily job

def extend_on_each_basis(spark: SparkSession, store: str, root: str, scorer: M.LinearFit, bounds: dict, target_date,
                         min_names: int = 20) -> DataFrame:
    """Continue the latest saved book once with adjusted and once with close returns, each from the same state.

    Both are committed as new versions of it; `<root>/steps` tells which is which, or what failed.
    """
    state, version = load_latest_state(spark, root)
    clean, out = S.read_price_table(spark, store), None
    for basis in ("adjusted", "close"):
        try:
            ext = extend_book(spark, clean, state, bounds, target_date, basis, f"{root}/extensions/{uuid.uuid4().hex}", scorer, min_names)
            step = (basis, True, f"version {commit_extension(spark, ext, root, version)}")
        except Exception as e:
            _steps(spark, [(basis, False, f"{type(e).__name__}: {e}")]).write.mode("append").parquet(f"{root}/steps")
            raise
        _steps(spark, [step]).write.mode("append").parquet(f"{root}/steps")
        rows = ext.results.select(F.lit(basis).alias("basis"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def start_book(spark: SparkSession, clean: DataFrame, root: str, score: str = "ensemble", h: int = 21, min_names: int = 20,
               split_date="2020-01-01", history_start="2021-01-01") -> None:
    """Fit and freeze the model, book the history with it, and save both as what later runs continue.

    `score` is "ensemble", the blend of the three fitted models, or "momentum", which needs a clip bound only.
    """
    from barwise.plans.panels import MOMENTUM_FACTORS, history_panel, model_panels, stored_rows
    from barwise.plans.research import MOMENTUM, load_model, save_model, train_models
    from barwise.schema import FACTOR_COLUMNS

    if score == "ensemble":
        factors, prepared = FACTOR_COLUMNS, None
        r = train_models(clean, split_date)
        save_model(spark, r.fits, r.weights, r.bounds, f"{root}/model", r.ics)
    else:
        factors = MOMENTUM_FACTORS
        prepared = stored_rows(clean, factors)
        bounds = model_panels(clean, split_date, factors, prepared=prepared)[2]
        save_model(spark, [MOMENTUM], {"momentum": 1.0}, bounds, f"{root}/model")
    scorer, bounds = load_model(spark, f"{root}/model")
    hist = history_panel(clean, bounds, history_start, factors, prepared)
    scored = materialize(M.ensemble_score(hist, scorer, factors, keep=["daily_return"]), "history")
    book = BT.run_history_book(BT.book_setup(scored, "predicted_return", h, min_names), h)
    write_baseline(spark, final_state(book, h), book.results, weight_labels(book.weights), root)


def daily_update(spark: SparkSession, inputs, root: str, target_date, as_of, h: int = 21,
                 min_names: int = 20, split_date="2020-01-01", history_start="2021-01-01",
                 new_feed: DataFrame | None = None, merge_late: bool = False, score: str = "ensemble",
                 basis: str = "adjusted", force_full_refresh: bool = False) -> DataFrame:
    """Ingest, restore, extend, export, save and check; one row per step with its outcome.

    The first run fits the model and books the history; later ones only load them.  New bars are those after
    the stored ones.  With `merge_late` or `force_full_refresh` all of a delivery is merged by ticker and date,
    and sessions that were booked without some of it are restated.

    A failing step stops the run and is reported; state is committed only after the extension succeeded.
    """
    from barwise.plans.research import load_model
    from barwise.sources.export import export_validation_parquet, export_weights_csv
    from barwise.operators.returns import weights_with_returns

    steps = []
    store = f"{root}/prices"
    state_root = f"{root}/state"
    try:
        if _commit_log(spark, state_root) is None:
            S.write_price_table(inputs.clean(), store)
            start_book(spark, S.read_price_table(spark, store), state_root, score, h, min_names, split_date, history_start)
            steps.append(("start", True, f"history booked with the {score} score"))
        feed = inputs.bar_reloads if new_feed is None else new_feed
        if merge_late or force_full_refresh:
            batch = materialize(bars_clean(feed, inputs.universe(), None, as_of))
            merge_late_bars(spark, store, batch)
            steps.append(("ingest:merge", True, f"{batch.count()} bars merged"))
        else:
            ing = eod_ingest(spark, store, feed, inputs.universe(), as_of).collect()
            steps += [(f"ingest:{r['step']}", r["ok"], r["detail"]) for r in ing]
        clean = S.read_price_table(spark, store)
        scorer, bounds = load_model(spark, f"{state_root}/model")
        state, version = load_latest_state(spark, state_root)
        steps.append(("restore", True, f"version {version}, last date {state.last_date}"))
        gate = Q.update_gate(load_history(spark, state_root, version), target_date).first()
        steps.append(("gate", True, f"{gate['action']} ({gate['days_behind']} days behind)"))
        if gate["action"] == "export_only" and unbooked_changes(spark, store)[1] is None:
            steps.append(("extend", True, "already current; history untouched"))
        else:
            ext, since, version = continue_book(spark, store, state_root, scorer, bounds, target_date, basis, min_names)
            steps.append(("extend", True, f"{ext.results.count()} sessions after version {since}"))
            steps.append(("save_state", True, f"version {version}"))
            csv = export_weights_csv(spark, load_weights(spark, state_root, version), f"{root}/exports").collect()
            steps.append(("export_csv", True, f"{len(csv)} files"))
            if not ext.weights.isEmpty():
                wr = weights_with_returns(ext.weights, clean)
                export_validation_parquet(spark, wr, f"{root}/exports").count()
            steps.append(("export_validation", True, "written"))
        verdict = Q.bars_quality_verdict(clean).first()
        steps.append(("check", verdict["status"] == "healthy", verdict["summary"]))
        steps.append(("status", True, "success"))
    except Exception as exc:  # report the failed step instead of raising
        failed = steps[-1][0] if steps else "start"
        steps.append(("status", False, f"failed after {failed}: {type(exc).__name__}: {exc}"))
    return _steps(spark, steps)
