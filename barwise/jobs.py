"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the landed tables `bar_feed`, `bar_reloads` and `symbol_list` as
Parquet.  Defaults follow the production setup: research screen from 2010, split on
2020-01-01, history book from 2021-01-01 with 21 slices and a 20-name gate, end-of-day runs on
2025-01-20 for the target date 2025-01-21.  Jobs that must persist results write them under
the shared checkpoint folder (`spark.checkpoint.dir`), one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import model as M
from barwise.operators import quality as Q
from barwise.operators import reports as R
from barwise.operators import returns as RT
from barwise.operators.factors import (
    FAMILIES,
    RANK_SOURCES,
    chosen_factors,
    cross_section_factors,
    forward_return as _forward,
    prediction_deciles as _deciles,
    time_series_factors,
)
from barwise.operators.portfolio import final_state, weight_labels as _labels
from barwise.operators.preprocess import (
    clip_bounds_fit as _bounds_fit,
    clip_bounds_fit_approx as _bounds_fit_approx,
    label_outlier_trim as _trim,
    time_split as _split,
)
from barwise.operators.screens import liquid_filter as _liquid, liquid_filter_live as _liquid_live
from barwise.plans import backtest as BT
from barwise.plans import daily as D
from barwise.plans import live as L
from barwise.plans.panels import (
    FACTOR_INPUTS,
    MOMENTUM_FACTORS,
    Inputs,
    history_panel as _history_panel,
    labels_spread,
    model_panels,
    prepared_panel,
    prepared_rows,
    research_factor_panel,
    stored_rows,
)
from barwise.plans.research import train_models, walk_forward, write_research
from barwise.schema import FACTOR_COLUMNS, LABEL
from barwise.session import materialize, run_dir
from barwise.sources import store as S
from barwise.sources.bars import bars_ingest as _ingest, bars_lookback as _lookback, trading_calendar as _calendar

H = 21
MIN_NAMES = 20
SPLIT_DATE = "2020-01-01"
HISTORY_START = "2021-01-01"
AS_OF = "2025-01-20"
TARGET_DATE = "2025-01-21"
RELOAD_RANGE = ("2024-11-01", "2024-11-29")
KEYS = ["ticker", "date"]


# --------------------------------------------------------------------------- sources

def universe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.read(spark, data_dir).universe()


def bars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.read(spark, data_dir).clean()


# Value columns the return jobs read: the close and the adjusted close.
ADJ = ["close", "adj_close"]


def _clean(spark, data_dir, columns=None) -> DataFrame:
    """Clean bars of the data folder, reading and deduplicating only `columns` (default: all)."""
    return Inputs.read(spark, data_dir).clean(columns=columns)


def _stored_clean(spark, data_dir) -> DataFrame:
    """Clean bars for jobs that read them more than once, deduplicated once and written."""
    return materialize(_clean(spark, data_dir, FACTOR_INPUTS), "clean")


def liquid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _liquid(_clean(spark, data_dir))


def liquid_filter_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return _liquid_live(_clean(spark, data_dir))


def bars_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lookback(_clean(spark, data_dir, ["high", "low", "close", "volume", "adj_close"]))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(_clean(spark, data_dir, ["close"]))


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.read(spark, data_dir)
    return S.symbol_coverage(inp.clean(columns=["close"]), inp.universe())


def ingest_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ingest_watermark(_clean(spark, data_dir, ["close"]))


def update_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.update_range(S.ingest_watermark(_clean(spark, data_dir, ["close"])), AS_OF)


def _seeded_store(spark, data_dir, job: str):
    inp = Inputs.read(spark, data_dir)
    path = f"{run_dir(spark, job)}/prices"
    S.write_price_table(inp.clean(), path)
    return inp, path


def bars_replace_range(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, path = _seeded_store(spark, data_dir, "bars_replace_range")
    lo, hi = RELOAD_RANGE
    S.replace_range_in_store(spark, path, inp.clean_reloads(lo, hi), lo, hi)
    return S.read_price_table(spark, path)


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, path = _seeded_store(spark, data_dir, "bars_upsert")
    S.upsert_into_store(spark, path, inp.clean_reloads())
    return S.read_price_table(spark, path)


def bars_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, path = _seeded_store(spark, data_dir, "bars_backfill")
    lo, hi = RELOAD_RANGE
    D.backfill(spark, path, inp.bar_reloads, inp.universe(), lo, hi)
    return S.read_price_table(spark, path)


def eod_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, path = _seeded_store(spark, data_dir, "eod_ingest")
    D.eod_ingest(spark, path, inp.bar_reloads, inp.universe(), AS_OF)
    return S.read_price_table(spark, path)


def bars_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from barwise.streaming.ingest import stream_ingest_files
    inp = Inputs.read(spark, data_dir)
    out = run_dir(spark, "bars_stream_ingest")
    return stream_ingest_files(spark, f"{data_dir.rstrip('/')}/bar_feed.parquet", inp.universe(), out)


# --------------------------------------------------------------------------- quality

def _raw(spark, data_dir) -> DataFrame:
    return Inputs.read(spark, data_dir).bar_feed


def bars_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bars_profile(_raw(spark, data_dir))


def bars_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bars_quality_counts(_raw(spark, data_dir))


def bars_quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bars_quality_verdict(_raw(spark, data_dir))


def bars_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bars_status(_raw(spark, data_dir))


def bars_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bars_freshness(_clean(spark, data_dir, ["close"]), AS_OF)


def data_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    book, clean = _book_and_prices(spark, data_dir)
    return Q.data_currency(clean, book.results, AS_OF)


def update_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.update_gate(_momentum_book(spark, data_dir).results, TARGET_DATE)


# --------------------------------------------------------------------------- factors

def _ts(spark, data_dir) -> DataFrame:
    return time_series_factors(_liquid(_clean(spark, data_dir, FACTOR_INPUTS)))


def _family(spark, data_dir, name) -> DataFrame:
    return _ts(spark, data_dir).select(*KEYS, *FAMILIES[name])


def momentum(spark, data_dir): return _family(spark, data_dir, "momentum")
def volatility(spark, data_dir): return _family(spark, data_dir, "volatility")
def volatility_ratio(spark, data_dir): return _family(spark, data_dir, "volatility_ratio")
def volume_momentum(spark, data_dir): return _family(spark, data_dir, "volume_momentum")
def price_volume_corr(spark, data_dir): return _family(spark, data_dir, "price_volume_corr")
def price_to_ma(spark, data_dir): return _family(spark, data_dir, "price_to_ma")
def ma_cross(spark, data_dir): return _family(spark, data_dir, "ma_cross")
def rsi(spark, data_dir): return _family(spark, data_dir, "rsi")
def macd(spark, data_dir): return _family(spark, data_dir, "macd")
def high_low_range(spark, data_dir): return _family(spark, data_dir, "high_low_range")
def year_extremes(spark, data_dir): return _family(spark, data_dir, "year_extremes")
def breakout(spark, data_dir): return _family(spark, data_dir, "breakout")
def reversal(spark, data_dir): return _family(spark, data_dir, "reversal")
def risk_adjusted_momentum(spark, data_dir): return _family(spark, data_dir, "risk_adjusted_momentum")
def factor_interactions(spark, data_dir): return _family(spark, data_dir, "factor_interactions")


def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chosen_factors(_ts(spark, data_dir), FAMILIES["cross_section_ranks"]).select(*KEYS, *FAMILIES["cross_section_ranks"])


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cross_section_factors(_ts(spark, data_dir).select(*KEYS, *RANK_SOURCES), keep_market=True)
    return out.select(*KEYS, "market_return_21d", "tech_relative_strength", "tech_rs_rank")


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _ts(spark, data_dir).select(*KEYS, F.col("tech_mom_21d").alias("score"))
    return _deciles(scored, "score").select(*KEYS, "score", "decile")


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    lq = _liquid(_clean(spark, data_dir, ["close"]))
    return lq.select(*KEYS, "close", _forward(lq).alias(LABEL))


def factor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _stored_clean(spark, data_dir)
    as_of = L.default_as_of(clean)
    dates = spark.range(1).select(F.lit(as_of).cast("date").alias("date"))
    return L.live_factors(clean, dates).select(*KEYS, *FACTOR_COLUMNS)


# --------------------------------------------------------------------------- returns

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.daily_returns(_clean(spark, data_dir, ["close"]))


def session_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.session_returns(materialize(_clean(spark, data_dir, ["close"]), "closes"))


def session_returns_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.session_returns(materialize(_clean(spark, data_dir, ADJ), "closes"), basis="adjusted")


def dual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.dual_returns(_clean(spark, data_dir, ADJ))


def attach_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir, ["close"])
    return RT.attach_returns(_liquid(clean).select(*KEYS, "close"), RT.daily_returns(clean))


def next_session_map(spark: SparkSession, data_dir: str) -> DataFrame:
    book, clean = _book_and_prices(spark, data_dir)
    return RT.next_session_map(book.weights, clean)


def weights_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    book, clean = _book_and_prices(spark, data_dir)
    return RT.weights_with_returns(book.weights, clean)


# --------------------------------------------------------------------------- preparation

def _panels(spark, data_dir, factors=FACTOR_COLUMNS):
    """Clean bars and their factor panel.  The panel is worked out where it is read, which these jobs do once."""
    clean = _clean(spark, data_dir, FACTOR_INPUTS)
    return clean, research_factor_panel(clean, persist=False, factors=factors)


# The prepared row set and each factor's preparation do not depend on the other factors, so the
# queries below that report rows or one factor run on a one-factor panel with the same result.

def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fp = _panels(spark, data_dir, MOMENTUM_FACTORS)
    return _split(prepared_panel(fp, MOMENTUM_FACTORS), SPLIT_DATE).select(*KEYS, "split")


def label_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _stored_clean(spark, data_dir)
    rows = _split(prepared_rows(clean, MOMENTUM_FACTORS), SPLIT_DATE)
    return _trim(rows, spread=labels_spread(clean, SPLIT_DATE)).select(*KEYS, "split", LABEL)


def _train(spark, data_dir, factors=FACTOR_COLUMNS, with_test: bool = True):
    """Training rows, test rows and the pooled clip bounds."""
    return model_panels(_stored_clean(spark, data_dir), SPLIT_DATE, factors, with_test)


def _bounds(clean, factors=FACTOR_COLUMNS) -> dict:
    """The pooled clip bounds, which only rows before the split date decide."""
    return model_panels(clean, SPLIT_DATE, factors)[2]


def clip_bounds_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, _ = _train(spark, data_dir, with_test=False)
    return _bounds_fit(train)


def clip_bounds_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, _ = _train(spark, data_dir, with_test=False)
    return _bounds_fit_approx(train)


def live_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = _bounds(_stored_clean(spark, data_dir))
    snap = factor_snapshot(spark, data_dir)
    from barwise.operators.preprocess import live_preprocess as _lp
    return _lp(snap, bounds).select(*KEYS, *FACTOR_COLUMNS)


def _last_sessions(clean, n: int = 21) -> DataFrame:
    cal = _calendar(clean)
    top = cal.select(F.max("session_idx")).scalar()
    return cal.filter(F.col("session_idx") > top - n).select("date")


def live_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _stored_clean(spark, data_dir)
    return L.live_panel(clean, _last_sessions(clean), _bounds(clean)).select(*KEYS, *FACTOR_COLUMNS)


# --------------------------------------------------------------------------- models

def _fold_moments(spark, data_dir, ordered: bool = False):
    train, _, _ = _train(spark, data_dir, with_test=False)
    folds = M.ordered_folds(train) if ordered else M.random_folds(train)
    return M.fold_moments(folds)


def _fit_one(spark, data_dir, model: str) -> DataFrame:
    fit = M.fit_cv(_fold_moments(spark, data_dir), model)
    return fit.to_df(spark)


def ridge_fit(spark, data_dir): return _fit_one(spark, data_dir, "ridge")
def elastic_net_fit(spark, data_dir): return _fit_one(spark, data_dir, "elastic_net")
def lasso_fit(spark, data_dir): return _fit_one(spark, data_dir, "lasso")


def penalized_fit_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = M.fit_fixed(_fold_moments(spark, data_dir), alpha=0.5, lam=0.001)
    return fit.to_df(spark).select("feature", "coefficient")


def cv_lambda_1se(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = _fold_moments(spark, data_dir, ordered=True)
    return M.cv_table(spark, M.cv_path(fm, 0.5))


def _research(spark, data_dir):
    return train_models(_stored_clean(spark, data_dir), SPLIT_DATE)


def model_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _research(spark, data_dir)
    return M.model_ic(r.test, r.fits)


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _research(spark, data_dir)
    return M.ensemble_blend(r.test, r.fits, r.weights)


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _research(spark, data_dir)
    return M.model_selection(M.ensemble_blend(r.test, r.fits, r.weights))


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _research(spark, data_dir)
    out = run_dir(spark, "model_bundle")
    write_research(spark, r, out)
    coef = None
    for f in r.fits:
        d = f.to_df(spark)
        coef = d if coef is None else coef.unionByName(d)
    w = spark.createDataFrame([(m, float(v)) for m, v in r.weights.items()], "model string, blend_weight double")
    return coef.join(F.broadcast(w), "model")


def factor_research_training(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _research(spark, data_dir)
    write_research(spark, r, run_dir(spark, "factor_research_training"))
    return M.model_selection(M.ensemble_blend(r.test, r.fits, r.weights))


def walk_forward_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models fitted on earlier years predict each year."""
    clean = _stored_clean(spark, data_dir)
    return walk_forward(spark, _liquid(clean), prepared_rows(clean), run_dir(spark, "walk_forward_training"))


def _history(clean, factors=FACTOR_COLUMNS):
    """The history panel of clean bars, and the pooled training bounds it is clipped to."""
    prepared = stored_rows(clean, factors)
    bounds = model_panels(clean, SPLIT_DATE, factors, prepared=prepared)[2]
    return _history_panel(clean, bounds, HISTORY_START, factors, prepared), bounds


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _stored_clean(spark, data_dir)
    r = train_models(clean, SPLIT_DATE)
    return M.ensemble_score(_history_panel(clean, r.bounds, HISTORY_START), r.ensemble())


def _test_momentum(spark, data_dir):
    _, test, _ = _train(spark, data_dir, MOMENTUM_FACTORS)
    return test.withColumn("score", F.col("tech_mom_21d"))


def decile_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decile_analysis(_test_momentum(spark, data_dir), "score")


def decile_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decile_signals(_test_momentum(spark, data_dir), "score")


def long_short_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.long_short_spread(M.decile_signals(_test_momentum(spark, data_dir), "score"))


# --------------------------------------------------------------------------- the book

def _momentum_setup_over(clean):
    hist, _ = _history(clean, MOMENTUM_FACTORS)
    return BT.book_setup(materialize(hist, "history"), "tech_mom_21d", H, MIN_NAMES)


def _momentum_setup(spark, data_dir):
    return _momentum_setup_over(_stored_clean(spark, data_dir))


def _momentum_book(spark, data_dir):
    return BT.run_history_book(_momentum_setup(spark, data_dir), H)


def _book_and_prices(spark, data_dir):
    """The momentum book and the clean bars it was made from, adjusted closes included, for jobs that compare the two."""
    clean = materialize(_clean(spark, data_dir, [*FACTOR_INPUTS, "adj_close"]), "clean")
    return BT.run_history_book(_momentum_setup_over(clean), H), clean


def session_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_setup(spark, data_dir).schedule.select("date", "n_rows", "active")


def slice_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_setup(spark, data_dir).schedule.select("date", "session_idx", "slice", "active")


def slice_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_setup(spark, data_dir).positions


def slice_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_book(spark, data_dir).holdings


def slice_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_book(spark, data_dir).slice_returns


def slice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_book(spark, data_dir).slice_values


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_book(spark, data_dir).results


def aggregate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_book(spark, data_dir).weights


def weight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(_momentum_book(spark, data_dir).weights)


def momentum_slice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "momentum_slice_backtest")
    BT.save_book(spark, _momentum_book(spark, data_dir), out, H)
    return spark.read.parquet(f"{out}/daily_results")


def slice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _stored_clean(spark, data_dir)
    r = train_models(clean, SPLIT_DATE)
    hist = _history_panel(clean, r.bounds, HISTORY_START)
    scored = materialize(M.ensemble_score(hist, r.ensemble(), keep=["daily_return"]), "history")
    book = BT.run_history_book(BT.book_setup(scored, "predicted_return", H, MIN_NAMES), H)
    out = run_dir(spark, "slice_backtest")
    write_research(spark, r, f"{out}/model")
    BT.save_book(spark, book, out, H)
    return R.performance_stats(spark.read.parquet(f"{out}/daily_results"))


def live_signal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = _ts(spark, data_dir).select(*KEYS, F.col("tech_mom_21d").alias("score"))
    counts = ts.filter(F.col("score").isNotNull()).groupBy("date").count()
    day = counts.filter(F.col("count") >= MIN_NAMES).select(F.max("date")).scalar()
    from barwise.operators.portfolio import slice_positions as _pos
    pos = _pos(ts.filter(F.col("date") == day))
    labelled = _labels(pos.withColumnRenamed("weight", "aggregate_weight"))
    ranked = R.latest_weights(labelled)
    return ranked.select("date", "ticker", F.col("aggregate_weight").alias("weight"), "long_short",
                         "weight_magnitude", "rank")


# --------------------------------------------------------------------------- reports

def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.exposure_summary(_momentum_book(spark, data_dir).weights)


def _results(spark, data_dir):
    return materialize(_momentum_book(spark, data_dir).results)


def performance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.performance_stats(_results(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.running_sum_drawdown(_results(spark, data_dir).filter(~F.col("data_issue")))


def peak_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_drawdown(_results(spark, data_dir))


def recent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_performance(_results(spark, data_dir))


def latest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_weights(_labels(_momentum_book(spark, data_dir).weights))


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _results(spark, data_dir)
    cut = F.lit("2024-01-01").cast("date")
    old = res.filter(F.col("date") < cut).drop("data_issue")
    new = res.filter(F.col("date") >= cut)
    return R.history_append(old, new)


def export_weights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    from barwise.sources.export import export_weights_csv as _export
    labelled = _labels(_momentum_book(spark, data_dir).weights)
    return _export(spark, materialize(labelled), run_dir(spark, "export_weights_csv"))


def export_validation_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    from barwise.sources.export import export_validation_parquet as _export
    book, clean = _book_and_prices(spark, data_dir)
    wr = RT.weights_with_returns(book.weights, clean)
    return _export(spark, wr, run_dir(spark, "export_validation_parquet"))


# --------------------------------------------------------------------------- incremental

def _extension(spark, data_dir):
    """Extend the momentum book by the sessions of the end-of-day ingest; also the saved state's folder."""
    inp = Inputs.read(spark, data_dir)
    root = run_dir(spark, "portfolio_extend")
    store = f"{root}/prices"
    S.write_price_table(inp.clean(), store)
    D.eod_ingest(spark, store, inp.bar_reloads, inp.universe(), AS_OF)
    # The momentum score needs only its own training bound; other factors pass through unclipped.
    hist, bounds = _history(_stored_clean(spark, data_dir), MOMENTUM_FACTORS)
    book = BT.run_history_book(BT.book_setup(materialize(hist, "history"), "tech_mom_21d", H, MIN_NAMES), H)
    saved = f"{root}/state"
    D.write_baseline(spark, final_state(book, H), book.results, _labels(book.weights), saved)
    state, version = D.load_latest_state(spark, saved)
    ext = D.extend_book(spark, S.read_price_table(spark, store), state, bounds, TARGET_DATE,
                        basis="adjusted", out_dir=f"{root}/extension")
    D.commit_extension(spark, ext, saved, version)
    return ext, saved


def portfolio_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extension(spark, data_dir)[0].results


def weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All position weights after an extension: the stored ones and those of each new session."""
    from barwise.sources.export import export_weights_csv as _export
    _, saved = _extension(spark, data_dir)
    weights = D.load_weights(spark, saved, D.load_latest_state(spark, saved)[1])
    _export(spark, weights, run_dir(spark, "weight_history"))
    return weights


def extension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ext, _ = _extension(spark, data_dir)
    return R.extension_stats(ext.results, ext.final_value)


def live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade list of each session the end-of-day ingest adds, scored by the frozen ensemble."""
    from barwise.operators.portfolio import slice_positions as _pos
    from barwise.operators.preprocess import live_preprocess as _prep
    inp = Inputs.read(spark, data_dir)
    store = f"{run_dir(spark, 'live_positions')}/prices"
    base = inp.clean()
    S.write_price_table(base, store)
    D.eod_ingest(spark, store, inp.bar_reloads, inp.universe(), AS_OF)
    stored = S.read_price_table(spark, store)
    r = train_models(_stored_clean(spark, data_dir), SPLIT_DATE)
    last = base.select(F.max("date")).scalar()
    new = materialize(_calendar(stored).filter(F.col("date") > last).select("date"), "sessions")
    raw = materialize(L.live_factors(stored, new), "live_factors")
    prepared = materialize(_prep(raw, r.bounds), "live_prepared")
    gates = L.live_gates(stored, new, raw, prepared)
    scored = prepared.select("ticker", "date", M.predict(r.ensemble()).alias("predicted_return"))
    active = gates.filter("active").select("date")
    pos = _pos(scored.join(F.broadcast(active), "date", "left_semi")
               .withColumn("score", F.col("predicted_return")))
    return pos.join(scored, ["ticker", "date"]).select("date", "ticker", "predicted_return", "weight")


def state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "state_roundtrip")
    book = _momentum_book(spark, data_dir)
    weights = _labels(book.weights)
    D.write_baseline(spark, final_state(book, H), book.results, weights, root)
    state, version = D.load_latest_state(spark, root)
    D.commit_state(spark, state, book.results, weights, root)
    return D.state_versions(spark, root)


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.read(spark, data_dir)
    root = run_dir(spark, "daily_update")
    return D.daily_update(spark, inp, root, TARGET_DATE, AS_OF, H, MIN_NAMES, SPLIT_DATE, HISTORY_START)


def daily_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from barwise.streaming.ingest import daily_update_on_arrival
    inp = Inputs.read(spark, data_dir)
    root = run_dir(spark, "daily_update_stream")
    return daily_update_on_arrival(spark, inp, f"{data_dir.rstrip('/')}/bar_reloads.parquet", root,
                                   TARGET_DATE, AS_OF, H, MIN_NAMES, SPLIT_DATE, HISTORY_START)


# --------------------------------------------------------------------------- late bars and corrections

def _merged(spark, data_dir, clean=None) -> DataFrame:
    """The stored price table after both deliveries, late and corrected bars included.  `clean` is the first, if it is at hand."""
    inp = Inputs.read(spark, data_dir)
    return materialize(S.upsert(inp.clean() if clean is None else clean, inp.clean_reloads()), "merged")


def refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to fetch again after the end-of-day run, which never retries what a symbol lacks."""
    return S.refetch_ranges(eod_ingest(spark, data_dir), universe_load(spark, data_dir))


def _rebuilt(spark, data_dir, stored) -> DataFrame:
    from barwise.operators.adjust import corporate_events, rebuild_adjusted
    inp = Inputs.read(spark, data_dir)
    return rebuild_adjusted(stored, corporate_events(inp.bar_feed, inp.bar_reloads))


def adjusted_price_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted closes of the whole stored history, all on the level of today."""
    return _rebuilt(spark, data_dir, _merged(spark, data_dir))


def book_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late and corrected bars change in the book; the restated book is saved as a new version."""
    root = run_dir(spark, "book_restatement")
    first = materialize(_clean(spark, data_dir), "clean")
    for clean in (first, _merged(spark, data_dir, first)):
        book = BT.run_history_book(_momentum_setup_over(clean), H)
        D.commit_state(spark, final_state(book, H), book.results, _labels(book.weights), root)
    table = lambda load, version: load(spark, root, version)
    return R.restatement_report(table(D.load_history, 0), table(D.load_weights, 0), table(D.load_history, 1), table(D.load_weights, 1))


def book_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return that the book reported each day, against what its exported weights earned."""
    book, clean = _book_and_prices(spark, data_dir)
    weights = materialize(book.weights, "weights")
    return R.book_reconciliation(RT.weights_with_returns(weights, clean), book.results)


def corporate_action_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and dividends that the book's close returns show as gains or losses."""
    stored = _merged(spark, data_dir)
    weights = BT.run_history_book(_momentum_setup_over(stored), H).weights
    return R.corporate_action_gains(weights, _rebuilt(spark, data_dir, stored), _calendar(stored))


def delayed_execution_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book's return when traded one session after its data date, after costs."""
    book = _momentum_book(spark, data_dir)
    closes = materialize(_clean(spark, data_dir, ["close"]), "closes")
    return R.delayed_execution(materialize(book.weights, "weights"), materialize(_calendar(closes), "sessions"), RT.daily_returns(closes), book.results)


def _start(spark, data_dir, root: str, score: str) -> Inputs:
    """Store the prices of the first delivery, and book their history with a frozen score."""
    inp = Inputs.read(spark, data_dir)
    S.write_price_table(inp.clean(), f"{root}/prices")
    D.start_book(spark, S.read_price_table(spark, f"{root}/prices"), f"{root}/state", score, H, MIN_NAMES, SPLIT_DATE, HISTORY_START)
    return inp


def model_portfolio_extend(spark: SparkSession, data_dir: str, basis: str = "adjusted") -> DataFrame:
    """Continue the book of the frozen ensemble over the sessions that the end-of-day run adds."""
    from barwise.plans.research import load_model
    root = run_dir(spark, "model_portfolio_extend")
    inp = _start(spark, data_dir, root, "ensemble")
    D.eod_ingest(spark, f"{root}/prices", inp.bar_reloads, inp.universe(), AS_OF)
    scorer, bounds = load_model(spark, f"{root}/state/model")
    return D.continue_book(spark, f"{root}/prices", f"{root}/state", scorer, bounds, TARGET_DATE, basis, MIN_NAMES)[0].results


def forced_refresh_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all prices again, then continue the saved book on either return basis."""
    from barwise.plans.research import load_model
    root = run_dir(spark, "forced_refresh_update")
    inp = _start(spark, data_dir, root, "momentum")
    S.upsert_into_store(spark, f"{root}/prices", inp.clean_reloads(None, AS_OF))
    scorer, bounds = load_model(spark, f"{root}/state/model")
    return D.extend_on_each_basis(spark, f"{root}/prices", f"{root}/state", scorer, bounds, TARGET_DATE, MIN_NAMES)


# --------------------------------------------------------------------------- preparation steps

def _with_factor_array(panel: DataFrame, *columns: str) -> DataFrame:
    return panel.select(*KEYS, *columns, F.array(*FACTOR_COLUMNS).alias("factors"))


def factor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every screened bar with its close, label and 58 factors; non-finite factors are null."""
    from barwise.operators.preprocess import finite_or_null
    _, fp = _panels(spark, data_dir)
    return _with_factor_array(finite_or_null(fp), "close", LABEL)


def train_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the models are fitted on."""
    return _with_factor_array(_train(spark, data_dir, with_test=False)[0], LABEL)


def test_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the models are judged on."""
    return _with_factor_array(_train(spark, data_dir)[1], LABEL)


def history_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the history books trade and the ensemble scores."""
    return _with_factor_array(_history(_stored_clean(spark, data_dir))[0], LABEL, "daily_return")


def factor_ic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each factor ranks names by their later return, day by day."""
    from barwise.operators.preprocess import finite_or_null
    _, fp = _panels(spark, data_dir)
    return R.factor_ic_report(finite_or_null(fp), FACTOR_COLUMNS, LABEL, MIN_NAMES)


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows 2015-2025 of the factor panel with non-finite factor values nulled."""
    from barwise.operators.preprocess import finite_or_null, model_dataset as _dataset
    _, fp = _panels(spark, data_dir)
    return finite_or_null(_dataset(fp)).select(*KEYS, LABEL, *FACTOR_COLUMNS)


def winsorize_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dataset clipped per date to p2-p98 with median fills (0 on thin dates), screened."""
    return prepared_rows(_clean(spark, data_dir, FACTOR_INPUTS)).select(*KEYS, LABEL, *FACTOR_COLUMNS)


def winsorize_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows after the label trim, a per-date p1-p99 clip and complete cases."""
    train, _, _ = _train(spark, data_dir, with_test=False)
    return train.select(*KEYS, LABEL, *FACTOR_COLUMNS)


def clip_bounds_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows after the label trim, clipped to the pooled training bounds, complete cases."""
    _, test, _ = _train(spark, data_dir)
    return test.select(*KEYS, LABEL, *FACTOR_COLUMNS)


def bars_ingest(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Landed vendor files read with the fixed schema, restricted to universe symbols and a date range."""
    inp = Inputs.read(spark, data_dir)
    return _ingest(inp.bar_feed, inp.universe(), start_date, end_date)
