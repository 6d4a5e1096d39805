"""Reports, exports and saved models on small cases worked out by hand (all inputs are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from barwise.operators import model as M
from barwise.operators import quality as Q
from barwise.operators import reports as R
from barwise.operators.preprocess import live_preprocess
from barwise.operators.returns import next_session_map, weights_with_returns
from barwise.plans.research import load_model, save_model
from barwise.sources.bars import bars_ingest

FRIDAY, MONDAY, TUESDAY = dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 5)


@pytest.fixture(scope="module")
def prices(spark):
    rows = [("AA", FRIDAY, 10.0, 5.0), ("AA", MONDAY, 11.0, 5.5), ("AA", TUESDAY, 5.5, 6.6),
            ("BB", FRIDAY, 20.0, 20.0), ("BB", MONDAY, 19.0, 19.0), ("BB", TUESDAY, 19.0, None)]
    return spark.createDataFrame(rows, "ticker string, date date, close double, adj_close double").cache()


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("AA", FRIDAY, 0.5), ("BB", FRIDAY, -0.25), ("AA", MONDAY, 0.25), ("BB", MONDAY, -0.5), ("CC", MONDAY, 0.0),
            ("AA", TUESDAY, 1.0)]
    return spark.createDataFrame(rows, "ticker string, date date, aggregate_weight double").cache()


def _results(spark, returns, flagged=()):
    rows = [(FRIDAY + dt.timedelta(days=i), r, 4 + i, i in flagged) for i, r in enumerate(returns)]
    return spark.createDataFrame(rows, "date date, portfolio_return double, n_positions long, data_issue boolean")


def test_ingest_range_keeps_faults_and_repeats(spark):
    rows = [(" aa", FRIDAY, None), ("AA", MONDAY, 1.0), ("AA", MONDAY, 1.0), ("AA", TUESDAY, 1.0), ("ZZ", MONDAY, 1.0), ("AA", None, 1.0)]
    feed = spark.createDataFrame(rows, "ticker string, date date, close double")
    universe = spark.createDataFrame([("AA",)], "ticker string")
    got = bars_ingest(feed, universe, FRIDAY, MONDAY)
    assert sorted((r.ticker, r.date) for r in got.collect()) == [("AA", FRIDAY), ("AA", MONDAY), ("AA", MONDAY)]
    assert bars_ingest(feed, universe).count() == 5


def test_weights_meet_the_next_session(prices, weights):
    # The weekend is skipped, and the last session has none after it.
    assert {tuple(r) for r in next_session_map(weights, prices).collect()} == {(FRIDAY, MONDAY), (MONDAY, TUESDAY)}
    got = {(r.ticker, r.weight_date): r for r in weights_with_returns(weights, prices).collect()}
    assert len(got) == 5
    assert got["AA", FRIDAY].daily_return == pytest.approx(0.1) and got["AA", FRIDAY].return_date == MONDAY
    # A split halves the close but not the adjusted one.
    assert got["AA", MONDAY].daily_return == pytest.approx(-0.5) and got["AA", MONDAY].adjusted_return == pytest.approx(0.2)
    # Without a valid adjusted price there is no return, but the weight stays.
    assert got["BB", MONDAY].daily_return is None and got["CC", MONDAY].adjusted_return is None


def test_exposures(weights):
    row = R.exposure_summary(weights, MONDAY).first()
    assert (row.total_positions, row.long_positions, row.short_positions) == (3, 1, 1)
    assert (row.long_exposure, row.short_exposure, row.net_exposure, row.gross_exposure, row.largest_position) == (0.25, -0.5, -0.25, 0.75, 0.5)
    assert R.exposure_summary(weights).first().date == TUESDAY


def test_performance(spark):
    returns = [0.01, -0.03, 0.5, 0.02, 0.0]
    row = R.performance_stats(_results(spark, returns, flagged=[2])).first()
    kept = [0.01, -0.03, 0.02, 0.0]
    mean, sd = statistics.mean(kept), statistics.stdev(kept)
    assert row.n_days == 4 and row.win_rate == 0.5 and row.avg_positions_per_day == (4 + 5 + 7 + 8) / 4
    assert row.mean_daily_return == pytest.approx(mean) and row.annualized_sharpe == pytest.approx(mean / sd * math.sqrt(252), abs=1e-12)
    assert row.max_drawdown == pytest.approx(0.02)

    # Flagged days count here.
    last = R.recent_performance(_results(spark, returns, flagged=[2]), 3).first()
    assert last.n_days == 3 and last.annualized_return == pytest.approx(252 * 0.52 / 3)
    assert R.recent_performance(_results(spark, [0.01, 0.01])).first().annualized_sharpe == 0.0


def test_extension(spark):
    row = R.extension_stats(_results(spark, [0.1, -0.1]), F.lit(2.5)).first()
    assert row.extension_return == pytest.approx(-0.01) and row.volatility == pytest.approx(math.sqrt(0.02)) and row.final_value == 2.5
    one = R.extension_stats(_results(spark, [0.1]), None).first()
    assert (one.n_days, one.volatility, one.sharpe, one.final_value) == (1, 0.0, 0.0, None)
    none = R.extension_stats(_results(spark, [0.1]).limit(0), F.lit(2.5)).first()
    assert none.n_days == 0 and none.extension_return is None and none.final_value is None


def test_currency_and_gate(spark, prices):
    results = _results(spark, [0.1])
    row = Q.data_currency(prices, results, dt.date(2024, 3, 7)).first()
    assert tuple(row) == (2, True, 5, False)
    assert tuple(Q.data_currency(prices, None, dt.date(2024, 3, 8)).first()) == (3, False, None, False)
    action = lambda day, **k: Q.update_gate(results, dt.date(2024, 3, day), **k).first().action
    assert [action(2), action(3), action(7), action(8), action(2, force_refresh=True)] == [
        "export_only", "small_update", "small_update", "large_update", "full_refresh"]


def test_live_preparation_clips_before_it_fills(spark):
    rows = [("A", MONDAY, 1.0, None), ("B", MONDAY, 99.0, float("nan")), ("C", MONDAY, 3.0, None), ("D", MONDAY, None, None),
            ("E", TUESDAY, float("inf"), 7.0)]
    panel = spark.createDataFrame(rows, "ticker string, date date, f double, g double")
    got = {r.ticker: (r.f, r.g) for r in live_preprocess(panel, {"f": (2.0, 10.0)}, ["f", "g"]).collect()}
    # The median is that of 2, 10 and 3.
    assert got == {"A": (2.0, 0.0), "B": (10.0, 0.0), "C": (3.0, 0.0), "D": (3.0, 0.0), "E": (0.0, 7.0)}


def test_saved_models_score_alike(spark, tmp_path):
    fits = [M.LinearFit("ridge", 0.0, 0.1, 1.0, {"f": 2.0, "g": 0.0}), M.LinearFit("lasso", 1.0, 0.2, 0.0, {"f": 0.0, "g": -1.0})]
    rows = [("A", MONDAY, 1.0, 3.0, 1.0), ("B", MONDAY, 2.0, 1.0, 2.0), ("C", MONDAY, 3.0, 2.0, 3.0), ("D", MONDAY, None, 1.0, None)]
    panel = spark.createDataFrame(rows, "ticker string, date date, f double, g double, label double")
    ics = {r.model: r.ic for r in M.model_ic(panel.dropna(), fits, "label").collect()}
    assert ics == {"ridge": pytest.approx(1.0), "lasso": pytest.approx(0.5)}

    weights, bounds = M.blend_weights(ics), {"f": (0.0, 5.0), "g": (-1.0, 1.0)}
    save_model(spark, fits, weights, bounds, str(tmp_path), ics)
    blend, kept = load_model(spark, str(tmp_path))
    assert kept == bounds
    got = {r.ticker: r.predicted_return for r in M.ensemble_score(panel, blend, ["f", "g"]).collect()}
    # Two thirds of 1 + 2 f and a third of -g; a row that lacks a factor has no score.
    assert got == {t: pytest.approx((2 * (1 + 2 * f) - g) / 3) for t, _, f, g, _ in rows[:3]}


def test_next_sessions_need_the_weights_once(spark, prices, weights):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert next_session_map(weights.mapInArrow(count, weights.schema), prices).count() == 2
    assert read.value == weights.count()
