"""Panels hold the same rows whichever way they are made, and Spark does no work that nobody reads."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from barwise.functions.groups import unpacked
from barwise.operators.factors import factor_panel
from barwise.operators.preprocess import clip_bounds_apply, complete_cases, label_outlier_trim, time_split, winsorize_by_date, winsorize_impute
from barwise.plans.panels import MOMENTUM_FACTORS, Inputs, history_panel, model_panels, prepared_panel, prepared_rows, research_factor_panel, stored_rows
from barwise.schema import FACTOR_COLUMNS
from barwise.sources.bars import latest_delivery
from tests.compare import assert_same


def test_narrow_preparation_matches_full(spark, data_root):
    clean = Inputs.read(spark, f"{data_root}/sf0.001").clean()
    full = prepared_panel(research_factor_panel(clean))
    narrow = prepared_panel(research_factor_panel(clean, factors=MOMENTUM_FACTORS), MOMENTUM_FACTORS)
    cols = ["ticker", "date", "target_21d", *MOMENTUM_FACTORS]
    assert_same(narrow.select(*cols).toPandas(), full.select(*cols).toPandas(), ["ticker", "date"], rel=0, abs_=0)


def _bars(spark, names=6, days=300):
    """Random walks made up for the tests."""
    moves = np.random.default_rng(5).normal(0, 0.02, (names, days))
    rows = [(f"T{i}", dt.date(2019, 1, 1) + dt.timedelta(days=d), float(c * 1.01), float(c * 0.99), float(c), 5000 + 37 * ((i + 3) * d % 101))
            for i, walk in enumerate(50 * np.exp(np.cumsum(moves, axis=1))) for d, c in enumerate(walk)]
    return spark.createDataFrame(rows, "ticker string, date date, high double, low double, close double, volume long")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_one_factor_needs_no_other(spark, capsys):
    plan = _plan(research_factor_panel(_bars(spark), persist=False, factors=MOMENTUM_FACTORS), capsys)
    assert "stddev" not in plan and "covar" not in plan and "MapInArrow" not in plan


def test_rows_before_a_date_are_those_of_the_whole_panel(spark):
    bars, cut = _bars(spark), "2019-10-01"
    whole = factor_panel(bars).filter(F.col("date") < cut).toPandas()
    assert whole["target_21d"].notna().all()
    assert_same(factor_panel(bars, before=cut).toPandas(), whole, ["ticker", "date"], rel=0, abs_=0)


def test_a_panel_that_comes_by_day_is_not_moved_again(spark, capsys):
    panel = factor_panel(_bars(spark))
    once, again = winsorize_impute(panel, grouped=True), winsorize_impute(panel)
    assert _plan(once, capsys).count("Exchange") == _plan(again, capsys).count("Exchange") - 1
    columns = ["ticker", "date", *FACTOR_COLUMNS]
    assert_same(once.select(columns).toPandas(), again.select(columns).toPandas(), ["ticker", "date"], rel=0, abs_=0)


def test_factors_at_once_equal_the_windows(spark):
    bars = _bars(spark)
    assert_same(factor_panel(bars, at_once=True).toPandas(), factor_panel(bars, at_once=False).toPandas(), ["ticker", "date"])


def test_bars_are_moved_once_by_ticker_and_once_by_day(spark, capsys):
    assert _plan(factor_panel(_bars(spark)), capsys).count("Exchange hashpartitioning") == 2


def test_training_and_test_rows_are_those_of_the_whole_panel(spark):
    bars, cut, keys = _bars(spark), "2019-06-01", ["ticker", "date"]
    whole = label_outlier_trim(time_split(prepared_panel(research_factor_panel(bars, persist=False), grouped=True), cut))
    train, test, bounds = model_panels(bars, cut)
    columns = [*keys, "target_21d", *FACTOR_COLUMNS]
    for rows, expected in ((train, winsorize_by_date(whole.filter("split = 'train'"))), (test, clip_bounds_apply(whole.filter("split = 'test'"), bounds))):
        assert not rows.isEmpty()
        assert_same(rows.select(columns).toPandas(), expected.select(columns).toPandas(), keys, rel=0, abs_=0)


def test_history_moves_its_wide_rows_once(spark, capsys):
    plan = _plan(history_panel(_bars(spark), {}, "2019-06-01"), capsys)
    # Returns join the bars, before there are factors to move with them.
    assert plan.index("SortMergeJoin" if "SortMergeJoin" in plan else "HashJoin") > plan.rindex("MapInArrow")


def test_wide_rows_are_moved_by_day_as_one_value(spark, capsys):
    rows = prepared_rows(_bars(spark))
    moved = _plan(rows, capsys).split("Exchange hashpartitioning(date", 1)[1]
    assert "tech_" not in moved and set(FACTOR_COLUMNS) < set(rows.columns)


def test_packed_rows_keep_missing_values(spark):
    bars = _bars(spark, days=30)
    packed = factor_panel(bars, pack=True)
    assert_same(unpacked(packed, FACTOR_COLUMNS).toPandas(), factor_panel(bars).toPandas(), ["ticker", "date"], rel=0, abs_=0)
    assert complete_cases(packed, FACTOR_COLUMNS).isEmpty()


def test_history_from_stored_rows_equals_that_from_bars(spark):
    bars, start, columns = _bars(spark), "2019-06-01", ["ticker", "date", "target_21d", "daily_return", *MOMENTUM_FACTORS]
    from_bars = history_panel(bars, {"tech_mom_21d": (-0.1, 0.1)}, start, MOMENTUM_FACTORS)
    stored = history_panel(bars, {"tech_mom_21d": (-0.1, 0.1)}, start, MOMENTUM_FACTORS, stored_rows(bars, MOMENTUM_FACTORS))
    assert not stored.isEmpty()
    assert_same(stored.select(columns).toPandas(), from_bars.select(columns).toPandas(), ["ticker", "date"], rel=0, abs_=0)


def test_deliveries_are_thinned_out_before_they_are_moved(spark, capsys):
    bars = _bars(spark).withColumns({"fetched_at": F.current_timestamp(), "batch_id": F.lit(1)})
    plan = _plan(latest_delivery(bars), capsys)
    assert "WindowGroupLimit" in plan.split("Exchange", 1)[1] and "SortAggregate" not in plan
