"""Small hand-built cases for the operators' edge rules (all inputs are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.operators import model as M
from barwise.operators import quality as Q
from barwise.operators import reports as R
from barwise.operators.factors import cross_section_factors, percent_rank, prediction_deciles, time_series_factors
from barwise.operators.portfolio import slice_positions, weight_labels
from barwise.operators.preprocess import winsorize_impute
from barwise.schema import TIME_SERIES_FACTORS

D0 = dt.date(2020, 1, 1)


def _bars(spark, closes, volumes=None, ticker="AAAA"):
    volumes = volumes or [5000 + (i % 7) * 100 for i in range(len(closes))]
    rows = [(ticker, D0 + dt.timedelta(days=i), c * 1.01, c * 0.99, float(c), int(v))
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "ticker string, date date, high double, low double, close double, volume long")


FIRST_ROW = {f"tech_mom_{k}d": k + 2 for k in (1, 2, 3, 5, 10, 21, 42, 63, 126, 252)}
FIRST_ROW.update({f"tech_vol_{w}d": w for w in (5, 10, 21, 42, 63)})
FIRST_ROW.update({"tech_vol_ratio_5_21": 21, "tech_vol_ratio_10_42": 42, "tech_vol_ratio_21_63": 63})
FIRST_ROW.update({f"tech_vol_mom_{w}d": w + 2 for w in (5, 10, 21)})
FIRST_ROW.update({"tech_vol_price_corr_10d": 10, "tech_vol_price_corr_21d": 21})
FIRST_ROW.update({f"tech_price_ma_{w}": w for w in (5, 10, 21, 50, 200)})
FIRST_ROW.update({"tech_ma_cross_5_21": 21, "tech_ma_cross_10_50": 50, "tech_ma_cross_50_200": 200})
FIRST_ROW.update({"tech_rsi_14": 14, "tech_rsi_21": 21, "tech_macd": 26, "tech_macd_signal": 26,
                  "tech_macd_histogram": 26, "tech_hl_range_5d": 5, "tech_hl_range_21d": 21,
                  "tech_52w_high_ratio": 252, "tech_52w_low_ratio": 252, "tech_breakout_21d": 21,
                  "tech_breakdown_21d": 21, "tech_reversal_1d": 2, "tech_reversal_2d": 2,
                  "tech_reversal_5d": 5, "tech_mom_vol_21d": 23, "tech_mom_vol_63d": 65,
                  "tech_vol_mom_strength": 23, "tech_rsi_mom": 23})


def test_warm_up_rows(spark):
    # Rising closes with a wobble so no factor is constant.
    closes = [100 + i + (i % 3) * 0.5 for i in range(260)]
    out = time_series_factors(_bars(spark, closes)).orderBy("date").toPandas()
    for col in TIME_SERIES_FACTORS:
        first = FIRST_ROW[col]
        assert out[col].iloc[: first - 1].isna().all(), col
        assert not math.isnan(out[col].iloc[first - 1]), col
    assert out["tech_reversal_2d"].iloc[1] == 0.0
    assert out["tech_macd_histogram"].iloc[25] == 0.0


def test_flat_series(spark):
    out = time_series_factors(_bars(spark, [50.0] * 80, [2000] * 80)).orderBy("date").toPandas()
    last = out.iloc[-1]
    assert last["tech_vol_21d"] == 0.0
    assert last["tech_rsi_14"] == 0.0
    assert last["tech_vol_ratio_5_21"] is None or math.isnan(last["tech_vol_ratio_5_21"])
    assert last["tech_vol_price_corr_21d"] is None or math.isnan(last["tech_vol_price_corr_21d"])
    assert last["tech_ma_cross_5_21"] == 0.0


def test_percent_rank_nulls_and_ties(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0), ("c", 1.0), ("d", 3.0)],
                               "ticker string, x double").withColumn("date", F.lit(D0))
    got = dict(df.select("ticker", percent_rank(F.col("x")).alias("r")).collect())
    assert got == {"a": None, "b": 0.0, "c": 0.0, "d": 1.0}
    lone = spark.createDataFrame([("a", 2.0)], "ticker string, x double").withColumn("date", F.lit(D0))
    assert lone.select(percent_rank(F.col("x"))).first()[0] is None


def test_uneven_deciles_and_slice_weights(spark):
    rows = [(f"T{i:02d}", D0, float(i // 2)) for i in range(23)]
    df = spark.createDataFrame(rows, "ticker string, date date, score double")
    sizes = [r["count"] for r in prediction_deciles(df).groupBy("decile").count().orderBy("decile").collect()]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    w = {r["ticker"]: r["weight"] for r in slice_positions(df).collect()}
    assert sorted(set(round(v, 12) for v in w.values())) == [round(-1 / 6, 12), 0.25]
    assert abs(sum(w.values())) < 1e-12 and abs(sum(abs(v) for v in w.values()) - 1) < 1e-12


def test_winsorize_and_thin_dates(spark):
    d1, d2 = D0, D0 + dt.timedelta(days=1)
    rows = [(f"A{i}", d1, float(i)) for i in range(1, 11)] + [("A0", d1, None)]
    rows += [(f"B{i}", d2, float(i)) for i in range(1, 6)] + [("B0", d2, None)]
    df = spark.createDataFrame(rows, "ticker string, date date, x double")
    got = {r["ticker"]: r["x"] for r in winsorize_impute(df, ["x"]).collect()}
    assert got["A1"] == pytest.approx(1.18) and got["A10"] == pytest.approx(9.82)
    assert got["A0"] == pytest.approx(5.5)
    assert got["B1"] == 1.0 and got["B5"] == 5.0 and got["B0"] == 0.0


def test_weight_labels(spark):
    df = spark.createDataFrame([(0.05,), (0.02,), (0.01,), (0.009,), (-0.0358,), (0.0,)], "aggregate_weight double")
    got = [(r["long_short"], r["weight_magnitude"]) for r in weight_labels(df).collect()]
    assert got == [("Long", "Large (≥5%)"), ("Long", "Medium (2-5%)"), ("Long", "Small (1-2%)"),
                   ("Long", "Tiny (<1%)"), ("Short", "Medium (2-5%)"), ("Neutral", "Tiny (<1%)")]


@pytest.mark.parametrize("rets", [[0.10, -0.05], [0.05, 0.10]])
def test_running_sum_drawdown(spark, rets):
    df = spark.createDataFrame([(D0 + dt.timedelta(days=i), r, False) for i, r in enumerate(rets)],
                               "date date, portfolio_return double, data_issue boolean")
    assert R.running_sum_drawdown(df).first()[0] == pytest.approx(0.05)


def test_peak_drawdown(spark):
    rets = [0.10, -0.05, -0.05, 0.2]
    df = spark.createDataFrame([(D0 + dt.timedelta(days=i), r, False) for i, r in enumerate(rets)],
                               "date date, portfolio_return double, data_issue boolean")
    row = R.peak_drawdown(df).first()
    assert row["drawdown"] == pytest.approx(1 - 0.95 * 0.95)
    assert row["peak_date"] == D0 and row["trough_date"] == D0 + dt.timedelta(days=2)
    up = spark.createDataFrame([(D0, 0.1, False)], "date date, portfolio_return double, data_issue boolean")
    row = R.peak_drawdown(up).first()
    assert row["drawdown"] == 0.0 and row["peak_date"] is None


def test_volume_faults_do_not_fail_the_verdict(spark):
    rows = [("A", D0, 10.0, 11.0, 9.0, None), ("A", D0 + dt.timedelta(days=1), 10.0, 11.0, 9.0, -5)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, high double, low double, volume long")
    counts = Q.bars_quality_counts(df).first()
    assert counts["null_volume"] == 1 and counts["negative_volume"] == 1
    assert Q.bars_quality_verdict(df).first()["status"] == "healthy"


@pytest.mark.parametrize("age,status", [(1, "healthy"), (2, "warning"), (3, "warning"), (4, "error")])
def test_freshness(spark, age, status):
    as_of = dt.date(2025, 1, 20)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=age),)], "date date")
    assert Q.bars_freshness(df, as_of).first()["status"] == status


def test_blend_weights_without_signal():
    assert M.blend_weights({"ridge": None, "elastic_net": None, "lasso": None}) == {
        "ridge": 1 / 3, "elastic_net": 1 / 3, "lasso": 1 / 3}
    w = M.blend_weights({"ridge": 0.2, "elastic_net": -0.1, "lasso": 0.6})
    assert w == pytest.approx({"ridge": 0.25, "elastic_net": 0.0, "lasso": 0.75})


def test_cross_section_median_even_count(spark):
    rows = [(f"T{i}", D0, v) for i, v in enumerate([1.0, 2.0, 4.0, 10.0])]
    df = spark.createDataFrame(rows, "ticker string, date date, tech_mom_21d double")
    for c in ("tech_mom_63d", "tech_mom_126d", "tech_rsi_14", "tech_vol_mom_21d", "tech_vol_21d", "tech_vol_63d"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    out = cross_section_factors(df, keep_market=True).collect()
    assert {r["market_return_21d"] for r in out} == {3.0}
    assert {r["ticker"]: r["tech_rs_rank"] for r in out} == {r["ticker"]: r["tech_mom_rank_21d"] for r in out}


def test_factor_ic_report_ranks_each_day(spark):
    from barwise.operators.reports import factor_ic_report
    # Made-up values: `up` orders like the label, `down` against it, `flat` is equal on all rows.
    rows = [(f"2024-01-0{d}", float(i), -float(i) ** 3, 1.0, None if i else 1.0, float(i * d)) for d in (1, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "day string, up double, down double, flat double, rare double, y double")
    got = {r["factor"]: r for r in factor_ic_report(df.withColumn("date", F.col("day").cast("date")), ["up", "down", "flat", "rare"], "y", 3).collect()}
    assert got["up"]["n_dates"] == 2 and abs(got["up"]["mean_ic"] - 1) < 1e-12 and got["up"]["hit_rate"] == 1
    assert abs(got["down"]["mean_ic"] + 1) < 1e-12 and got["down"]["hit_rate"] == 0
    assert got["flat"]["n_dates"] == got["rare"]["n_dates"] == 0 and got["flat"]["mean_ic"] is None
