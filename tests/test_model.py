"""Model fitting from distributed moments, fold rules and pooled clip bounds.

All inputs are synthetic, made up for the tests with seeded generators.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barwise.functions import penalized as P
from barwise.operators import model as M
from barwise.operators.preprocess import clip_bounds_fit, clip_bounds_fit_approx

FEATS = ["f0", "f1", "f2", "f3", "f4"]


def _panel(n=4000, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5)) * [1, 2, 0.5, 1, 3] + [0, 10, -1, 50, 0]
    x[:, 4] = x[:, 0] * 2 + 1          # a collinear pair
    y = 0.3 * x[:, 0] - 0.1 * x[:, 1] + rng.normal(size=n)
    pdf = pd.DataFrame(x, columns=FEATS)
    pdf["target_21d"] = y
    pdf["ticker"] = [f"T{i % 37:02d}" for i in range(n)]
    pdf["date"] = [dt.date(2019, 1, 1) + dt.timedelta(days=i // 37) for i in range(n)]
    return pdf


def _direct(pdf, alpha, lam):
    x = pdf[FEATS].to_numpy()
    y = pdf["target_21d"].to_numpy()
    m, s = x.mean(0), x.std(0)
    z = (x - m) / s
    g = z.T @ (y - y.mean()) / len(y)
    gram = z.T @ z / len(y)
    b = P.coordinate_descent(gram, g, lam, alpha, tol=1e-14)
    return b, gram, g


@pytest.mark.parametrize("alpha", [0.0, 0.5, 1.0])
def test_fixed_fit_matches_direct_solution(spark, alpha):
    pdf = _panel()
    df = M.random_folds(spark.createDataFrame(pdf))
    fm = M.fold_moments(df, FEATS, "target_21d")
    fit = M.fit_fixed(fm, alpha, 0.01)
    b, gram, g = _direct(pdf, alpha, 0.01)
    assert P.kkt_violation(gram, g, 0.01, alpha, b) < 1e-9
    assert fit.kkt < 1e-9
    pred_spark = fit.intercept + pdf[FEATS].to_numpy() @ np.array([fit.coef[f] for f in FEATS])
    x = pdf[FEATS].to_numpy()
    coef = b / x.std(0)
    pred_direct = pdf["target_21d"].mean() + (x - x.mean(0)) @ coef
    assert np.allclose(pred_spark, pred_direct, atol=1e-8)


def test_cv_fit_meets_optimality_and_finds_signal(spark):
    pdf = _panel()
    fm = M.fold_moments(M.random_folds(spark.createDataFrame(pdf)), FEATS, "target_21d")
    for model in M.MODELS:
        fit = M.fit_cv(fm, model)
        assert fit.kkt < 1e-6
        assert fit.coef["f1"] < 0
    cv = M.cv_path(fm, 0.5)
    assert cv.lambdas.size == 100 and cv.lambdas[0] > cv.lambdas[-1]
    assert cv.lambdas[cv.i_1se] >= cv.lambdas[cv.i_min]


def test_a_fit_without_optimum_is_an_error(monkeypatch):
    monkeypatch.setattr(P, "feature_sign_search", lambda *a: None)
    x = np.random.default_rng(2).normal(size=(200, 1)) + 0.1 * np.random.default_rng(3).normal(size=(200, 12))
    gram, g = np.corrcoef(x.T), np.random.default_rng(4).normal(size=12)
    with pytest.raises(ArithmeticError):
        P.coordinate_descent(gram, g, 0.01, 0.5, max_sweeps=1)
    b = P.coordinate_descent(gram, g, 0.01, 0.5)
    assert P.kkt_violation(gram, g, 0.01, 0.5, b) < 1e-9


def test_ordered_folds_follow_date_ticker_positions(spark):
    pdf = _panel(n=500)
    got = M.ordered_folds(spark.createDataFrame(pdf)).select("ticker", "date", "fold").toPandas()
    want = pdf.sort_values(["date", "ticker"]).reset_index(drop=True)
    want["fold"] = np.arange(len(want)) % 10
    merged = got.merge(want[["ticker", "date", "fold"]], on=["ticker", "date"], suffixes=("", "_w"))
    assert len(merged) == len(pdf) and (merged["fold"] == merged["fold_w"]).all()


def test_pooled_bounds_exact_and_approximate(spark):
    rng = np.random.default_rng(11)
    vals = np.round(rng.normal(size=20000), 2)      # many ties
    vals[::97] = np.nan
    pdf = pd.DataFrame({"f0": vals, "f1": rng.exponential(size=20000), "f2": np.nan})
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    got = {r["factor"]: (r["q01"], r["q99"]) for r in clip_bounds_fit(df, ["f0", "f1", "f2"]).collect()}
    for f in ("f0", "f1"):
        v = pdf[f].dropna().to_numpy()
        assert got[f][0] == pytest.approx(np.percentile(v, 1), abs=1e-12)
        assert got[f][1] == pytest.approx(np.percentile(v, 99), abs=1e-12)
    assert got["f2"] == (None, None)
    approx = {r["factor"]: (r["q01"], r["q99"]) for r in clip_bounds_fit_approx(df, ["f0", "f1"]).collect()}
    for f in ("f0", "f1"):
        v = np.sort(pdf[f].dropna().to_numpy())
        n = len(v)
        for q, p in zip(approx[f], (0.01, 0.99)):
            assert q in set(v)
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_model_selection_order_and_nulls(spark):
    rows = [("a", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("b", dt.date(2020, 1, 1), 2.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, target_21d double, pred_ridge double, "
                                     "pred_elastic_net double, pred_lasso double, pred_simple double, "
                                     "pred_weighted double")
    sel = {r["model"]: (r["ic"], r["selected"]) for r in M.model_selection(df).collect()}
    assert all(v[0] is None for v in sel.values())
    assert [m for m, v in sel.items() if v[1]] == ["weighted"]
