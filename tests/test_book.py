"""The set-based book must equal a plain day-by-day loop, gated sessions and extensions included.

Scores and returns are made up for the test with a seeded generator.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators.portfolio import (
    final_state,
    run_book,
    session_gates,
    slice_positions,
    slice_schedule,
)

D0 = dt.date(2021, 1, 4)


def _panel(n_sessions=40, n_names=30, thin=(3, 17), seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_sessions):
        names = range(8) if i in thin else range(n_names)
        for j in names:
            if rng.random() < 0.05:
                continue
            score = float(np.round(rng.normal(), 6))
            ret = float(rng.normal(0, 0.02)) if rng.random() > 0.03 else None
            rows.append((f"T{j:02d}", D0 + dt.timedelta(days=i), score, ret))
    return pd.DataFrame(rows, columns=["ticker", "date", "score", "daily_return"])


def _loop(pdf: pd.DataFrame, h: int, min_names: int):
    """Day loop: positions from deciles, holdings per slice, compounding, aggregate weights."""
    dates = sorted(pdf["date"].unique())
    values = np.full(h, 1.0 / h)
    holdings = [dict() for _ in range(h)]
    results, weights = [], {}
    for i, d in enumerate(dates, start=1):
        day = pdf[(pdf["date"] == d)].dropna(subset=["daily_return", "score"])
        s = (i - 1) % h
        if len(day) < min_names:
            results.append((d, 0.0, s + 1, 0, True))
            continue
        day = day.sort_values(["score", "ticker"])
        n = len(day)
        sizes = [n // 10 + (1 if k < n % 10 else 0) for k in range(10)]
        dec = np.repeat(np.arange(1, 11), sizes)
        longs = day["ticker"].to_numpy()[dec == 10]
        shorts = day["ticker"].to_numpy()[dec == 1]
        new = {t: 0.5 / len(longs) for t in longs}
        new.update({t: -0.5 / len(shorts) for t in shorts})
        rets = dict(zip(day["ticker"], day["daily_return"]))
        before = values.sum()
        for k in range(h):
            values[k] *= 1 + sum(w * rets.get(t, 0.0) for t, w in holdings[k].items())
        holdings[s] = new
        results.append((d, values.sum() / before - 1, s + 1, len(new), False))
        total = values.sum()
        agg = {}
        for k in range(h):
            for t, w in holdings[k].items():
                agg[t] = agg.get(t, 0.0) + values[k] / total * w
        weights[d] = {t: w for t, w in agg.items() if abs(w) > 1e-10}
    return results, weights, values


def _book(spark, pdf, h, min_names):
    df = spark.createDataFrame(pdf, "ticker string, date date, score double, daily_return double")
    gates = session_gates(df, min_names, ["daily_return", "score"])
    sched = slice_schedule(gates, h)
    complete = df.dropna(subset=["daily_return", "score"])
    active = sched.filter("active").select("date")
    pos = slice_positions(complete.join(active, "date", "left_semi"))
    return run_book(sched, pos, complete.select("ticker", "date", "daily_return"), h)


@pytest.mark.parametrize("h,min_names", [(3, 20), (5, 20), (21, 20)])
def test_book_equals_day_loop(spark, h, min_names):
    pdf = _panel()
    want_res, want_w, _ = _loop(pdf, h, min_names)
    book = _book(spark, pdf, h, min_names)
    got = book.results.orderBy("date").toPandas()
    assert len(got) == len(want_res)
    for (d, r, s, n, issue), row in zip(want_res, got.itertuples()):
        assert row.date == d and row.rebalanced_slice == s and row.n_positions == n
        assert bool(row.data_issue) == issue
        assert row.portfolio_return == pytest.approx(r, abs=1e-13)
    gw = {}
    for r in book.weights.collect():
        gw.setdefault(r["date"], {})[r["ticker"]] = r["aggregate_weight"]
    assert set(gw) == set(want_w)
    for d, w in want_w.items():
        assert set(gw[d]) == set(w)
        for t, v in w.items():
            assert gw[d][t] == pytest.approx(v, abs=1e-13)


def test_gated_session_keeps_old_holdings(spark):
    pdf = _panel(n_sessions=10, thin=(3,))
    book = _book(spark, pdf, 3, 20)
    res = book.results.orderBy("date").collect()
    assert res[3]["data_issue"] and res[3]["portfolio_return"] == 0.0 and res[3]["n_positions"] == 0
    hold = book.holdings.filter(F.col("slice") == 1).select("date", "formed_date").distinct().orderBy("date").collect()
    formed = {r["date"]: r["formed_date"] for r in hold}
    # Slice 1 rebalances on session 1, misses session 4 (gated) and rebalances again on session 7.
    assert formed[D0 + dt.timedelta(days=5)] == D0
    assert formed[D0 + dt.timedelta(days=6)] == D0 + dt.timedelta(days=6)


def test_extension_equals_single_run(spark):
    pdf = _panel(n_sessions=40)
    h = 5
    full = _book(spark, pdf, h, 20).results.orderBy("date").toPandas()
    cut = D0 + dt.timedelta(days=24)
    first = _book(spark, pdf[pdf["date"] < cut], h, 20)
    state = final_state(first, h)
    df = spark.createDataFrame(pdf[pdf["date"] >= cut], "ticker string, date date, score double, daily_return double")
    gates = session_gates(df, 20, ["daily_return", "score"])
    sched = slice_schedule(gates, h, state.last_idx)
    complete = df.dropna(subset=["daily_return", "score"])
    pos = slice_positions(complete.join(sched.filter("active").select("date"), "date", "left_semi"))
    ext = run_book(sched, pos, complete.select("ticker", "date", "daily_return"), h, seed=state)
    got = ext.results.orderBy("date").toPandas()
    want = full[full["date"] >= cut].reset_index(drop=True)
    assert list(got["rebalanced_slice"]) == list(want["rebalanced_slice"])
    assert np.allclose(got["portfolio_return"], want["portfolio_return"], atol=1e-13)


def test_returns_are_booked_once(spark, capsys):
    book = _book(spark, _panel(n_sessions=5, thin=()), 3, 20)
    capsys.readouterr()
    book.slice_values.explain()
    # Values come from one row per session and slice, not from every name held again.
    assert "ticker" not in capsys.readouterr().out
