"""Late bars, corrections, adjusted prices and what they do to a book.  All prices are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators.adjust import corporate_events, rebuild_adjusted
from barwise.operators.portfolio import BookState, weight_labels
from barwise.operators.preprocess import clip_bounds_fit
from barwise.operators.reports import book_reconciliation, corporate_action_gains, delayed_execution, restatement_report
from barwise.plans import daily as D
from barwise.plans.research import MOMENTUM, walk_forward
from barwise.schema import BAR_COLUMNS, BAR_FEED_SCHEMA, FACTOR_COLUMNS, LABEL
from barwise.session import checkpoint_root, materialize
from barwise.sources import store as S
from barwise.sources.bars import trading_calendar
from tests.compare import assert_same

DAYS = [d.date() for d in pd.bdate_range("2024-01-01", periods=60)]
H = 3


def _bars(spark, rows, fetched="2024-12-01"):
    """Whole bars from (ticker, date, close)."""
    types = {f.name: f.dataType for f in BAR_FEED_SCHEMA}
    df = spark.createDataFrame(rows, "ticker string, day date, price double")
    own = {"ticker": F.col("ticker"), "date": F.col("day"), "fetched_at": F.lit(fetched).cast("timestamp"), "volume": F.lit(5000),
           "high": F.col("price") + 1, "low": F.col("price") - 1}
    return df.select(*[own.get(c, F.col("price")).cast(types[c]).alias(c) for c in BAR_COLUMNS])


def _root(spark) -> str:
    return f"{checkpoint_root(spark)}/corrections-{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def prices():
    rng = np.random.default_rng(3)
    return [(f"T{t:02d}", d, float(p)) for t in range(60) for d, p in zip(DAYS, 20 + t + np.cumsum(rng.normal(0, 0.3, len(DAYS))))]


def _saved_start(spark, root, rows):
    """A store with the first 50 sessions, and a saved book without holdings after them."""
    S.write_price_table(_bars(spark, [r for r in rows if r[1] <= DAYS[49]]), f"{root}/prices")
    values = spark.createDataFrame([(s, 1.0 / H) for s in range(1, H + 1)], "slice int, value double")
    holdings = spark.createDataFrame([], "slice int, ticker string, weight double, formed_date date")
    results = spark.createDataFrame([], "date date, portfolio_return double, rebalanced_slice int, n_positions long, data_issue boolean")
    weights = spark.createDataFrame([], "date date, ticker string, aggregate_weight double")
    D.write_baseline(spark, BookState(values, holdings, 50, H, DAYS[49]), results, weight_labels(weights), f"{root}/state")


def test_two_deliveries_give_the_book_of_one(spark, prices):
    new = [r for r in prices if r[1] > DAYS[49]]
    books = {}
    for name, deliveries in {"one": [new], "two": [[r for r in new if r[0] < "T52"], [r for r in new if r[0] >= "T52"], new[:5]]}.items():
        root = _root(spark)
        _saved_start(spark, root, prices)
        for rows in deliveries:
            D.merge_late_bars(spark, f"{root}/prices", _bars(spark, rows))
            ext, _, version = D.continue_book(spark, f"{root}/prices", f"{root}/state", MOMENTUM, {}, DAYS[59])
        books[name] = D.load_history(spark, f"{root}/state", version).toPandas(), D.load_weights(spark, f"{root}/state", version).toPandas()
    # The second delivery restated the sessions of the first; the third one changed nothing.
    assert version == 2 and len(books["one"][0]) == 9 and not books["one"][0]["data_issue"].all()
    assert_same(books["two"][0], books["one"][0], ["date"])
    assert_same(books["two"][1], books["one"][1], ["date", "ticker"])
    first = D.load_weights(spark, f"{root}/state", 1).toPandas()
    assert len(first) and not first["ticker"].isin(["T52", "T59"]).any()


def test_replay_starts_before_the_change_in_the_newest_line(spark):
    root = _root(spark)
    empty = spark.createDataFrame([], "date date, ticker string")
    state = lambda i: BookState(spark.createDataFrame([], "slice int"), spark.createDataFrame([], "slice int"), i, H, DAYS[i])
    for last, parent in ((10, None), (20, 0), (30, 1), (35, 0)):     # the last one restated from the first
        D.commit_state(spark, state(last), empty, empty, root, parent)
    assert D.version_before(spark, root, DAYS[36]) == 3 and D.version_before(spark, root, DAYS[25]) == 0
    assert D.version_before(spark, root, DAYS[2]) == 0


def test_an_unfinished_restatement_is_taken_up_again(spark, prices):
    root = _root(spark)
    _saved_start(spark, root, prices)
    late = _bars(spark, [("T01", DAYS[40], 5.0)], fetched="2024-12-02")
    D.merge_late_bars(spark, f"{root}/prices", late)
    D.merge_late_bars(spark, f"{root}/prices", late)             # nothing new the second time
    changes, since = D.unbooked_changes(spark, f"{root}/prices")
    assert len(changes) == 1 and since == DAYS[40]
    older = _bars(spark, [("T01", DAYS[40], 9.0)], fetched="2024-11-01")
    assert S.earliest_change(S.read_price_table(spark, f"{root}/prices"), older) is None


def test_refetch_ranges(spark):
    rows = [("A", DAYS[i], 5.0) for i in (0, 1, 2, 3, 4, 5, 6)] + [("B", DAYS[i], 5.0) for i in (1, 4, 5)] + [("C", DAYS[6], 5.0)]
    stored, universe = _bars(spark, rows), spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "ticker string")
    got = {tuple(r) for r in S.refetch_ranges(stored, universe).collect()}
    assert got == {("B", DAYS[2], DAYS[3], 2, False), ("B", DAYS[6], DAYS[6], 1, True), ("D", DAYS[0], DAYS[6], 7, True)}
    filled = [(t, DAYS[i], 5.0) for t, a, b, *_ in got for i in range(7) if a <= DAYS[i] <= b]
    assert S.refetch_ranges(stored.unionByName(_bars(spark, filled)), universe).count() == 0
    assert S.refetch_ranges(stored.limit(0), universe).count() == 0


def test_adjusted_prices_and_false_gains(spark):
    nan = float("nan")
    events = [("a ", 2, 1.0, 1.0, 1, 5), ("A", 4, 0.0, 2.0, 1, 5), ("A", 5, nan, None, 1, 5), ("A", 3, 99.0, -1.0, 1, 5),
              ("A", 2, 7.0, 1.0, 0, 9), ("A", 0, 5.0, 3.0, 1, 5)]
    feed = spark.createDataFrame([(t, DAYS[i], d, s, dt.datetime(2024, 5, 1 + f), b) for t, i, d, s, f, b in events],
                                 "ticker string, date date, div_cash double, split_factor double, fetched_at timestamp, batch_id long")
    # The day of the split has no stored bar.
    bars = _bars(spark, [("A", DAYS[i], p) for i, p in ((0, 10.0), (1, 10.0), (2, 9.0), (3, 9.0), (5, 4.5))] + [("B", DAYS[1], 3.0), ("B", DAYS[5], 4.0)])
    rebuilt = rebuild_adjusted(bars, corporate_events(feed.limit(0), feed))
    got = {(r.ticker, r.date): (r.adj_factor, r.adj_close) for r in rebuilt.collect()}
    expected = {0: (0.45, 4.5), 1: (0.45, 4.5), 2: (0.5, 4.5), 3: (0.5, 4.5), 5: (1.0, 4.5)}
    for i, values in expected.items():
        assert np.allclose(got["A", DAYS[i]], values)
    assert got["B", DAYS[1]] == (1.0, 3.0) and len(got) == 7
    weights = spark.createDataFrame([(DAYS[i], t, 0.5) for i in (1, 2, 3) for t in "AB"], "date date, ticker string, aggregate_weight double")
    false = corporate_action_gains(weights, rebuilt, trading_calendar(bars)).orderBy("date").collect()
    assert [(r.weight_date, r.date, r.ticker) for r in false] == [(DAYS[1], DAYS[2], "A"), (DAYS[3], DAYS[5], "A")]
    assert np.allclose([(r.close_return, r.true_return, r.false_gain) for r in false], [(-0.1, 0, -0.05), (-0.5, 0, -0.25)])


def test_reconciliation_and_restatement(spark):
    priced = spark.createDataFrame([(DAYS[0], DAYS[1], "A", 0.5, 0.02, 0.03), (DAYS[0], DAYS[1], "B", -0.5, None, None), (DAYS[1], DAYS[2], "A", 1.0, 0.1, 0.1), (DAYS[2], DAYS[3], "A", 1.0, 0.1, 0.1)],
                                   "weight_date date, return_date date, ticker string, aggregate_weight double, daily_return double, adjusted_return double")
    results = spark.createDataFrame([(DAYS[1], 0.01), (DAYS[2], 0.0)], "date date, portfolio_return double")
    got = [tuple(r)[2:] for r in book_reconciliation(priced, results).orderBy("weight_date").collect()]
    assert got == [(2, 1, 0.01, 0.015, 0.01, True), (1, 1, 0.1, 0.1, 0.0, False), (1, 1, 0.1, 0.1, None, None)]
    weights = lambda *rows: spark.createDataFrame(list(rows), "date date, ticker string, aggregate_weight double")
    old, new = weights((DAYS[1], "A", 0.5), (DAYS[1], "B", 0.5), (DAYS[2], "A", 0.1)), weights((DAYS[1], "A", 0.5), (DAYS[1], "C", 0.2), (DAYS[2], "A", 0.1 + 1e-12))
    later = results.unionByName(spark.createDataFrame([(DAYS[3], 0.5)], results.schema))
    got = {tuple(r) for r in restatement_report(results, old, later, new).collect()}
    assert got == {(DAYS[1], 0.01, 0.01, 2), (DAYS[2], 0.0, 0.0, 0), (DAYS[3], None, 0.5, 0)}


def test_delayed_execution_matches_a_day_loop(spark):
    rng = np.random.default_rng(4)
    held = {i: {t: float(rng.normal()) for t in "ABCD" if rng.random() < 0.7} for i in (2, 3, 6, 7)}      # no weights on two sessions
    moves = {(t, i): float(rng.normal()) for t in "ABC" for i in range(12)}
    weights = spark.createDataFrame([(DAYS[i], t, w) for i, ws in held.items() for t, w in ws.items()], "date date, ticker string, aggregate_weight double")
    sessions = spark.createDataFrame([(DAYS[i], i + 1) for i in range(12)], "date date, session_idx long")
    returns = spark.createDataFrame([(t, DAYS[i], r) for (t, i), r in moves.items()], "ticker string, date date, daily_return double")
    results = spark.createDataFrame([(DAYS[5], 0.5)], "date date, portfolio_return double")
    expected, before = [], {}
    for s in range(4, 10):
        now = held[max(i for i in held if i <= s - 2)]
        gross = sum(w * moves.get((t, s), 0.0) for t, w in now.items())
        turnover = sum(abs(now.get(t, 0.0) - before.get(t, 0.0)) for t in "ABCD")
        expected.append((gross, turnover, gross - 0.01 * turnover))
        before = now
    got = delayed_execution(weights, sessions, returns, results, cost=0.01).orderBy("date").collect()
    assert [r.date for r in got] == DAYS[4:10] and [r.book_return for r in got] == [None, 0.5, None, None, None, None]
    assert np.allclose([tuple(r)[1:4] for r in got], expected)


def test_exact_bounds_of_awkward_columns(spark):
    rng = np.random.default_rng(5)
    n = 3000
    columns = {"normal": rng.normal(size=n), "heavy": rng.standard_cauchy(n) * 1e12, "ties": np.repeat([-1.0, 0.0, 2.0], n // 3), "small": rng.normal(size=n) * 1e-300}
    rows = [tuple(float(x) for x in r) + (None, 7.0 if i == 3 else None) for i, r in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, "normal double, heavy double, ties double, small double, none double, one double").repartition(5)
    got = {r.factor: (r.q01, r.q99) for r in clip_bounds_fit(df, df.columns, few=64).collect()}
    for name, x in columns.items():
        assert np.allclose(got[name], np.percentile(x, [1, 99]), rtol=1e-12, atol=0)
    assert got["none"] == (None, None) and got["one"] == (7.0, 7.0)


def test_rows_of_a_year_never_change_its_fit(spark):
    rng = np.random.default_rng(6)
    days = pd.bdate_range("2019-08-01", "2020-03-31").date
    x = rng.normal(size=(len(days) * 12, len(FACTOR_COLUMNS)))
    frame = pd.DataFrame(x, columns=FACTOR_COLUMNS)
    frame.insert(0, LABEL, x[:, 0] * 0.1 + rng.normal(0, 0.05, len(x)))
    frame.insert(0, "ticker", [f"T{i:02d}" for i in range(12)] * len(days))
    frame.insert(0, "date", np.repeat(days, 12))
    other = frame.copy()
    late = other["date"] >= dt.date(2020, 1, 1)
    other.loc[late, [LABEL, *FACTOR_COLUMNS]] *= -3
    # Labels of December rows end in January, and so does what they say.
    other.loc[(other["date"] >= dt.date(2019, 12, 10)) & ~late, LABEL] = 9.0
    models = []
    for rows in (frame, other):
        fp, out = materialize(spark.createDataFrame(rows)), _root(spark)
        report = {r.model: r for r in walk_forward(spark, fp, fp, out).collect()}
        assert {r.test_year for r in report.values()} == {2020} and len(report) == 4 and report["ridge"].n_train <= 12 * 90
        coefficients = spark.read.parquet(f"{out}/test_year=2020/coefficients").toPandas()
        models.append(coefficients.sort_values(["model", "feature"])["coefficient"].to_numpy())
        if rows is frame:
            assert report["ridge"].ic > 0.5
    assert np.allclose(*models, rtol=1e-9, atol=1e-12)
