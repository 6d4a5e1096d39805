"""Extending a saved book over new sessions, with active and gated ones.  All prices are made up."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators.portfolio import BookState, weight_labels
from barwise.plans import daily as D
from barwise.session import checkpoint_root, materialize
from tests.compare import assert_same

DAYS = pd.bdate_range("2024-01-01", periods=60).date
# A session with few bars has too few returns, and so has the next one.
THIN, GATED = 55, (55, 56)
H = 3


@pytest.fixture(scope="module")
def bars(spark):
    rng = np.random.default_rng(3)
    rows = []
    for t in range(60):
        price = 20 + t + np.cumsum(rng.normal(0, 0.3, len(DAYS)))
        rows += [(f"T{t:02d}", d, float(p)) for i, (d, p) in enumerate(zip(DAYS, price)) if i != THIN or t < 15]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    return materialize(df.select("*", (F.col("close") + 1).alias("high"), (F.col("close") - 1).alias("low"),
                                 F.lit(5000).cast("long").alias("volume"), F.col("close").alias("adj_close")))


def _start(spark):
    """A book without holdings whose last session is the 50th."""
    values = spark.createDataFrame([(s, 1.0 / H) for s in range(1, H + 1)], "slice int, value double")
    holdings = spark.createDataFrame([], "slice int, ticker string, weight double, formed_date date")
    return BookState(values, holdings, 50, H, DAYS[49])


def test_a_stop_and_restart_equals_one_run(spark, bars):
    root = f"{checkpoint_root(spark)}/extension-{uuid.uuid4().hex}"
    once = D.extend_book(spark, bars, _start(spark), {}, DAYS[59])
    results = once.results.orderBy("date").toPandas()
    assert len(results) == 9 and results["data_issue"].tolist() == [i in GATED for i in range(50, 59)]
    assert (results.loc[results["data_issue"], "portfolio_return"] == 0.0).all()
    assert (results.loc[~results["data_issue"], "n_positions"] == 12).all()
    net = once.weights.groupBy("date").agg(F.sum("aggregate_weight").alias("net")).toPandas()["net"]
    assert len(net) == 7 and (net.abs() < 1e-12).all()

    first = D.extend_book(spark, bars, _start(spark), {}, DAYS[54])
    D.write_baseline(spark, first.state, first.results, weight_labels(first.weights), root)
    state, version = D.load_latest_state(spark, root)
    second = D.extend_book(spark, bars, state, {}, DAYS[59])
    version = D.commit_extension(spark, second, root, version)
    assert version == 1
    assert_same(D.load_history(spark, root, version).toPandas(), once.results.toPandas(), ["date"])
    assert_same(D.load_weights(spark, root, version).toPandas(), weight_labels(once.weights).toPandas(), ["date", "ticker"])

    state, version = D.load_latest_state(spark, root)
    nothing = D.extend_book(spark, bars, state, {}, DAYS[59])
    assert D.commit_extension(spark, nothing, root, version) == 1
