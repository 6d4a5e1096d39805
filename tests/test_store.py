"""Round trips and laws of the stored price table, the streaming ingest and saved state."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barwise.operators.portfolio import BookState
from barwise.plans import backtest as BT
from barwise.plans import daily as D
from barwise.plans.panels import Inputs
from barwise.session import checkpoint_root
from barwise.schema import BAR_FEED_SCHEMA as S_SCHEMA
from barwise.sources import store as S
from tests.compare import assert_same

KEYS = ["ticker", "date"]


def _fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_replace_range_twice_equals_once(spark, data_root):
    inp = Inputs.read(spark, f"{data_root}/sf0.001")
    path = _fresh(spark, "store")
    S.write_price_table(inp.clean(), path)
    lo, hi = "2024-11-01", "2024-11-29"
    batch = inp.clean_reloads(lo, hi)
    S.replace_range_in_store(spark, path, batch, lo, hi)
    once = S.read_price_table(spark, path).toPandas()
    S.replace_range_in_store(spark, path, batch, lo, hi)
    twice = S.read_price_table(spark, path).toPandas()
    assert_same(once, twice, KEYS, rel=0, abs_=0)
    expected = S.replace_range(inp.clean(), batch, lo, hi).toPandas()
    assert_same(once, expected, KEYS, rel=0, abs_=0)


def test_ingest_records_coverage_and_steps(spark, data_root):
    inp = Inputs.read(spark, f"{data_root}/sf0.001")
    path = _fresh(spark, "ingest")
    S.write_price_table(inp.clean(), path)
    before = S.ingest_watermark(S.read_price_table(spark, path)).first()[0]
    steps = D.eod_ingest(spark, path, inp.bar_reloads, inp.universe(), "2025-01-20").collect()
    new = S.read_price_table(spark, path).filter(F.col("date") > F.lit(before)).toPandas().groupby("ticker")["date"]
    expected = {t: (len(d), d.min(), d.max()) for t, d in new}
    coverage = spark.read.parquet(f"{path}-coverage").collect()
    assert len(coverage) == inp.universe().count() and expected
    assert {r.ticker: (r.n_rows, r.first_date, r.last_date) for r in coverage if r.has_rows} == expected
    recorded = spark.read.parquet(f"{path}-steps")
    assert {tuple(r) for r in recorded.select("step", "ok", "detail").collect()} == {tuple(r) for r in steps}
    # A failed run names its step.
    with pytest.raises(Exception):
        D.eod_ingest(spark, path, inp.bar_reloads.drop("close"), inp.universe(), "2025-02-20")
    assert [r.step for r in recorded.sparkSession.read.parquet(f"{path}-steps").filter("not ok and as_of = '2025-02-20'").collect()] == ["write"]


def test_upsert_is_idempotent_and_keeps_keys(spark, data_root):
    inp = Inputs.read(spark, f"{data_root}/sf0.001")
    stored, batch = inp.clean(), inp.clean_reloads()
    once = S.upsert(stored, batch)
    twice = S.upsert(once, batch)
    assert_same(once.toPandas(), twice.toPandas(), KEYS, rel=0, abs_=0)
    assert stored.join(once, KEYS, "left_anti").count() == 0
    assert batch.join(once, KEYS, "left_anti").count() == 0


def test_state_versions_round_trip(spark):
    root = _fresh(spark, "state")
    values = spark.createDataFrame([(s, 1.0 / 3) for s in (1, 2, 3)], "slice int, value double")
    holdings = spark.createDataFrame([(1, "AAA", 0.5, None), (1, "BBB", -0.5, None)],
                                     "slice int, ticker string, weight double, formed_date date")
    results = spark.createDataFrame([], "date date, portfolio_return double")
    weights = spark.createDataFrame([("AAA", 0.5)], "ticker string, aggregate_weight double")
    state = BookState(values, holdings, 7, 3, dt.date(2024, 1, 5))
    D.write_baseline(spark, state, results, weights, root)
    D.write_baseline(spark, state, results, weights, root)          # write-once: no second baseline
    loaded, version = D.load_latest_state(spark, root)
    assert version == 0 and loaded.last_idx == 7 and loaded.h == 3 and loaded.last_date == dt.date(2024, 1, 5)
    assert sorted(r["value"] for r in loaded.values.collect()) == [1.0 / 3] * 3
    nv = D.commit_state(spark, BookState(values, holdings, 9, 3, dt.date(2024, 1, 9)), results, weights, root)
    assert D.load_weights(spark, root, nv).collect() == weights.collect()
    latest, v = D.load_latest_state(spark, root)
    assert nv == 1 and v == 1 and latest.last_idx == 9
    assert D.state_versions(spark, root).count() == 2
    assert BT.load_state(spark, f"{root}/v0/state").last_idx == 7
    assert loaded.holdings.filter(F.col("ticker") == "AAA").first()["weight"] == 0.5


def _bars(spark, rows):
    """Made-up bars from (ticker, date, close)."""
    from barwise.schema import BAR_COLUMNS
    types = {f.name: f.dataType for f in S_SCHEMA}
    df = spark.createDataFrame(rows, "ticker string, day string, price double")
    own = {"ticker": F.col("ticker"), "date": F.col("day").cast("date"), "fetched_at": F.lit("2024-12-01").cast("timestamp")}
    return df.select(*[own.get(c, F.col("price")).cast(types[c]).alias(c) for c in BAR_COLUMNS])


def test_months_left_without_rows_are_emptied(spark):
    path = _fresh(spark, "emptied")
    S.write_price_table(_bars(spark, [("A", "2024-10-31", 1.0), ("A", "2024-11-04", 2.0), ("B", "2024-12-02", 3.0), ("B", "2025-01-02", 4.0)]), path)
    # The batch lacks one of the two months.
    S.replace_range_in_store(spark, path, _bars(spark, [("C", "2024-12-03", 5.0)]), "2024-11-01", "2024-12-31")
    left = {(r.ticker, str(r.date)) for r in S.read_price_table(spark, path).collect()}
    assert left == {("A", "2024-10-31"), ("C", "2024-12-03"), ("B", "2025-01-02")}
    empty = _bars(spark, [("C", "2024-12-03", 5.0)]).limit(0)
    assert S.replace_range_in_store(spark, path, empty, "2024-12-01", "2024-12-31") == 1
    assert S.replace_range_in_store(spark, path, empty, "2024-12-01", "2024-12-31", delete_when_empty=True) == 0
    assert S.read_price_table(spark, path).count() == 2
    S.upsert_into_store(spark, path, _bars(spark, [("D", "2024-12-03", 6.0)]))
    S.upsert_into_store(spark, path, _bars(spark, [("E", "2024-12-03", 7.0)]))
    assert S.read_price_table(spark, path, "2024-12-01", "2024-12-31").count() == 2


def test_range_reads_prune_months(spark):
    path = _fresh(spark, "pruned")
    S.write_price_table(_bars(spark, [("A", "2024-10-31", 1.0), ("A", "2024-11-04", 2.0)]), path)
    plan = S.read_price_table(spark, path, "2024-11-01", "2024-11-30")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
