"""Each job with a DuckDB statement of its result must match it, on clean and on odd data."""

from __future__ import annotations

import duckdb
import pytest

from barwise import jobs
from barwise.duckdb_sql import ORACLES
from tests.compare import assert_same

KEYS = {
    "universe_load": ["ticker"], "ingest_coverage": ["ticker"], "trading_calendar": ["date"],
    "live_signal_snapshot": ["ticker"], "decile_analysis": ["decile"], "long_short_spread": ["date"],
    "dual_returns": ["ticker", "return_date"], "session_gates": ["date"], "slice_schedule": ["date"],
}
ONE_ROW = {"ingest_watermark", "update_range", "bars_profile", "bars_quality_counts",
           "bars_quality_verdict", "bars_status", "bars_freshness"}


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("bar_feed", "bar_reloads", "symbol_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    want = _duck(data_dir, ORACLES[name])
    keys = [] if name in ONE_ROW else KEYS.get(name, ["ticker", "date"])
    assert_same(got, want, keys or list(got.columns))
