"""DuckDB SQL stating what the source, quality, factor and return queries return.

Each statement runs over the landed tables registered as views under their own names
(`bar_feed`, `bar_reloads`, `symbol_list`) and is an independent statement of the query's
result, used by the tests to check the Spark jobs.  The statements share CTE fragments: the
universe, the clean bars (latest delivery per ticker and date), the liquid panel and the
time-series factor pass.
"""

from __future__ import annotations

from barwise.schema import (
    HIGH_LOW_WINDOWS,
    MA_CROSS_PAIRS,
    MOMENTUM_HORIZONS,
    PRICE_MA_WINDOWS,
    PRICE_VOLUME_CORR_WINDOWS,
    RSI_WINDOWS,
    TIME_SERIES_FACTORS,
    VOLATILITY_RATIO_PAIRS,
    VOLATILITY_WINDOWS,
    VOLUME_MOMENTUM_WINDOWS,
)

# Unicode white space trimmed from symbols (RE2 syntax), the same set as the Spark pattern.
_SPACE = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _norm(col: str) -> str:
    return f"upper(regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g'))"


_BAR_COLS = ("open, high, low, close, volume, adj_open, adj_high, adj_low, adj_close, adj_volume, "
             "div_cash, split_factor, fetched_at::TIMESTAMP AS fetched_at")

UNIVERSE_CTE = f"""universe AS (
  SELECT DISTINCT t AS ticker FROM (SELECT {_norm('ticker')} AS t FROM symbol_list)
  WHERE t IS NOT NULL AND t <> '' AND NOT starts_with(t, '#'))"""


def _clean_cte(name: str = "clean", table: str = "bar_feed", where: str = "TRUE") -> str:
    return f"""{name} AS (
  SELECT ticker, date, {_BAR_COLS} FROM (
    SELECT {_norm('ticker')} AS ticker, * EXCLUDE (ticker),
           row_number() OVER (PARTITION BY {_norm('ticker')}, date
                              ORDER BY fetched_at DESC, batch_id DESC) AS _rn
    FROM {table}
    WHERE close IS NOT NULL AND close > 0 AND volume IS NOT NULL AND volume >= 0 AND ({where})
      AND {_norm('ticker')} IN (SELECT ticker FROM universe))
  WHERE _rn = 1)"""


CLEAN_CTE = _clean_cte()
LIQUID_CTE = """liquid AS (
  SELECT * FROM clean WHERE date >= DATE '2010-01-01' AND close > 1 AND volume > 1000)"""

_W = "OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {a} PRECEDING AND {b})"


def _fr(a: int, b: int) -> str:
    end = "CURRENT ROW" if b == 0 else f"{b} PRECEDING"
    return _W.format(a=a, b=end)


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) END)"


def _warm(first: int, e: str) -> str:
    return f"(CASE WHEN rn >= {first} THEN {e} END)"


def _flag(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1.0 WHEN NOT ({cond}) THEN 0.0 END)"


def _ts_ctes(source: str = "liquid") -> str:
    lags = sorted({k + 1 for k in MOMENTUM_HORIZONS} | {1, 2})
    lag_cols = ", ".join(f"lag(close, {k}) OVER w AS c{k}" for k in lags)
    l1 = f"""ts1 AS (
  SELECT ticker, date, high, low, close, volume::DOUBLE AS vol, row_number() OVER w AS rn, {lag_cols}
  FROM {source} WINDOW w AS (PARTITION BY ticker ORDER BY date)),
ts1b AS (
  SELECT *, {_div('close', 'c1')} - 1 AS r, c1 - c2 AS d,
         CASE WHEN c1 - c2 > 0 THEN c1 - c2 WHEN c1 - c2 <= 0 THEN 0.0 END AS gain,
         CASE WHEN c1 - c2 < 0 THEN c2 - c1 WHEN c1 - c2 >= 0 THEN 0.0 END AS loss
  FROM ts1)"""
    e = []
    for k in MOMENTUM_HORIZONS:
        e.append(f"{_warm(k + 2, _div('c1', f'c{k + 1}') + ' - 1')} AS tech_mom_{k}d")
    for n in VOLATILITY_WINDOWS:
        e.append(f"{_warm(n, f'stddev_samp(r) {_fr(n, 1)}')} AS tech_vol_{n}d")
    for n in VOLUME_MOMENTUM_WINDOWS:
        a, b = f"avg(vol) {_fr(n, 1)}", f"avg(vol) {_fr(2 * n, n + 1)}"
        e.append(f"{_warm(n + 2, _div(a, b) + ' - 1')} AS tech_vol_mom_{n}d")
    for n in PRICE_VOLUME_CORR_WINDOWS:
        f = _fr(n, 1)
        cov, sd = f"covar_samp(close, vol) {f}", f"(stddev_samp(close) {f} * stddev_samp(vol) {f})"
        e.append(f"{_warm(n, _div(cov, sd))} AS tech_vol_price_corr_{n}d")
    for n in PRICE_MA_WINDOWS:
        e.append(f"{_warm(n, _div('c1', f'avg(close) {_fr(n + 1, 2)}') + ' - 1')} AS tech_price_ma_{n}")
    for n in sorted({x for p in MA_CROSS_PAIRS for x in p} | {12, 26}):
        e.append(f"avg(close) {_fr(n, 1)} AS ma{n}")
    for n in RSI_WINDOWS:
        up, dn = f"avg(gain) {_fr(n - 1, 0)}", f"avg(loss) {_fr(n - 1, 0)}"
        rsi = f"(CASE WHEN {up} IS NOT NULL AND {dn} IS NOT NULL THEN 100 - 100 / (1 + {up} / greatest({dn}, 0.001)) END)"
        e.append(f"{_warm(n, rsi)} AS tech_rsi_{n}")
    for n in HIGH_LOW_WINDOWS:
        f = _fr(n, 1)
        e.append(f"{_warm(n, _div(f'max(high) {f} - min(low) {f}', 'c1'))} AS tech_hl_range_{n}d")
    e.append(f"{_warm(252, _div('c1', f'max(close) {_fr(253, 2)}'))} AS tech_52w_high_ratio")
    e.append(f"{_warm(252, _div('c1', f'min(close) {_fr(253, 2)}'))} AS tech_52w_low_ratio")
    e.append(f"{_warm(21, _flag(f'c1 > max(close) {_fr(22, 2)}'))} AS tech_breakout_21d")
    e.append(f"{_warm(21, _flag(f'c1 < min(close) {_fr(22, 2)}'))} AS tech_breakdown_21d")
    e.append(f"{_warm(2, '-r + 0.0')} AS tech_reversal_1d")
    e.append(f"{_warm(2, f'-coalesce(sum(r) {_fr(2, 1)}, 0.0) + 0.0')} AS tech_reversal_2d")
    e.append(f"{_warm(5, f'-coalesce(sum(r) {_fr(5, 1)}, 0.0) + 0.0')} AS tech_reversal_5d")
    l2 = "ts2 AS (\n  SELECT ticker, date, close, rn,\n    " + ",\n    ".join(e) + "\n  FROM ts1b)"
    l2b = f"ts2b AS (SELECT *, {_warm(26, 'ma12 - ma26')} AS tech_macd FROM ts2)"
    sig = _warm(26, f"avg(tech_macd) {_fr(8, 0)}")
    l3 = [f"{sig} AS tech_macd_signal", f"tech_macd - {sig} AS tech_macd_histogram"]
    for s, lng in VOLATILITY_RATIO_PAIRS:
        l3.append(f"{_div(f'tech_vol_{s}d', f'tech_vol_{lng}d')} AS tech_vol_ratio_{s}_{lng}")
    for s, lng in MA_CROSS_PAIRS:
        l3.append(f"{_warm(lng, _flag(f'ma{s} > ma{lng}'))} AS tech_ma_cross_{s}_{lng}")
    l3.append(f"{_div('tech_mom_21d', 'tech_vol_21d')} AS tech_mom_vol_21d")
    l3.append(f"{_div('tech_mom_63d', 'tech_vol_63d')} AS tech_mom_vol_63d")
    l3.append("tech_vol_mom_21d * tech_mom_21d AS tech_vol_mom_strength")
    l3.append("(tech_rsi_14 - 50) * tech_mom_21d AS tech_rsi_mom")
    l3s = "ts3 AS (\n  SELECT *,\n    " + ",\n    ".join(l3) + "\n  FROM ts2b)"
    fin = ",\n    ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in TIME_SERIES_FACTORS)
    ts = f"ts AS (\n  SELECT ticker, date, close,\n    {fin}\n  FROM ts3)"
    return ",\n".join([l1, l2, l2b, l3s, ts])


FACTOR_CTES = ",\n".join([UNIVERSE_CTE, CLEAN_CTE, LIQUID_CTE, _ts_ctes()])


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


def _prank(x: str, desc: bool = False) -> str:
    order = "DESC" if desc else "ASC"
    return (f"(CASE WHEN {x} IS NOT NULL THEN (rank() OVER (PARTITION BY date ORDER BY {x} {order} NULLS LAST) - 1)"
            f"::DOUBLE / NULLIF(count({x}) OVER (PARTITION BY date) - 1, 0) END)")


_FAMILY_COLUMNS = {
    "momentum": [f"tech_mom_{k}d" for k in MOMENTUM_HORIZONS],
    "volatility": [f"tech_vol_{w}d" for w in VOLATILITY_WINDOWS],
    "volatility_ratio": [f"tech_vol_ratio_{s}_{l}" for s, l in VOLATILITY_RATIO_PAIRS],
    "volume_momentum": [f"tech_vol_mom_{w}d" for w in VOLUME_MOMENTUM_WINDOWS],
    "price_volume_corr": [f"tech_vol_price_corr_{w}d" for w in PRICE_VOLUME_CORR_WINDOWS],
    "price_to_ma": [f"tech_price_ma_{w}" for w in PRICE_MA_WINDOWS],
    "ma_cross": [f"tech_ma_cross_{s}_{l}" for s, l in MA_CROSS_PAIRS],
    "rsi": [f"tech_rsi_{w}" for w in RSI_WINDOWS],
    "macd": ["tech_macd", "tech_macd_signal", "tech_macd_histogram"],
    "high_low_range": [f"tech_hl_range_{w}d" for w in HIGH_LOW_WINDOWS],
    "year_extremes": ["tech_52w_high_ratio", "tech_52w_low_ratio"],
    "breakout": ["tech_breakout_21d", "tech_breakdown_21d"],
    "reversal": ["tech_reversal_1d", "tech_reversal_2d", "tech_reversal_5d"],
    "risk_adjusted_momentum": ["tech_mom_vol_21d", "tech_mom_vol_63d"],
    "factor_interactions": ["tech_vol_mom_strength", "tech_rsi_mom"],
}

FACTOR_FAMILY_SQL = {
    name: _with(FACTOR_CTES, f"SELECT ticker, date, {', '.join(cols)} FROM ts")
    for name, cols in _FAMILY_COLUMNS.items()
}

CROSS_SECTION_RANKS_SQL = _with(FACTOR_CTES, f"""SELECT ticker, date,
  {_prank('tech_mom_21d')} AS tech_mom_rank_21d,
  {_prank('tech_mom_63d')} AS tech_mom_rank_63d,
  {_prank('tech_mom_126d')} AS tech_mom_rank_126d,
  {_prank('tech_rsi_14')} AS tech_rsi_rank,
  {_prank('tech_vol_mom_21d')} AS tech_vol_rank,
  {_prank('tech_vol_21d', True)} AS tech_vol_rank_21d,
  {_prank('tech_vol_63d', True)} AS tech_vol_rank_63d
FROM ts""")

RELATIVE_STRENGTH_SQL = _with(FACTOR_CTES + """,
rs AS (SELECT ticker, date, median(tech_mom_21d) OVER (PARTITION BY date) AS market_return_21d,
              tech_mom_21d - median(tech_mom_21d) OVER (PARTITION BY date) AS tech_relative_strength FROM ts)""",
                              f"SELECT ticker, date, market_return_21d, tech_relative_strength, "
                              f"{_prank('tech_relative_strength')} AS tech_rs_rank FROM rs")

PREDICTION_DECILES_SQL = _with(FACTOR_CTES, """SELECT ticker, date, tech_mom_21d AS score,
  ntile(10) OVER (PARTITION BY date ORDER BY tech_mom_21d, ticker)::INTEGER AS decile
FROM ts WHERE tech_mom_21d IS NOT NULL""")

FORWARD_RETURN_SQL = _with(",\n".join([UNIVERSE_CTE, CLEAN_CTE, LIQUID_CTE]), """SELECT ticker, date, close,
  CASE WHEN close <> 0 THEN lead(close, 21) OVER (PARTITION BY ticker ORDER BY date) / close - 1 END AS target_21d
FROM liquid""")

_BASE = ",\n".join([UNIVERSE_CTE, CLEAN_CTE])
_ALL_BAR_COLS = ("ticker, date, open, high, low, close, volume, adj_open, adj_high, adj_low, adj_close, "
                 "adj_volume, div_cash, split_factor, fetched_at")

UNIVERSE_LOAD_SQL = _with(UNIVERSE_CTE, "SELECT ticker FROM universe")
BARS_CLEAN_SQL = _with(_BASE, f"SELECT {_ALL_BAR_COLS} FROM clean")
LIQUID_FILTER_SQL = _with(",\n".join([_BASE, LIQUID_CTE]), f"SELECT {_ALL_BAR_COLS} FROM liquid")
LIQUID_FILTER_LIVE_SQL = _with(_BASE, f"""SELECT {_ALL_BAR_COLS} FROM clean
WHERE date BETWEEN (SELECT max(date) FROM clean) - INTERVAL 400 DAY AND (SELECT max(date) FROM clean)
  AND close > 1 AND volume > 1000 AND high IS NOT NULL AND low IS NOT NULL""")
BARS_LOOKBACK_SQL = _with(_BASE, """SELECT ticker, date, high, low, close, volume, adj_close FROM clean
WHERE date BETWEEN (SELECT max(date) FROM clean) - INTERVAL 400 DAY AND (SELECT max(date) FROM clean)""")
TRADING_CALENDAR_SQL = _with(_BASE, """SELECT date, row_number() OVER (ORDER BY date)::BIGINT AS session_idx
FROM (SELECT DISTINCT date FROM clean WHERE close IS NOT NULL)""")
INGEST_COVERAGE_SQL = _with(_BASE, """SELECT u.ticker, coalesce(c.n, 0) > 0 AS has_rows, coalesce(c.n, 0)::BIGINT AS n_rows,
  c.first_date, c.last_date
FROM universe u LEFT JOIN (SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date
                           FROM clean GROUP BY ticker) c USING (ticker)""")
INGEST_WATERMARK_SQL = _with(_BASE, "SELECT coalesce(max(date), DATE '2000-01-01') AS last_date FROM clean")
UPDATE_RANGE_SQL = _with(_BASE + """,
w AS (SELECT coalesce(max(date), DATE '2000-01-01') + INTERVAL 1 DAY AS s, DATE '2025-01-20' AS e FROM clean)""",
                         """SELECT s::DATE <= e AS needed, CASE WHEN s::DATE <= e THEN s::DATE END AS start_date,
  CASE WHEN s::DATE <= e THEN e END AS end_date,
  CASE WHEN s::DATE <= e THEN (e - s::DATE + 1)::INTEGER END AS n_days,
  coalesce(CASE WHEN s::DATE <= e THEN e - s::DATE + 1 > 30 END, false) AS large_gap FROM w""")

_PROFILE = f"""min(date) AS earliest_date, max(date) AS latest_date, count(DISTINCT date)::BIGINT AS unique_dates,
  count(DISTINCT {_norm('ticker')})::BIGINT AS unique_tickers, count(*)::BIGINT AS total_records"""
_COUNTS = """count(*) FILTER (WHERE close IS NULL)::BIGINT AS null_close,
  count(*) FILTER (WHERE close IS NOT NULL AND close <= 0)::BIGINT AS invalid_close,
  count(*) FILTER (WHERE volume IS NULL)::BIGINT AS null_volume,
  count(*) FILTER (WHERE volume IS NOT NULL AND volume < 0)::BIGINT AS negative_volume,
  count(*) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL AND high < low)::BIGINT AS high_less_than_low"""
BARS_PROFILE_SQL = f"SELECT {_PROFILE} FROM bar_feed"
BARS_QUALITY_COUNTS_SQL = f"SELECT {_COUNTS} FROM bar_feed"
BARS_STATUS_SQL = f"""SELECT {_PROFILE},
  avg(CASE WHEN close IS NOT NULL AND close > 0 AND volume IS NOT NULL AND volume >= 0 THEN 1.0 ELSE 0.0 END)
    AS data_quality FROM bar_feed"""
BARS_QUALITY_VERDICT_SQL = f"""WITH s AS (SELECT {_PROFILE}, {_COUNTS} FROM bar_feed)
SELECT CASE WHEN total_records = 0 OR null_close > 0 OR invalid_close > 0 OR high_less_than_low > 0
            THEN 'error' ELSE 'healthy' END AS status,
  CASE WHEN total_records = 0 THEN 'Price data table missing'
       WHEN null_close > 0 OR invalid_close > 0 OR high_less_than_low > 0 THEN 'Critical issues: ' ||
         concat_ws(', ', CASE WHEN null_close > 0 THEN null_close || ' null close prices' END,
                         CASE WHEN invalid_close > 0 THEN invalid_close || ' invalid close prices' END,
                         CASE WHEN high_less_than_low > 0 THEN high_less_than_low || ' records with high < low' END)
       ELSE 'Data quality good: ' || format('{{:,}}', total_records) || ' records, ' || unique_tickers || ' tickers'
  END AS summary, total_records, unique_tickers FROM s"""
BARS_FRESHNESS_SQL = _with(_BASE, """SELECT CASE WHEN max(date) IS NULL THEN 'error'
  WHEN DATE '2025-01-20' - max(date) <= 1 THEN 'healthy' WHEN DATE '2025-01-20' - max(date) <= 3 THEN 'warning'
  ELSE 'error' END AS status, max(date) AS latest_date, (DATE '2025-01-20' - max(date))::INTEGER AS days_old
FROM clean""")

DAILY_RETURNS_SQL = _with(_BASE, """SELECT ticker, date,
  CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY date) <> 0
       THEN close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS daily_return FROM clean""")


def _session_returns(price: str, name: str, valid: str) -> str:
    return _with(_BASE + f""",
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM clean WHERE {valid})),
rows AS (SELECT ticker, date, {price} AS p FROM clean WHERE {valid})""",
                 f"""SELECT c.ticker, c.date, k.prev_date, c.p / p0.p - 1 AS {name}
FROM rows c JOIN cal k ON c.date = k.date JOIN rows p0 ON p0.ticker = c.ticker AND p0.date = k.prev_date
WHERE p0.p > 0""")


SESSION_RETURNS_SQL = _session_returns("close", "daily_return", "close IS NOT NULL")
SESSION_RETURNS_ADJUSTED_SQL = _session_returns("adj_close", "adjusted_return",
                                                "adj_close IS NOT NULL AND NOT isnan(adj_close)")
DUAL_RETURNS_SQL = _with(_BASE + """,
ok AS (SELECT ticker, date, close, adj_close FROM clean
       WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
         AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close > 0),
r AS (SELECT ticker, date AS return_date,
        close / lag(close) OVER w - 1 AS daily_return, adj_close / lag(adj_close) OVER w - 1 AS adjusted_return
      FROM ok WINDOW w AS (PARTITION BY ticker ORDER BY date))""",
                         """SELECT ticker, return_date, daily_return, adjusted_return, adjusted_return - daily_return AS return_difference
FROM r WHERE daily_return IS NOT NULL AND adjusted_return IS NOT NULL""")
ATTACH_RETURNS_SQL = _with(",\n".join([_BASE, LIQUID_CTE]) + """,
dr AS (SELECT ticker, date, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
       FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY date))""",
                           "SELECT l.ticker, l.date, l.close, dr.daily_return FROM liquid l LEFT JOIN dr USING (ticker, date)")

# The history panel of the momentum book: labelled rows 2015-2025 of the liquid panel, with
# tech_mom_21d clipped per date to its 2nd-98th percentiles and gaps filled with the date's
# median when the date has more than five values (else filled with 0), from 2021-01-01, with
# each row's return against the ticker's previous clean bar, clipped to the pooled bounds of the
# training rows: those before 2020 after the label trim at three standard deviations per split,
# clipped per date to their 1st-99th percentiles.
HISTORY_CTES = FACTOR_CTES + """,
labelled AS (
  SELECT ticker, date, tech_mom_21d AS x,
         CASE WHEN close <> 0 THEN lead(close, 21) OVER (PARTITION BY ticker ORDER BY date) / close - 1 END AS y
  FROM ts),
model AS (SELECT * FROM labelled WHERE y IS NOT NULL AND date BETWEEN DATE '2015-01-01' AND DATE '2025-12-31'),
q AS (SELECT date, count(x) AS n, quantile_cont(x, 0.02) AS lo, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.98) AS hi FROM model GROUP BY date),
prepared AS (
  SELECT m.ticker, m.date, m.y AS target_21d,
         CASE WHEN q.n > 5 THEN (CASE WHEN m.x IS NULL THEN q.med ELSE greatest(least(m.x, q.hi), q.lo) END)
              ELSE coalesce(m.x, 0.0) END AS tech_mom_21d
  FROM model m JOIN q USING (date)),
sp AS (SELECT ticker, date, target_21d, tech_mom_21d,
              CASE WHEN date < DATE '2020-01-01' THEN 'train' ELSE 'test' END AS split FROM prepared),
trimmed AS (SELECT * FROM sp
            WHERE abs(target_21d) < 3 * (SELECT stddev_samp(target_21d) FROM sp s2 WHERE s2.split = sp.split)),
tq AS (SELECT date, quantile_cont(tech_mom_21d, 0.01) AS lo, quantile_cont(tech_mom_21d, 0.99) AS hi
       FROM trimmed WHERE split = 'train' GROUP BY date),
train AS (SELECT t.*, greatest(least(t.tech_mom_21d, q.hi), q.lo) AS x FROM trimmed t JOIN tq q USING (date)
          WHERE t.split = 'train' AND t.tech_mom_21d IS NOT NULL),
pooled AS (SELECT quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi FROM train),
dr AS (SELECT ticker, date, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
       FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY date)),
hist AS (SELECT p.ticker, p.date, p.target_21d, dr.daily_return,
                greatest(least(p.tech_mom_21d, (SELECT hi FROM pooled)), (SELECT lo FROM pooled)) AS tech_mom_21d
         FROM prepared p JOIN dr USING (ticker, date)
         WHERE p.date >= DATE '2021-01-01' AND dr.daily_return IS NOT NULL AND p.tech_mom_21d IS NOT NULL),
gates AS (SELECT date, count(*)::BIGINT AS n_rows FROM hist GROUP BY date),
sched AS (SELECT date, n_rows, n_rows >= 20 AS active, row_number() OVER (ORDER BY date)::BIGINT AS session_idx
          FROM gates),
complete AS (SELECT h.* FROM hist h JOIN sched s USING (date) WHERE s.active),
dec AS (SELECT ticker, date, ntile(10) OVER (PARTITION BY date ORDER BY tech_mom_21d, ticker) AS decile FROM complete)"""

SESSION_GATES_SQL = _with(HISTORY_CTES, "SELECT date, n_rows, active FROM sched")
SLICE_SCHEDULE_SQL = _with(HISTORY_CTES, """SELECT date, session_idx, ((session_idx - 1) % 21 + 1)::INTEGER AS slice, active
FROM sched""")
SLICE_POSITIONS_SQL = _with(HISTORY_CTES, """SELECT date, ticker,
  CASE WHEN decile = 10 THEN 0.5 / count(*) OVER (PARTITION BY date, decile)
       ELSE -0.5 / count(*) OVER (PARTITION BY date, decile) END AS weight
FROM dec WHERE decile IN (1, 10)""")
TIME_SPLIT_SQL = _with(HISTORY_CTES, """SELECT ticker, date, CASE WHEN date < DATE '2020-01-01' THEN 'train' ELSE 'test' END AS split
FROM prepared""")
LABEL_OUTLIER_TRIM_SQL = _with(HISTORY_CTES, "SELECT ticker, date, split, target_21d FROM trimmed")

LIVE_SIGNAL_SNAPSHOT_SQL = _with(FACTOR_CTES + """,
day AS (SELECT max(date) AS d FROM (SELECT date FROM ts WHERE tech_mom_21d IS NOT NULL
                                   GROUP BY date HAVING count(*) >= 20)),
dec AS (SELECT ticker, date, ntile(10) OVER (ORDER BY tech_mom_21d, ticker) AS decile FROM ts
        WHERE date = (SELECT d FROM day) AND tech_mom_21d IS NOT NULL),
pos AS (SELECT date, ticker, CASE WHEN decile = 10 THEN 0.5 / count(*) OVER (PARTITION BY decile)
                                  ELSE -0.5 / count(*) OVER (PARTITION BY decile) END AS weight
        FROM dec WHERE decile IN (1, 10))""", """SELECT date, ticker, weight,
  CASE WHEN weight > 0 THEN 'Long' WHEN weight < 0 THEN 'Short' ELSE 'Neutral' END AS long_short,
  CASE WHEN abs(weight) >= 0.05 THEN 'Large (≥5%)' WHEN abs(weight) >= 0.02 THEN 'Medium (2-5%)'
       WHEN abs(weight) >= 0.01 THEN 'Small (1-2%)' ELSE 'Tiny (<1%)' END AS weight_magnitude,
  (row_number() OVER (ORDER BY abs(weight) DESC, ticker))::INTEGER AS rank
FROM pos""")

# The test panel scored by tech_mom_21d: trimmed test rows clipped to the pooled training bounds.
TEST_PANEL_CTES = HISTORY_CTES + """,
test AS (SELECT t.ticker, t.date, t.target_21d,
                greatest(least(t.tech_mom_21d, (SELECT hi FROM pooled)), (SELECT lo FROM pooled)) AS score
         FROM trimmed t WHERE t.split = 'test' AND t.tech_mom_21d IS NOT NULL),
tdec AS (SELECT *, ntile(10) OVER (PARTITION BY date ORDER BY score, ticker)::INTEGER AS decile FROM test)"""

DECILE_ANALYSIS_SQL = _with(TEST_PANEL_CTES, """SELECT decile, avg(target_21d) * 12 AS mean_actual, count(*)::BIGINT AS n_obs
FROM tdec GROUP BY decile""")
DECILE_SIGNALS_SQL = _with(TEST_PANEL_CTES, """SELECT ticker, date, decile,
  CASE WHEN decile = 10 THEN 1 ELSE -1 END AS position, target_21d FROM tdec WHERE decile IN (1, 10)""")

LONG_SHORT_SPREAD_SQL = _with(TEST_PANEL_CTES, """SELECT date, long_mean, short_mean, long_mean - short_mean AS spread
FROM (SELECT date, avg(target_21d) FILTER (WHERE decile = 10) AS long_mean,
             avg(target_21d) FILTER (WHERE decile = 1) AS short_mean FROM tdec GROUP BY date)
WHERE long_mean IS NOT NULL AND short_mean IS NOT NULL""")

ORACLES: dict[str, str] = {
    "long_short_spread": LONG_SHORT_SPREAD_SQL,
    "decile_analysis": DECILE_ANALYSIS_SQL,
    "decile_signals": DECILE_SIGNALS_SQL,
    "live_signal_snapshot": LIVE_SIGNAL_SNAPSHOT_SQL,
    "session_gates": SESSION_GATES_SQL,
    "slice_schedule": SLICE_SCHEDULE_SQL,
    "slice_positions": SLICE_POSITIONS_SQL,
    "time_split": TIME_SPLIT_SQL,
    "label_outlier_trim": LABEL_OUTLIER_TRIM_SQL,
    "universe_load": UNIVERSE_LOAD_SQL,
    "bars_clean": BARS_CLEAN_SQL,
    "liquid_filter": LIQUID_FILTER_SQL,
    "liquid_filter_live": LIQUID_FILTER_LIVE_SQL,
    "bars_lookback": BARS_LOOKBACK_SQL,
    "trading_calendar": TRADING_CALENDAR_SQL,
    "ingest_coverage": INGEST_COVERAGE_SQL,
    "ingest_watermark": INGEST_WATERMARK_SQL,
    "update_range": UPDATE_RANGE_SQL,
    "bars_profile": BARS_PROFILE_SQL,
    "bars_quality_counts": BARS_QUALITY_COUNTS_SQL,
    "bars_quality_verdict": BARS_QUALITY_VERDICT_SQL,
    "bars_status": BARS_STATUS_SQL,
    "bars_freshness": BARS_FRESHNESS_SQL,
    **FACTOR_FAMILY_SQL,
    "cross_section_ranks": CROSS_SECTION_RANKS_SQL,
    "relative_strength": RELATIVE_STRENGTH_SQL,
    "prediction_deciles": PREDICTION_DECILES_SQL,
    "forward_return": FORWARD_RETURN_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "session_returns": SESSION_RETURNS_SQL,
    "session_returns_adjusted": SESSION_RETURNS_ADJUSTED_SQL,
    "dual_returns": DUAL_RETURNS_SQL,
    "attach_returns": ATTACH_RETURNS_SQL,
}
