"""Order-insensitive comparison of query results with a tolerance for floating point."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = str(v)[:19]
        return text[:10] if text.endswith("00:00:00") else text
    return v


def rows(df: pd.DataFrame, keys: list[str]) -> list[tuple]:
    df = df.sort_values(keys, kind="mergesort").reset_index(drop=True)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str],
                rel: float = 1e-9, abs_: float = 1e-12) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = rows(spark_pdf, keys), rows(duck_pdf, keys)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    cols = list(spark_pdf.columns)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, f"{c}: {x!r} vs {y!r} in {ra[:3]}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{c}: {x!r} vs {y!r} in {ra[:3]}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra[:3]}"
