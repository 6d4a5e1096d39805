"""Numeric work on the rows of a group together: a day's names, or a ticker's history."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructType


def _starts(rows: pa.Table, by: list[str]) -> np.ndarray:
    """Where each group begins in sorted rows."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for c in by:
        key = rows[c].combine_chunks().dictionary_encode()
        codes = (key.combine_chunks() if isinstance(key, pa.ChunkedArray) else key).indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


# A wide panel can carry its values packed: the doubles of a row as one binary value, and how many of them are missing.
# Spark then moves and filters the rows without touching each value.  Packed values are finite or missing.
PACKED, MISSING = "_values", "_missing"


def is_packed(df: DataFrame) -> bool:
    return PACKED in df.columns


def _rows_made(df: DataFrame, columns: list, names: list, drop, pack: bool):
    """The schema with `names` added to `df`, and a function that makes such batches of rows and a computing function."""
    held = is_packed(df)
    schema = StructType([f for f in df.schema.fields if f.name not in (*names, *drop, PACKED, MISSING)])
    kept = list(schema.names)
    for name, kind in [(PACKED, BinaryType()), (MISSING, IntegerType())] if pack else [(name, DoubleType()) for name in names]:
        schema = schema.add(name, kind)

    def make(rows: pa.Table, compute) -> Iterator[pa.RecordBatch]:
        if held:
            matrix = np.frombuffer(b"".join(rows[PACKED].to_pylist())).reshape(-1, len(columns))
        else:
            matrix = np.column_stack([rows[c].to_numpy().astype(float) for c in columns])
        made = compute(matrix)
        if pack:
            made = np.ascontiguousarray(np.where(np.isfinite(made), made, np.nan))
            ends = np.arange(len(made) + 1, dtype=np.int32) * np.int32(8 * len(names))
            new = [pa.Array.from_buffers(pa.binary(), len(made), [None, pa.py_buffer(ends), pa.py_buffer(made)]),
                   pa.array(np.isnan(made).sum(axis=1).astype(np.int32))]
        else:
            new = [pa.array(made[:, i], from_pandas=True) for i in range(len(names))]
        yield from pa.table([*[rows[c] for c in kept], *new], names=schema.names).to_batches()

    return schema, make


def with_row_columns(df: DataFrame, columns, names, compute: Callable[[np.ndarray], np.ndarray], pack: bool = False) -> DataFrame:
    """Like `with_group_columns`, for what `compute` makes of each row on its own."""
    schema, make = _rows_made(df, list(columns), list(names), (), pack)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from make(pa.Table.from_batches([batch]), compute)

    return df.mapInArrow(run, schema)


def unpacked(df: DataFrame, names) -> DataFrame:
    """A packed panel with a column for each of its values, which are called `names`; other panels stay as they are."""
    return with_row_columns(df, names, names, lambda x: x) if is_packed(df) else df


def with_group_columns(df: DataFrame, by, columns, names, compute: Callable[[np.ndarray], np.ndarray], order=(),
                       grouped: bool = False, drop=(), pack: bool = False) -> DataFrame:
    """Add columns that `compute` makes of each group's matrix, or replace those that are there.

    The matrix has the group's rows, in `order`, and `columns`, with NaN for missing values; the result has
    the same rows and one column for each of `names`.  Many groups are handed over at a time, since most are
    small; no task holds more than one group and a batch of rows.

    `grouped` says that the rows already come group by group, as this function leaves them (selecting rows or
    columns in between keeps them so).  They are then neither moved nor sorted again.  Columns in `drop` are left out
    of the result.  `pack` returns the new columns packed.  A packed panel, whose values are `columns`, stays packed
    and then holds `names`.
    """
    by, columns, names = list(by), list(columns), list(names)
    schema, make = _rows_made(df, columns, names, drop, pack or is_packed(df))

    def finish(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield from make(rows, lambda x: np.concatenate([compute(x[a:b]) for a, b in zip(starts, [*starts[1:], len(x)])]))

    def run(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch])
            starts = _starts(rows, by)
            # The last group may go on in the next batch.
            if len(starts) > 1:
                yield from finish(rows.slice(0, starts[-1]), starts[:-1])
            held = rows.slice(starts[-1]).to_batches()
        if held:
            yield from finish(pa.Table.from_batches(held), np.zeros(1, int))

    rows = df if grouped else df.repartition(*by).sortWithinPartitions(*by, *order)
    return rows.mapInArrow(run, schema)
