"""Order MinHash fingerprints: signatures of whole texts that are sensitive to edit distance.

Every run of `K` characters is numbered by its occurrence in the text, so that repeats count.  For
each of `ROWS` hash functions the `TUPLE` numbered runs with the least hashes are selected, put
back in text order and hashed as a tuple.  Two texts agree on a row with a probability that falls
with the edits between them, also where edits only move passages.

A text shorter than `K` characters is one run by itself.  Null and empty texts are the same empty
text.  Equal texts have equal fingerprints on any machine; rows that repeat stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

K, ROWS, TUPLE = 8, 64, 2
# Numbered runs hashed at a time: the hashes of all rows then fit a core's cache.
BLOCK = 4096
_DIGITS = 8

_SEEDS = np.random.Generator(np.random.PCG64(20_011)).integers(1, 2**63, (2, ROWS), dtype=np.uint64) | np.uint64(1)

# Memory for one block's hashes, used again for every text: fresh memory costs more than the hashing.
_SCRATCH = np.empty((ROWS, BLOCK), np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def numbered_runs(text: str, k: int = K) -> np.ndarray:
    """A hash for each run of `k` characters together with its occurrence number, in text order."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(h) < k:
        h = np.concatenate([h, np.zeros(k - len(h), np.uint64)])
    n, out = len(h) - k + 1, np.zeros(len(h) - k + 1, np.uint64)
    for i in range(k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i:i + n] + np.uint64(1)
    out = _mix(out)
    # Sort by hash, then place: the low bits, which the place takes, only order equal runs.
    bits = np.uint64(max(1, int(n - 1).bit_length()))
    order = np.sort((out >> bits << bits) | np.arange(n, dtype=np.uint64))
    run, place = order >> bits, (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    repeated = np.flatnonzero(run[1:] == run[:-1]) + 1
    if len(repeated):
        starts = np.ones(n, dtype=bool)
        starts[repeated] = False
        first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        out[place[repeated]] = _mix(out[place[repeated]] + (repeated - first[repeated]).astype(np.uint64))
    return out


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text: `ROWS` tuple hashes of eight hexadecimal digits each."""
    if not text:
        return "0" * (_DIGITS * ROWS)
    runs = numbered_runs(text)
    best = np.full((ROWS, 0), 0, np.uint64)
    at = np.zeros((ROWS, 0), np.int64)
    row = np.arange(ROWS)
    for start in range(0, len(runs), BLOCK):
        some = runs[None, start:start + BLOCK]
        h = np.bitwise_xor(some, _SEEDS[0][:, None], out=_SCRATCH[:, :some.shape[1]])
        np.multiply(h, _SEEDS[1][:, None], out=h)
        for _ in range(min(TUPLE, h.shape[1])):
            i = h.argmin(axis=1)
            best, at = np.column_stack([best, h[row, i]]), np.column_stack([at, i + start])
            h[row, i] = np.iinfo(np.uint64).max
        if best.shape[1] > TUPLE:
            least = np.argsort(best, axis=1, kind="stable")[:, :TUPLE]
            best, at = np.take_along_axis(best, least, 1), np.take_along_axis(at, least, 1)
    chosen = runs[np.sort(at, axis=1)]
    out = np.zeros(ROWS, np.uint64)
    for i in range(chosen.shape[1]):
        out = _mix(out * np.uint64(3) + chosen[:, i] + np.uint64(1))
    return (out >> np.uint64(32)).astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def order_min_hash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column function: the fingerprint of each text."""
    for part in texts:
        yield pd.Series([fingerprint(t) for t in part], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column function: the share of rows on which two fingerprints agree, from 0 to 1."""
    rows = [np.array(x.to_list(), dtype=f"S{_DIGITS * ROWS}").view(f"S{_DIGITS}").reshape(-1, ROWS)
            for x in (left, right)]
    return pd.Series((rows[0] == rows[1]).mean(axis=1))


def with_next(docs: DataFrame, columns: list[str], derived: dict[str, Column], id_column: str = "doc_id",
              buckets: int | None = None) -> DataFrame:
    """Add `next_<column>`: the value in the row with the next lower id; for the last, the first row's.

    `derived` columns are computed from `columns`, once for each row, and get a next value too.

    Ids are cut into ranges of about equal numbers of rows, and the first row of each range is also
    sent to the range before it, so that no task sees more than its own range.  Rows of equal id
    follow one another in the order of the first of `columns`; null ids come last.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.approxQuantile(id_column, [i / buckets for i in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    edges = F.array(*[F.lit(float(x)) for x in sorted(set(edges or []), reverse=True)]).cast("array<double>")
    ranged = docs.select(F.size(F.filter(edges, lambda e: F.col(id_column) < e)).alias("_range"), id_column, *columns)
    ranged = ranged.withColumn("_range", F.when(F.col(id_column).isNull(), buckets + 1).otherwise(F.col("_range")))
    order = [F.desc_nulls_last(id_column), F.asc_nulls_first(columns[0])]
    # One row for each range: its highest id, and the range before it (the last one's for the first).
    heads = ranged.groupBy("_range").agg(F.max(F.struct(id_column)).alias("_top"))
    ring = Window.orderBy("_range")
    last = heads.agg(F.max("_range").alias("_last"))
    heads = (heads.withColumn("_before", F.lag("_range").over(ring)).crossJoin(F.broadcast(last))
             .select("_range", F.col(f"_top.{id_column}").alias("_head"), F.coalesce("_before", "_last").alias("_before")))
    copies = (ranged.join(F.broadcast(heads), "_range").where(F.col(id_column).eqNullSafe(F.col("_head")))
              .groupBy("_before").agg(F.min(F.struct(*columns)).alias("_first"))
              .select(F.col("_before").alias("_range"), F.lit(None).cast("long").alias(id_column),
                      *[F.col(f"_first.{c}").alias(c) for c in columns], F.lit(1).alias("_copy")))
    both = ranged.withColumn("_copy", F.lit(0)).unionByName(copies).withColumns(derived)
    ahead = Window.partitionBy("_range").orderBy("_copy", *order)
    return (both.select("*", *[F.lead(c).over(ahead).alias(f"next_{c}") for c in [*columns, *derived]])
            .where("_copy = 0").drop("_copy", "_range"))
