"""Removal of word sequences that other documents hold already.

A window is `length` consecutive words.  A count-min sketch of the windows of the whole corpus first
tells which may occur more than once; it never estimates too low, so none that repeats is lost.  Only
those are then grouped exactly, by a 64-bit hash of their words, to find the lowest id that has each.
A word is removed if a window over it also starts in a document with a lower id.

Within a chunk of rows only the lowest id of each window is sent on, and the others are decided at
once.  A passage that a third of all documents share so sends one row for each chunk.

Null and empty texts have no words.  Rows without an id come after all others and are no one's
original.  Rows that repeat an id are judged by their own text.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from .sketch import cells_for, may_reach, reaches, unpacked
from .words import chunks, hashed_words, mix, positions, sequence_hashes

WINDOW_WORDS = 13
LAST_ID = (1 << 63) - 1

# Windows that repeat: `place` holds the first word and, above bit 40, the version of the text; `size`
# is 0 for a window still to be compared with other chunks, else the windows of a decided run.
FOUND = "doc_key long, place long, size long, window long"
PLACE = (1 << 40) - 1


def _windows(texts: list, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of each window of all texts."""
    words, counts = hashed_words(texts)
    text, place = positions(counts)
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h, last = sequence_hashes(words, length), len(words) - length + 1
    whole = text[:last] == text[length - 1:]
    return h[whole], text[:last][whole], place[:last][whole]


def _runs(text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of consecutive places within a text, as indexes."""
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)]))
    return first, np.diff(np.append(first, len(text)))


def _repeated_windows(texts: DataFrame, length: int, bits: list[bytes]) -> DataFrame:
    """The windows of each text that the sketch takes for repeated, as rows of FOUND."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def find(batches):
        import pyarrow as pa

        repeated = unpacked(shared.value)
        for part in chunks(batches, "text"):
            ids, versions = part.column("doc_key").to_numpy(), part.column("version").to_numpy()
            h, text, place = _windows(part.column("text").to_pylist(), length)
            kept = reaches(repeated, h)
            h, text, place = h[kept], text[kept], place[kept]
            if not len(h):
                continue
            order = np.lexsort((ids[text], h))
            sorted_ids = ids[text[order]]
            first = np.concatenate([[True], h[order][1:] != h[order][:-1]])
            later = np.zeros(len(h), bool)
            later[order] = sorted_ids > sorted_ids[first][np.cumsum(first) - 1]
            # Windows of a lower id in this chunk are decided, and leave as runs.
            t, p = text[later], place[later]
            start = np.flatnonzero(np.concatenate([np.ones(min(1, len(t)), bool), (t[1:] != t[:-1]) | (p[1:] != p[:-1] + 1)]))
            size = np.diff(np.append(start, len(t)))
            t, p = np.concatenate([t[start], text[~later]]), np.concatenate([p[start], place[~later]])
            size = np.concatenate([size, np.zeros(len(t) - len(size), np.int64)])
            # The hash of a decided run only spreads runs over the tasks.
            window = np.concatenate([mix((ids[t[:len(start)]] + p[:len(start)]).astype(np.uint64)), h[~later]]).view(np.int64)
            place_of = p + (versions[t] << 40)
            for a in range(0, len(t), 200_000):
                columns = (ids[t[a:a + 200_000]], place_of[a:a + 200_000], size[a:a + 200_000], window[a:a + 200_000])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_key", "place", "size", "window"])

    return texts.mapInArrow(find, FOUND)


@F.pandas_udf(StructType().add("kept", StringType()).add("n_words", LongType()).add("n_removed", LongType()))
def _cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, size in zip(texts, starts, sizes):
        words = text.encode().split() if text else []
        n = len(words)
        if first is not None and len(first):
            edges = np.bincount(first, minlength=n + 1) - np.bincount(np.asarray(first) + size, minlength=n + 1)[:n + 1]
            words = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
        rows.append((b" ".join(words).decode(), n, n - len(words)))
    return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Cut the words that another document with a lower id holds in the same sequence.

    Returns for each row its id, `kept` (the words left, joined by single spaces), `n_words` and
    `n_removed`.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("doc_key"),
                        F.expr(f"xxhash64(`{text_column}`) & 4194303").alias("version"),
                        F.col(text_column).alias("text"))
    as_bytes = texts.withColumn("text", F.col("text").cast("binary"))
    bits = may_reach(texts, "text", lambda t: _windows(t, length)[0], cells_for(texts, "text", 1.1), [2])[0]
    found = _repeated_windows(as_bytes, length, bits)
    same = Window.partitionBy("window")
    runs = (found.withColumn("lowest", F.min(F.when(F.col("size") == 0, F.col("doc_key"))).over(same))
            .where("size > 0 or doc_key > lowest")
            .groupBy("doc_key", F.shiftright("place", 40).alias("version"))
            .agg(F.collect_list(F.col("place").bitwiseAND(PLACE)).alias("starts"),
                 F.collect_list(F.greatest("size", F.lit(1)) + (length - 1)).alias("sizes")))
    cut = texts.join(runs, ["doc_key", "version"], "left").select("doc_key", _cut("text", "starts", "sizes").alias("cut"))
    return cut.select(F.when(F.col("doc_key") != LAST_ID, F.col("doc_key")).alias(id_column), "cut.*")
