"""Words and hashed word sequences of whole texts, for work inside Python tasks.

A word is a longest run of bytes other than the six ASCII white-space characters, which is how
`bytes.split()` cuts UTF-8 text.  Case folding is limited to A-Z (`bytes.lower()`), so neither
depends on a Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

# Text handled at a time inside a task; one text may be longer and is then handled alone.
CHUNK_BYTES = 8 << 20
# Text whose words are held as objects at a time; they take several times its size.
HASHED_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """Join or cut Arrow batches to tables holding about `limit` bytes of `column`."""
    held, size = [], 0
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = 0
        for i, n in enumerate(lengths.tolist()):
            size += n
            if size >= limit:
                held.append(batch.slice(start, i + 1 - start))
                yield pa.Table.from_batches(held)
                held, size, start = [], 0, i + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def hashed_words(texts: list[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in turn, and the number of words of each text."""
    counts, hashes, held = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)], []
    size = 0
    for i, t in enumerate(texts):
        if t:
            words = (t.lower() if lower else t).split()
            counts[i] = len(words)
            held += words
            size += len(t)
        if held and (size >= HASHED_BYTES or i + 1 == len(texts)):
            words = np.empty(len(held), dtype=object)
            words[:] = held
            hashes.append(hash_array(words))
            held, size = [], 0
    return np.concatenate(hashes), counts


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (in place)."""
    h ^= h >> np.uint64(32)
    h *= _MULTIPLIER
    h ^= h >> np.uint64(29)
    return h


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of `length` consecutive word hashes from each position that has as many after it."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = mix(out)
        out += words[k:k + n]
    return mix(out)


def positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words laid end to end: the text each belongs to, and its place in that text."""
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
