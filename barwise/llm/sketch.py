"""A count-min sketch over 64-bit hashes of a whole corpus, merged from sketches of its parts.

One row of cells is enough here, since each question is only whether a count may reach a small
threshold.  Every chunk of rows sends its occupied cells, as sorted gaps; each slice of the cells is
summed by one task, whatever the number of chunks.  Estimates never fall below the true count.

The cells grow with the corpus up to `MOST_CELLS`, which bounds what is broadcast to 128 MB for each
threshold.  Far beyond that size more hashes are estimated too high; users of the sketch then
check more candidates, and their results stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BITS = 22
MOST_CELLS = 1 << 30


def cells_for(texts: DataFrame, column: str, bytes_per_cell: float) -> int:
    """The number of cells for a corpus: a power of two near its bytes of text / `bytes_per_cell`."""
    size = texts.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return min(MOST_CELLS, max(1 << SLICE_BITS, 1 << int(size / bytes_per_cell).bit_length()))


def cells_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    return hashes >> np.uint64(64 - (cells.bit_length() - 1))


def _packed(gaps: np.ndarray) -> bytes:
    """Gaps as four planes of bytes: the upper ones are nearly all zero and compress away."""
    return np.ascontiguousarray(gaps.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def may_reach(texts: DataFrame, column: str, hashes: Callable[[list], np.ndarray], cells: int,
              thresholds: list[int]) -> list[list[bytes]]:
    """For each threshold, a bit for each cell: whether its count over the corpus reaches it.

    The bits come as compressed slices, which are small enough to broadcast; `unpacked` joins them.
    `hashes` takes a list of texts (as bytes or None) and returns the hashes to count.
    """
    most = max(thresholds)

    def sketch(batches):
        import pyarrow as pa

        from .words import chunks

        for part in chunks(batches, "text"):
            cell = np.sort(cells_of(hashes(part.column("text").to_pylist()), cells)).astype(np.int64)
            # More than `most` entries of one cell tell nothing new.
            if len(cell) > most:
                cell = cell[np.concatenate([np.ones(most, bool), cell[most:] != cell[:-most]])]
            of = cell >> SLICE_BITS
            edges = np.searchsorted(of, np.arange((cells >> SLICE_BITS) + 1))
            inside = cell & ((1 << SLICE_BITS) - 1)
            found = np.flatnonzero(edges[1:] > edges[:-1])
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(found, pa.int32()),
                "gaps": pa.array([_packed(np.diff(inside[edges[s]:edges[s + 1]], prepend=0)) for s in found], pa.binary())})

    def merge(batches):
        import pyarrow as pa

        current, counts = None, None

        def done():
            # Most bits are zero, and compress.
            bits = [zlib.compress(np.packbits(counts >= t).tobytes(), 1) for t in thresholds]
            return pa.RecordBatch.from_pydict({"slice": pa.array([current], pa.int32()), "bits": pa.array([bits], pa.list_(pa.binary()))})

        for batch in batches:
            for s, gaps in zip(batch.column("slice").to_pylist(), batch.column("gaps").to_pylist()):
                if s != current:
                    if current is not None:
                        yield done()
                    current, counts = s, np.zeros(1 << SLICE_BITS, np.min_scalar_type(most))
                cell = _unpacked(gaps)
                first = np.flatnonzero(np.diff(cell, prepend=-1))
                more = counts[cell[first]] + np.diff(np.append(first, len(cell)))
                counts[cell[first]] = np.minimum(more, most)
        if current is not None:
            yield done()

    merged = (texts.select(F.col(column).cast("binary").alias("text")).mapInArrow(sketch, "slice int, gaps binary")
              .repartition(max(1, min(64, cells >> SLICE_BITS)), "slice").sortWithinPartitions("slice")
              .mapInArrow(merge, "slice int, bits array<binary>"))
    empty = zlib.compress(bytes(1 << (SLICE_BITS - 3)), 1)
    out = [[empty] * (cells >> SLICE_BITS) for _ in thresholds]
    for row in merged.collect():
        for slices, bits in zip(out, row.bits):
            slices[row.slice] = bytes(bits)
    return out


def unpacked(slices: list[bytes]) -> np.ndarray:
    """The bits of all slices, for `reaches`."""
    return np.concatenate([np.frombuffer(zlib.decompress(s), np.uint8) for s in slices])


def reaches(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the estimated count of each hash reaches the threshold that `bits` was made for."""
    cell = cells_of(hashes, len(bits) << 3)
    return (bits[(cell >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1
