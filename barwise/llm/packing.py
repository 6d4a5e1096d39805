"""Packing of tokenized documents into training sequences of a fixed window.

Documents longer than the window are first cut into full windows.  What is left of each document
is placed by best-fit decreasing: longest first, into the open sequence whose free room is the
tightest that still holds it, found in a segment tree indexed by free room.  Sequences that stay
badly filled are cut to lengths that are powers of two, which need no padding.

Tasks pack their own rows block by block, so nothing is shuffled, and memory is bounded by the
block and the longest document.  Null and empty texts hold only the end token.  Rows that repeat
are packed each on their own; an empty table gives no pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens packed at a time; a block ends with at most a few sequences that are not full.
BLOCK_TOKENS = 4 << 20
# Words whose ids a worker keeps before it starts afresh.
CACHE_ENTRIES = 600_000
KEPT_BYTES = 64
# Marks that are cut off the end of a word.  Apostrophes and special strings aren't cut.
END_MARKS = b".,;:!?*#&%$@()[]{}=+-/_~\""
# Letters of two bytes that are composed already and have one small form.
LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
# A sequence with a larger share of padding than this is cut to powers of two.
MOST_PADDING = 1 / 64

PIECES = "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class RoomTree:
    """A segment tree over free room 0..window: which amounts of room some open sequence has."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.filled = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        node = room + self.size
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least room of at least `needed`."""
        node = needed + self.size
        if not self.filled[node]:
            # Climb until a right-hand neighbour has an open sequence, then descend to its least.
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        while node:
            self.filled[node] -= 1
            node >>= 1
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence and the offset of each length (1..window), and the number of sequences."""
    tree, used = RoomTree(window), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        found = tree.take(n)
        if found is None:
            found, used = (used, window), used + 1
        sequence[i], offset[i] = found[0], window - found[1]
        if found[1] > n:
            tree.add(found[0], found[1] - n)
    return sequence, offset, used


def _pack(docs: list[tuple[int | None, bytes]], window: int, first: int) -> tuple[list[tuple], int]:
    """Pieces of one block, as rows of PIECES, and the next free sequence id."""
    rows, rest = [], []
    for i, (doc_id, ids) in enumerate(docs):
        n = len(ids) // 4
        full = n // window * window
        for start in range(0, full, window):
            rows.append((doc_id, start, ids[4 * start:4 * (start + window)], n, first, 0))
            first += 1
        if full < n:
            rest.append((i, full, n - full))
    sequence, offset, used = best_fit_decreasing(np.array([n for _, _, n in rest], np.int64), window)
    filled = np.bincount(sequence, [n for _, _, n in rest], used).astype(np.int64) if rest else np.zeros(0, np.int64)
    # Where each sequence is cut: nowhere, or at the binary places of its length, largest first.
    edges, ids_of = [], []
    for n in filled.tolist():
        cuts = [n]
        if n < window - window * MOST_PADDING:
            cuts = np.cumsum([1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]).tolist()
        edges.append(cuts)
        ids_of.append(first)
        first += len(cuts)
    for (i, start, n), s, at in zip(rest, sequence.tolist(), offset.tolist()):
        (doc_id, ids), left = docs[i], 0
        for k, edge in enumerate(edges[s]):
            stop = min(at + n, edge)
            if at < stop:
                a, b = start, start + stop - at
                rows.append((doc_id, a, ids[4 * a:4 * b], len(ids) // 4, ids_of[s] + k, at - left))
                start, n, at = b, n - (stop - at), stop
            left = edge
    return rows, first


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document's tokens, followed by `end_id`, into sequences of at most `window`.

    Returns one row per piece: `doc_id`, `start` (tokens of its document before it), `token_ids`
    (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id` and `offset` (its place there).
    Each token is in exactly one piece.  The tokenizer must drop case and white space and part letters from
    marks, as one whose words end in a marker does: words are then encoded one by one, through a cache.
    """
    with open(tokenizer_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def pack(batches) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(shared.value)
        # Each task numbers its sequences in a range of its own.
        following = TaskContext.get().partitionId() << 36

        split, characters = tokenizer.model.tokenize, byte_characters()

        class Ids(dict):
            def __missing__(self, word: bytes) -> bytes:
                lower, core = word.lower(), word.rstrip(END_MARKS)
                if b"<|" not in word and lower != word:
                    # Case is dropped, but special strings have it.
                    ids = self[lower]
                elif core != word and (core[-1:].isalnum() or LATIN.fullmatch(core.decode())):
                    # Letters and marks are never joined.
                    ids = self[core] + self[word[len(core):]]
                elif word.isalpha():
                    ids = np.array([t.id for t in split(word.decode())], "<u4").tobytes()
                elif LATIN.fullmatch(word.decode()):
                    ids = np.array([t.id for t in split(word.decode("latin-1").translate(characters))], "<u4").tobytes()
                else:
                    ids = np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
                if len(word) <= KEPT_BYTES:
                    if len(self) >= CACHE_ENTRIES:
                        self.clear()
                    self[word] = ids
                return ids

        cache = Ids()
        names = [x.strip().split(" ")[0] for x in PIECES.split(",")]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def table(block):
            nonlocal following
            rows, following = _pack(block, window, following)
            for a in range(0, len(rows), 20_000):
                columns = zip(*rows[a:a + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = b"".join([cache[w] for w in text.split()] + [end]) if text else end
                block.append((doc_id, ids))
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    yield from table(block)
                    block, size = [], 0
        if block:
            yield from table(block)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(pack, PIECES))
