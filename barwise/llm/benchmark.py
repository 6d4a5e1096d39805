"""Finding benchmark items in documents, also where up to a share of their characters was edited.

An item with a budget of `e` edits is cut into `e + 1` pieces.  Whatever the edits, one piece at least
stays as it was (the pigeonhole principle), so every match shows as an exact hit of a piece.  An automaton
finds the hits of all pieces in one pass over a text, and each hit is verified by Myers' bit-parallel edit
distance around it.

Letters compare without case and any white space as one space.  Items are broadcast in blocks of bounded
size, and every block is held against all documents.  Items shorter than `SHORTEST` may occur by chance.  They
are searched only where asked for, without edits and from one word boundary to another.  A character of Chinese,
Japanese or Korean says as much as three letters and counts as three; it is a boundary itself.  Null and empty
texts match nothing; rows that repeat match alike; empty tables give no matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

EDITED = 0.06
SHORTEST = 30
BLOCK_CHARACTERS = 4_000_000
# Kana, Han characters and Hangul.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")

MATCHES = ArrayType(StructType().add("item_id", LongType()).add("start", LongType()).add("end", LongType()).add("edits", LongType()))


def normal(text: str) -> str:
    """Lower case, with single spaces; as long as the words themselves."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return " ".join(lower.split())


def is_short(item: str) -> bool:
    """Whether an item may occur by chance."""
    return len(item) < SHORTEST and len(item) + 2 * len(DENSE.findall(item)) < SHORTEST


def at_boundaries(text: str, start: int, end: int) -> bool:
    """Whether a part of the text neither starts nor ends within a word."""
    def within(at: int) -> bool:
        return 0 < at < len(text) and all(c.isalnum() and not DENSE.match(c) for c in text[at - 1:at + 1])

    return not within(start) and not within(end)


def nearest_end(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits between the pattern and any part of the text, and where the last such part ends."""
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    more, less, edits = full, 0, len(pattern)
    best, end = edits, 0
    for place, c in enumerate(text, 1):
        same = at.get(c, 0)
        zero = (((same & more) + more) ^ more) | same | less
        up, down = less | ~(zero | more) & full, more & zero
        edits += bool(up & top) - bool(down & top)
        # A match may start anywhere: no row is carried in from above.
        up, down = up << 1 & full, down << 1 & full
        more, less = (down | ~(zero | up)) & full, up & zero
        if edits <= best:
            best, end = edits, place
    return best, end


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into one more piece than edits, of about equal length, each with its place."""
    edges = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:])]


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], edited: float):
        import ahocorasick

        self.items = [(i, t, 0 if is_short(t) else int(len(t) * edited)) for i, t in items]
        self.short = [is_short(t) for _, t in items]
        self.hits = ahocorasick.Automaton()
        places: dict[str, list] = {}
        for k, (_, text, budget) in enumerate(self.items):
            for start, piece in pieces(text, budget):
                places.setdefault(piece, []).append((k, start + len(piece)))
        for piece, of in places.items():
            self.hits.add_word(piece, of)
        if places:
            self.hits.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and edits of each match, in characters of the text."""
        plain, found, tried, starts = normal(text), [], set(), {}
        if not len(self.hits) or not plain:
            return found
        for last, of in self.hits.iter(plain):
            for k, reach in of:
                item, pattern, budget = self.items[k]
                start = last + 1 - reach
                if self.short[k]:
                    if at_boundaries(plain, start, last + 1):
                        found.append((item, start, last + 1, 0))
                    continue
                # Other pieces of a match that was found put its start in nearly the same place.  A hit near one
                # that failed is searched all the same, since its match may reach further.
                if (k, start) in tried or any(abs(start - s) <= budget for s in starts.get(k, ())):
                    continue
                tried.add((k, start))
                left = max(0, start - budget)
                part = plain[left:max(0, start + len(pattern) + budget)]
                edits, end = nearest_end(pattern, part)
                if edits <= budget:
                    _, size = nearest_end(pattern[::-1], part[:end][::-1])
                    found.append((item, left + end - size, left + end, edits))
                    starts.setdefault(k, []).append(left + end - size)
        return self._in_text(text, found) if found else found

    @staticmethod
    def _in_text(text: str, found: list) -> list:
        # Places in the text of the characters that were kept.
        kept, at = [], None
        for word in re.finditer(r"\S+", text):
            if at is not None:
                kept.append(at)
            kept.extend(range(word.start(), word.end()))
            at = word.end()
        return [(i, kept[a], kept[b - 1] + 1, edits) for i, a, b, edits in found]


def _matches(shared, edited: float):
    @F.arrow_udf(MATCHES)
    def matches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder, names = Finder(shared.value, edited), ("item_id", "start", "end", "edits")
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
        for part in texts:
            yield pa.array([[dict(zip(names, m)) for m in finder.find(t)] if t else [] for t in part.to_pylist()], kind)

    return matches


def benchmark_matches(benchmark: DataFrame, text: Column, id_column: str = "item_id", text_column: str = "text",
                      edited: float = EDITED, short: bool = False) -> Column:
    """A column with the benchmark items found in `text`: an array of MATCHES, empty where it is clean.

    With `short`, it also has the items that may occur by chance.
    """
    spark = benchmark.sparkSession
    items = benchmark.where(F.length(F.trim(text_column)) > 0).select(F.col(id_column).cast("long"), text_column)
    size = items.agg(F.sum(F.length(text_column))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(text_column), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast([(i, t) for i, t in ((r[0], normal(r[1])) for r in rows) if t and (short or not is_short(t))])
        found.append(_matches(shared, edited)(text))
    return F.concat(*found) if len(found) > 1 else found[0]
