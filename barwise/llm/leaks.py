"""Benchmark items that leak into texts, with the fewest edits between an item and any stretch of a text.

Texts and items compare by their letters and digits alone: in Unicode form NFC and lower case, whatever else stands
between words is one space.  An item of `n` characters may be edited `n * EDITED` times, rounded down.

Each item is cut into a few more pieces than it may have edits, so that some pieces of every match stayed as they were.
An automaton finds all pieces in one pass.  Only where enough different pieces stand about as far apart as in the
item is the edit distance computed, bit-parallel.  Both steps lose no match.

Items are broadcast in blocks of bounded size, and every block is held against all texts.  Null texts and those
without letters or digits match nothing, as items and as texts.  Items with equal texts are found each under its own
id; an item id that repeats counts once, with its nearest text.  Empty tables give no matches.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .benchmark import BLOCK_CHARACTERS, nearest_end, pieces

EDITED = 0.1
# Items that may have so many edits must show two pieces, others one.
TWO_PIECES_FROM = 5
_BETWEEN = regex.compile(r"[^\p{L}\p{Nd}]+")


def plain(text: str | None) -> str:
    """Letters and digits in lower case, with one space for all that stands between them."""
    return _BETWEEN.sub(" ", unicodedata.normalize("NFC", text or "").lower()).strip(" ")


class LeakFinder:
    """Finds the items of one block, given as (key, text), in texts."""

    def __init__(self, items: list[tuple], edited: float = EDITED):
        import ahocorasick

        keys: dict[str, list] = {}
        for key, text in items:
            if plain(text):
                keys.setdefault(plain(text), []).append(key)
        # The small addend keeps products such as 0.1 * 30 from falling below a whole number.
        self.items = [(text, of, int(len(text) * edited + 1e-9)) for text, of in keys.items()]
        self.hits = ahocorasick.Automaton()
        places: dict[str, list] = {}
        for k, (text, _, budget) in enumerate(self.items):
            for start, piece in pieces(text, budget + (budget >= TWO_PIECES_FROM)):
                places.setdefault(piece, []).append((k, start, start + len(piece)))
        for piece, of in places.items():
            self.hits.add_word(piece, of)
        if places:
            self.hits.make_automaton()

    def _stretches(self, starts: list[tuple[int, int]], size: int, budget: int) -> Iterator[tuple[int, int]]:
        """The parts of a text to search, from where an item would start by each hit, and the hit's piece."""
        starts.sort()
        if budget >= TWO_PIECES_FROM:
            # The last hits of two different pieces; pieces of one match differ by `budget` at most.
            kept, last, other = set(), None, None
            for hit in starts:
                if last and last[1] != hit[1]:
                    other = last
                if other and other[1] != hit[1] and hit[0] - other[0] <= budget:
                    kept.update((other[0], hit[0]))
                last = hit
            places = sorted(kept)
        else:
            places = [at for at, _ in starts]
        left = right = None
        for at in places:
            a, b = max(0, at - budget), at + size + budget
            if right is not None and a <= right:
                right = b
                continue
            if right is not None:
                yield left, right
            left, right = a, b
        if right is not None:
            yield left, right

    def find(self, text: str | None) -> dict:
        """The fewest edits for the key of each item that leaks into the text."""
        words, found, starts = plain(text), {}, {}
        if not words or not len(self.hits):
            return found
        for last, of in self.hits.iter(words):
            for k, piece, reach in of:
                starts.setdefault(k, []).append((last + 1 - reach, piece))
        for k, hits in starts.items():
            item, keys, budget = self.items[k]
            best = budget + 1
            for a, b in self._stretches(hits, len(item), budget) if budget else [(0, 0)]:
                best = min(best, nearest_end(item, words[a:b])[0] if budget else 0)
                if best == 0:
                    break
            if best <= budget:
                for key in keys:
                    found[key] = min(best, found.get(key, best))
        return found


def _leaks(shared, edited: float):
    @F.arrow_udf("array<struct<item_table: string, item_id: bigint, distance: int>>")
    def leaks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(shared.value, edited)
        kind = pa.list_(pa.struct([("item_table", pa.string()), ("item_id", pa.int64()), ("distance", pa.int32())]))
        for part in texts:
            yield pa.array([[{"item_table": t, "item_id": i, "distance": d} for (t, i), d in finder.find(text.as_py()).items()]
                            for text in part], kind)

    return leaks


def leaked_items(items: DataFrame, texts: DataFrame, edited: float = EDITED) -> DataFrame:
    """Each text and item that leaks into it, as `text_table`, `text_id`, `item_table`, `item_id` and `distance`.

    `items` has the columns `item_table`, `item_id` and `text`; `texts` has `text_table`, `text_id` and `text`.
    """
    items = items.where("text is not null").select("item_table", F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    found: list[Column] = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        shared = items.sparkSession.sparkContext.broadcast([((r[0], r[1]), r[2]) for r in rows])
        found.append(_leaks(shared, edited)(F.col("text")))
    leaks = texts.select("text_table", "text_id", F.explode(F.concat(*found)).alias("leak")).select("text_table", "text_id", "leak.*")
    if blocks == 1:
        return leaks
    return leaks.groupBy("text_table", "text_id", "item_table", "item_id").agg(F.min("distance").alias("distance"))
