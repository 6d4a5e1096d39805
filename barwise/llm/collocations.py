"""Collocations: phrases of two to four words that occur together more often than their parts would suggest.

Most word sequences of a corpus are rare, and too many to group.  So a first pass finds those that may be
frequent.  Sequences are dealt by their hashes over partitions, and each partition keeps a Misra-Gries summary:
counters for some sequences, which all fall together whenever there are too many.  Summaries of parts of the corpus
merge into one of the whole.  With more counters than a partition's sequences divided by `least`, no count ever falls
by `least`, so every sequence that occurs so often survives.  A second pass counts the survivors exactly.

Text is cut into pieces at punctuation and line ends, and pieces into words at spaces and tabs; A-Z compare without
case.  Everything is counted by language; rows without one count as `und`.  Null and empty texts have no words.  Rows
that repeat count again.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import chunks, mix

LONGEST, LEAST, INSIDE = 4, 30, 80
# Text whose words are held as objects at a time, and text for each partition of the summaries.
BLOCK_BYTES, PARTITION_BYTES = 1 << 20, 16 << 20
# Survivors that are broadcast at a time; beyond that, further passes count the others.
SURVIVORS = 16_000_000
# Sequences that are summarised, and phrases that are counted, before a task sends them on.
SENT, HELD = 4_000_000, 1_500_000

ROOM = 4

_END = b"\xff"  # a byte that no text has
_FOLD = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text, with a mark at the end of each piece."""
    return [*text.translate(_FOLD).replace(_END, b" \xff ").split(), _END] if text else []


def _blocks(batches):
    """Tokens of about `BLOCK_BYTES` of text at a time: the tokens, their hashes, and the language of each as a number."""
    for part in chunks(batches, "text", BLOCK_BYTES):
        languages, codes = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
        held, counts = [], []
        for text in part.column("text").to_pylist():
            found = tokens(text)
            held += found
            counts.append(len(found))
        if held:
            words = np.empty(len(held), dtype=object)
            words[:] = held
            yield held, hash_array(words), languages, np.repeat(codes, counts)


def _sequences(hashes: np.ndarray, languages: np.ndarray, codes: np.ndarray, longest: int):
    """For each length, the hash of every sequence of words within a piece, and where it starts."""
    salt = mix(hash_array(languages))[codes]  # mixed, or the word "de" in a text of "es" would be "es" in one of "de"
    inside = hashes != hash_array(np.array([_END], dtype=object))[0]
    out, whole = mix(hashes ^ salt), inside
    for length in range(1, longest + 1):
        if length > 1:
            n = len(hashes) - length + 1
            if n <= 0:
                return
            out, whole = mix(out[:n] + hashes[length - 1:]), whole[:n] & inside[length - 1:]
        start = np.flatnonzero(whole)
        yield length, out[start], start


def summary(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters into one Misra-Gries summary of at most `capacity`, sorted by key, and how far its counts fell."""
    both = np.sort((keys.astype(np.uint64) << np.uint64(32)) | np.minimum(counts, 2**31).astype(np.uint64))
    keys = (both >> np.uint64(32)).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    counts = np.add.reduceat((both & np.uint64(2**32 - 1)).astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    keys, fall = keys[first], 0
    if len(keys) > capacity:
        fall = int(np.partition(counts, -capacity - 1)[-capacity - 1])
        keys, counts = keys[counts > fall], counts[counts > fall] - fall
    return keys, counts, fall


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as four planes of bytes: the upper ones are nearly all zero and compress away."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _survivors(texts: DataFrame, bits: int, least: int, longest: int) -> DataFrame:
    """The upper bits of the hashes of all sequences that may occur `least` times: `part` and sorted `keys`."""
    def summarise(batches):
        import pyarrow as pa

        def send(found):
            every = np.concatenate(found)
            found.clear()
            every >>= np.uint64(32 - bits)
            every.sort()
            first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
            keys, n = every[first], np.diff(np.append(first, len(every)))
            edges = np.searchsorted(keys, np.arange((1 << bits) + 1).astype(np.uint64) << np.uint64(32))
            own = [(p, keys[a:b].astype(np.uint32), n[a:b]) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, *_ in own], pa.int32()), "mass": pa.array([int(c.sum()) for *_, c in own], pa.int64()),
                "gaps": pa.array([_planes(np.diff(k, prepend=k.dtype.type(0))) for _, k, _ in own], pa.binary()),
                "counts": pa.array([_planes(c) for *_, c in own], pa.binary())})

        found, size = [], 0
        for _, hashes, languages, codes in _blocks(batches):
            for _, sequence, _ in _sequences(hashes, languages, codes, longest):
                found.append(sequence)
                size += len(sequence)
            if size > SENT:
                yield send(found)
                size = 0
        if size:
            yield send(found)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        # More counters than sequences divided by `least`: in all, counts fall by less than `least`.  With several
        # times as many they fall less, and fewer rare sequences survive too.
        capacity = ROOM * int(parts["mass"].sum()) // least + 1
        keys, counts, fallen = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
        waiting, size = [], 0
        for i, (gaps, n) in enumerate(zip(parts["gaps"], parts["counts"])):
            waiting.append((np.cumsum(_numbers(gaps), dtype=np.uint32), _numbers(n).astype(np.int64)))
            size += len(waiting[-1][0])
            if size > 3 * capacity or i + 1 == len(parts):
                keys, counts, fall = summary(np.concatenate([keys, *[k for k, _ in waiting]]), np.concatenate([counts, *[c for _, c in waiting]]), capacity)
                fallen, waiting, size = fallen + fall, [], 0
        kept = keys[counts + fallen >= least]
        return pd.DataFrame({"part": [parts["part"].iloc[0]], "n": [len(kept)], "keys": [kept.tobytes()]})

    found = texts.mapInArrow(summarise, "part int, mass long, gaps binary, counts binary")
    return found.groupBy("part").applyInPandas(merge, "part int, n long, keys binary")


class _Tally:
    """Counts by hash, each with the words that it stands for."""

    def __init__(self):
        self.hashes, self.counts, self.names = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)

    def add(self, hashes: np.ndarray, counts: np.ndarray, name) -> None:
        """Add counts of distinct, sorted hashes; `name` tells the words of one of them by its index."""
        place = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[place] == hashes
        known &= place < len(self.hashes)
        self.counts[place[known]] += counts[known]
        new = np.flatnonzero(~known)
        names = np.empty(len(new), object)
        names[:] = [name(i) for i in new.tolist()]
        self.hashes = np.insert(self.hashes, place[new], hashes[new])
        self.counts = np.insert(self.counts, place[new], counts[new])
        self.names = np.insert(self.names, place[new], names)


def _exact_counts(texts: DataFrame, survivors: np.ndarray, bits: int, longest: int, totals: bool) -> DataFrame:
    """How often the surviving sequences occur in parts of the corpus.

    One row has all sequences of a language whose hashes fall to one `part`, as `phrases` by line and their
    `counts`.  With `totals`, part -1 counts all words of a language.
    """
    # A filter that most other sequences fail at once; the sorted list then decides.
    width = 26
    marks = np.zeros(1 << width, bool)
    marks[(survivors & np.uint64((1 << width) - 1)).astype(np.int64)] = True
    shared = texts.sparkSession.sparkContext.broadcast((np.packbits(marks), survivors))

    def count(batches):
        import pyarrow as pa

        marks, survivors = shared.value
        held: dict = {}

        def send(language):
            found = held.pop(language)
            edges = np.searchsorted(found.hashes >> np.uint64(63 - bits), np.arange((2 << bits) + 1).astype(np.uint64))
            own = [(p, a, b) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([language] * len(own), pa.string()), "part": pa.array([p for p, *_ in own], pa.int32()),
                "phrases": pa.array([b"\n".join(found.names[a:b]) for _, a, b in own], pa.binary()),
                "counts": pa.array([found.counts[a:b] for _, a, b in own], pa.list_(pa.int64()))})

        words_of: dict = {}
        for words, hashes, languages, codes in _blocks(batches):
            for length, sequence, start in _sequences(hashes, languages, codes, longest):
                if length == 1:
                    for language, n in zip(languages, np.bincount(codes[start], minlength=len(languages)).tolist()):
                        words_of[language] = words_of.get(language, 0) + n
                key = sequence >> np.uint64(32 - bits)
                low = (key & np.uint64((1 << width) - 1)).astype(np.int64)
                maybe = np.flatnonzero((marks[low >> 3] >> (7 - (low & 7)).astype(np.uint8)) & 1)
                if not len(maybe):
                    continue
                place = np.minimum(np.searchsorted(survivors, key[maybe]), len(survivors) - 1)
                maybe = maybe[survivors[place] == key[maybe]]
                found, first, n = np.unique(sequence[maybe], return_index=True, return_counts=True)
                at = start[maybe[first]]
                for code in np.unique(codes[at]).tolist():
                    own = np.flatnonzero(codes[at] == code)
                    tally = held.setdefault(languages[code], _Tally())
                    tally.add(found[own], n[own], lambda i: b" ".join(words[at[own[i]]:at[own[i]] + length]))
            for language in [k for k, tally in held.items() if len(tally.hashes) > HELD]:
                yield send(language)
        for language in list(held):
            yield send(language)
        if totals and words_of:
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(list(words_of), pa.string()), "part": pa.array([-1] * len(words_of), pa.int32()),
                "phrases": pa.array([b""] * len(words_of), pa.binary()), "counts": pa.array([[n] for n in words_of.values()], pa.list_(pa.int64()))})

    return texts.mapInArrow(count, "lang string, part int, phrases binary, counts array<long>")


def _summed(parts: pd.DataFrame) -> pd.DataFrame:
    """The counts of one language and part, from all parts of the corpus."""
    total: dict = {}
    for phrases, counts in zip(parts["phrases"], parts["counts"]):
        for phrase, n in zip(phrases.split(b"\n"), counts.tolist()):
            total[phrase] = total.get(phrase, 0) + n
    return pd.DataFrame({"lang": parts["lang"].iloc[0], "phrase": list(total), "a": list(total.values())})


def frequent_sequences(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, text_column: str = "text",
                       language_column: str = "lang") -> DataFrame:
    """Every sequence of up to `longest` words that occurs at least `least` times: `lang`, `phrase`, exact count `a`.

    One row for each language has no phrase, and counts all its words.
    """
    texts = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = min(20, int(size / PARTITION_BYTES).bit_length())
    parts = materialize(_survivors(texts, bits, least, longest), "frequent")
    counts, start, held = None, 0, 0
    sizes = {r["part"]: r["n"] for r in parts.select("part", "n").collect()}
    for part in range(1 << bits):
        held += sizes.get(part, 0)
        if part + 1 == 1 << bits or held + sizes.get(part + 1, 0) > SURVIVORS:
            rows = parts.where(F.col("part").between(start, part)).select("part", "keys").orderBy("part").collect()
            keys = [np.frombuffer(r["keys"], np.uint32).astype(np.uint64) + (np.uint64(r["part"]) << np.uint64(32)) for r in rows]
            found = _exact_counts(texts, np.concatenate([np.zeros(0, np.uint64), *keys]), bits, longest, totals=start == 0)
            counts, start, held = found if counts is None else counts.unionByName(found), part + 1, 0
    counts = counts.groupBy("lang", "part").applyInPandas(_summed, "lang string, phrase binary, a long")
    counts = counts.select("lang", F.nullif(F.col("phrase").cast("string"), F.lit("")).alias("phrase"), "a")
    return counts.where((F.col("a") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, best: int = 2000, least: int = LEAST, longest: int = LONGEST, inside: int = INSIDE,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The `best` phrases of each language, with how often they and their parts occur.

    A phrase cut in two is scored by its count `a` against the counts `l` and `r` of both parts, as
    2000000 a / (l + r); its weakest cut counts.  Phrases that mostly (`inside` percent) occur within a longer
    one are left out.  `n` is the number of words of the language.
    """
    counts = materialize(frequent_sequences(docs, least, longest, text_column, language_column), "sequences")
    totals = counts.where("phrase is null").select("lang", F.col("a").alias("n"))
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    side = lambda part, n: counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(n))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # All shorter phrases within each phrase, with the count of the most frequent one around them.
    n = F.size("words")
    parts = phrases.where(n > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), n - 1)).alias("size"))
    parts = parts.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), n - F.col("size") + 1)).alias("start"))
    around = (parts.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase"))
              .agg(F.max("a").alias("longer")))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside))

    # The best of each share of a language's phrases first, so that no task ranks all of them.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share"))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
