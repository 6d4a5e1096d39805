"""Near-duplicate documents: a join of word-shingle sets by Jaccard similarity, and its components.

Candidates come from prefixes.  Shingles have one order for all documents: first those that only one
document has, then rare ones, then frequent ones.  Two sets that are similar enough share so many
shingles that the start of their orders must agree somewhere.  Rare shingles of a prefix are indexed one
by one.  Frequent ones are indexed as pairs within a class, and the prefix is extended by one shingle for
each class it touches, so that a shared pair is certain; pairs find fewer unrelated documents.  Every
candidate is then verified on its whole set.  How often a shingle occurs is estimated by a count-min
sketch of the whole corpus; wrong estimates change the work, never the result.

The smaller set of a pair may lack about half as many shingles as the larger one, so it needs a shorter
prefix.  Only pairs that meet in the smaller set's short prefix are compared.  Pages made from one
template, which share most words but aren't similar enough, rarely meet there: what they have in
common is frequent, and comes last in their orders.

Documents with equal sets form a class, of which one is compared.  In a group of near copies each class
is first compared with one central class; what that connects needs no further comparison, so that
a group's pairs are never listed.

Documents without words, or with null text, have an empty set and no links.  Null ids and repeated ids or
rows are allowed: rows are linked by their texts.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import materialize
from .components import connected_components
from .sketch import SLICE_BITS, cells_for, cells_of, may_reach, reaches, unpacked
from .words import chunks, hashed_words, mix, sequence_hashes

SHINGLE_WORDS = 5
SIMILARITY = 80
# Shingles that occur at least so often are indexed as pairs.  Each level comes later in the order.
LEVELS = [64, 256, 1024, 4096, 16384]
# Frequent shingles fall into so many classes, for sets of at least so many shingles.
CLASSES = {22: 2, 128: 16}
# Bits that tell whether a set has an odd number of the shingles that fall on each.
PARITY_BITS = 1024

SETS = "id long, text_hash long, n_shingles long, set_key binary, n_unique long, signatures array<long>, n_short int, shared binary, parity array<long>"


def shingle_sets(texts: list, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words is one shingle."""
    words, counts = hashed_words(texts, lower=True)
    full, out, start = sequence_hashes(words, length), [], 0
    for n in counts.tolist():
        if n >= length:
            out.append(np.unique(full[start:start + n - length + 1]))
        else:
            out.append(sequence_hashes(words[start:start + n], n) if n else np.zeros(0, np.uint64))
        start += n
    return out


def _prefix(rare: np.ndarray, common: np.ndarray, missing: int, classes: int) -> list[np.ndarray]:
    """Signatures of the shortest prefix that counts `missing` tokens.

    Each rare token counts one, and each class of frequent tokens counts one less than its tokens.
    Without classes, single tokens of any kind are signatures.
    """
    if missing <= 0:
        return []
    salt = np.uint64(classes + 1)
    if not classes:
        return [mix(np.concatenate([rare, common])[:missing] ^ salt)]
    parts = [mix(rare[:missing] ^ salt)]
    missing -= len(rare)
    if missing > 0:
        kind = (mix(common.copy()) % np.uint64(classes)).astype(np.int64)
        # The first token of a class adds nothing yet.
        adds = np.ones(len(common), np.int64)
        adds[np.unique(kind, return_index=True)[1]] = 0
        stop = int(np.searchsorted(np.cumsum(adds), missing)) + 1
        for k in range(classes):
            own = common[:stop][kind[:stop] == k]
            i, j = np.triu_indices(len(own), 1)
            parts.append(mix(mix(own[i]) + own[j] + salt))
    return parts


def _classes(n: int) -> int:
    """The number of classes for pairs whose smaller set has `n` shingles; 0 if it is too small for pairs."""
    return max((classes for least, classes in CLASSES.items() if n >= least), default=0)


def signatures(tokens: np.ndarray, repeated: np.ndarray, level: np.ndarray, similarity: int) -> tuple[np.ndarray, int]:
    """What a set is indexed under, and how many of these, the first ones, it has as the smaller of two sets.

    `repeated` tells of each token whether other sets may have it, and `level` how frequent it is, 0 if rare.
    Two similar sets share a signature that the smaller one has as such.  A prefix needs one token more than
    a similar set may lack; tokens that no other set has count, but aren't indexed.
    """
    n, unique = len(tokens), int((~repeated).sum())
    rare = tokens[repeated & (level == 0)]
    common = tokens[level > 0]
    common = common[np.argsort(level[level > 0], kind="stable")]
    # The partner has at least n tokens if it is the larger one, else at least `least`.
    least = -(-similarity * n // 100)
    own = _classes(n)
    short = _prefix(rare, common, n - -(-2 * similarity * n // (100 + similarity)) + 1 - unique, own)
    short = np.concatenate([np.zeros(0, np.uint64), *short])
    long = [part for classes in sorted({_classes(m) for m in [least, n, *CLASSES] if least <= m <= n})
            for part in _prefix(rare, common, n - least + 1 - unique, classes)]
    long = np.concatenate([np.zeros(0, np.uint64), *long])
    return np.concatenate([short, long[~np.isin(long, short)]]), len(short)


def _parity(tokens: np.ndarray) -> np.ndarray:
    odd = np.bincount((tokens % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _indexed_sets(texts: DataFrame, length: int, similarity: int) -> DataFrame:
    """Each row's set, as SETS; within a chunk only the first of equal sets has its signatures."""
    cells = cells_for(texts, "text", 1.1)
    repeated, *frequent = may_reach(texts, "text", lambda t: np.concatenate([np.zeros(0, np.uint64), *shingle_sets(t, length)]),
                                    cells, [2, *LEVELS])
    # Few cells are frequent: a list of them takes less memory than bits for all.
    width = 1 << SLICE_BITS
    reached = [np.concatenate([np.flatnonzero(np.unpackbits(unpacked([s]))) + i * width for i, s in enumerate(bits)]).astype(np.uint32)
               for bits in frequent]
    levels = np.zeros(len(reached[0]), np.uint8)
    for cell in reached:
        levels[np.searchsorted(reached[0], cell)] += 1
    shared = texts.sparkSession.sparkContext.broadcast((repeated, reached[0], levels))

    def index(batches):
        import pyarrow as pa

        repeated = unpacked(shared.value[0])
        frequent, levels = np.append(shared.value[1], np.uint32(2**32 - 1)), np.append(shared.value[2], np.uint8(0))
        for part in chunks(batches, "text"):
            seen, rows = set(), []
            for tokens in shingle_sets(part.column("text").to_pylist(), length):
                if not len(tokens):
                    rows.append((0, None, 0, None, None, None, None))
                    continue
                key = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
                many = reaches(repeated, tokens)
                found, n_short = np.zeros(0, np.uint64), 0
                if key not in seen:
                    seen.add(key)
                    cell = cells_of(tokens, len(repeated) << 3)
                    place = np.searchsorted(frequent[:-1], cell)
                    level = np.where(many & (frequent[place] == cell), levels[place], 0)
                    found, n_short = signatures(tokens, many, level, similarity)
                rows.append((len(tokens), key, int((~many).sum()), found.view(np.int64) if len(found) else None, n_short,
                             tokens[many].tobytes() if len(found) else None, _parity(tokens) if len(found) else None))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.list_(pa.int64())]
            table = pa.table([part.column("id"), part.column("text_hash"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                             names=[x.strip().split(" ")[0] for x in SETS.split(",")])
            yield from table.to_batches(max_chunksize=2_000)

    return materialize(texts.mapInArrow(index, SETS), "shingle-sets")


@F.pandas_udf(LongType())
def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                      for a, b in zip(left, right)], dtype="int64")


def _may_link(similarity: int) -> Column:
    """Whether classes a and b can be similar, from their sizes and unique shingles alone."""
    most = F.least(F.col("a.n") - F.col("a.u"), F.col("b.n") - F.col("b.u"))
    return most * (100 + similarity) >= similarity * (F.col("a.n") + F.col("b.n"))


def _parity_allows(similarity: int) -> Column:
    """Whether the parity bits leave room for similarity: each shingle of one set alone changes at most one bit."""
    different = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_BITS // 64))
    return different * (100 + similarity) <= (100 - similarity) * (F.col("a.n") + F.col("b.n"))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar."""
    side = lambda k: sets.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"shared_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", _common("shared_a", "shared_b"))
    return both.where(F.col("common") * (100 + similarity) >= similarity * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def similar_groups(docs: DataFrame, length: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `similarity` percent.

    Returns for each row its id, `text_hash` (xxhash64 of its text), `n_shingles`, `component_id` (the least
    id that links reach, its own included) and `group_key` (equal within a group, null for empty sets).
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"),
                        F.col(text_column).cast("binary").alias("text"))
    rows = _indexed_sets(texts, length, similarity)
    indexed = (rows.where("signatures is not null").dropDuplicates(["set_key"])
               .select(F.col("set_key").alias("key"), F.col("n_shingles").alias("n"), F.col("n_unique").alias("u"), "signatures", "n_short", "shared", "parity"))
    sets = materialize(indexed, "indexed-sets")
    entries = (sets.select(F.posexplode("signatures").alias("place", "signature"), "n_short", "key", "n", "u")
               .select("signature", "key", "n", "u", (F.col("place") < F.col("n_short")).alias("short")))
    # The centre of a signature's classes is the one with the fewest shingles of its own.
    centres = entries.groupBy("signature").agg(F.min(F.struct("u", "key", "n")).alias("b"), F.count("*").alias("size"), F.bool_or("short").alias("met")).where("size > 1 and met").drop("size", "met")
    entries = materialize(entries.join(centres, "signature"), "signatures")
    nearest = (entries.select("key", F.struct("n", "u", "key").alias("a"), "b").where(F.col("key") != F.col("b.key"))
               .where(_may_link(similarity)).groupBy("key").agg(F.min("b").alias("b")).select(F.col("key").alias("a"), F.col("b.key").alias("b")))
    links = materialize(_verified(nearest, sets, similarity), "links")
    groups = connected_components(links)

    # What is left: classes that share a signature but are not connected yet.  One of each such pair
    # isn't in the centre's group.
    grouped = (entries.join(groups.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("group", F.coalesce("component", "key")).drop("component"))
    grouped = (grouped.join(groups.select(F.col("node").alias("centre"), "component"), F.col("b.key") == F.col("centre"), "left")
               .select("signature", "key", "n", "u", "short", "group", (F.col("group") != F.coalesce("component", "b.key")).alias("apart")))
    grouped = materialize(grouped, "grouped-signatures")
    unsettled = grouped.join(grouped.where("apart").select("signature").distinct(), "signature", "left_semi").join(sets.select("key", "parity"), "key")
    unsettled = materialize(unsettled.select("signature", "apart", "short", F.struct("n", "u", "key", "group", "parity").alias("a")), "unsettled-signatures")
    # Either set of a pair may be the smaller one, which has the signature in its short prefix.
    apart, others = unsettled.where("apart"), unsettled.select("signature", F.col("short").alias("short_b"), F.col("a").alias("b"))
    pairs = (apart.where("short").join(others, "signature").where("a.n <= b.n")
             .unionByName(apart.join(others.where("short_b"), "signature").where("b.n <= a.n")))
    rest = (pairs.where((F.col("a.group") != F.col("b.group")) & _may_link(similarity) & _parity_allows(similarity))
            .select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct())
    more = materialize(_verified(rest, sets, similarity), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    ids = rows.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("least"))
    ids = ids.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("group_key", F.coalesce("component", "set_key"))
    least = ids.groupBy("group_key").agg(F.min("least").alias("least"))
    found = ids.select("set_key", "group_key").join(least, "group_key")
    return (rows.select("id", "text_hash", "n_shingles", "set_key").join(found, "set_key", "left")
            .select(F.col("id").alias(id_column), "text_hash", "n_shingles", F.coalesce("least", "id").alias("component_id"), "group_key"))
