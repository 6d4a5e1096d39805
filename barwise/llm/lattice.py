"""Log-probabilities of whole texts under a unigram model of subwords, over all segmentations.

The pieces are those of an existing vocabulary.  Its scores rank them by frequency; Zipf's law turns
ranks into first weights, and expectation-maximisation over the words of the training documents fits
them.  Each distinct word counts once there, because paths matter most for words not seen before.
A word's lattice has an arc for every piece that fits, and the forward recursion, in log space, sums all
paths.  Each word seen in training is also a piece by itself, as far as its count supports it:

    P(word) = (count + strength * P(paths)) / (N + strength)

`strength` is chosen by the leave-one-out likelihood of the training words.  Words repeat more within a text
than across texts, so those of a text are drawn as from a Polya urn: with `t` words drawn, `k` of them this
one, the next is this one with probability `(k + URN * P(word)) / (t + URN)`.  That doesn't depend on the order
of the words, so a text's score is a sum over its distinct words.  All counts come from all training texts.

Frequent words, of which there is a fixed number at most, are broadcast with their scores; rare ones are
joined.  Null and empty texts hold only the end.  Repeated rows are scored each on their own, with equal
results; an empty table gives an empty result.  Without training texts every word has only its paths.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import chunks

ROUNDS = 2
# A word is broadcast if it makes up at least one in so many training tokens; there can't be more.
FREQUENT_ONE_IN = 1 << 20
# Candidates for `strength`, as shares of the training tokens.
STRENGTHS = [2.0 ** k for k in range(-12, 2)]
# Bytes of words whose lattices are held at a time.  They take about 130 times as much; a longer word is handled alone.
WORDS_BYTES = 1 << 19
# How many words of the model's own weigh as much as the text so far.
URN = 800.0


def vocabulary(model_file: str) -> dict[str, float]:
    """Pieces and first log-weights of a sentencepiece model.

    Pieces are strings of bytes (as Latin-1) in lower case, with a space for the mark of a word's start.
    All single bytes are pieces, so that every word has a path.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    weights: dict[str, float] = {chr(b): 0.0 for b in range(256)}
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    for rank, i in enumerate(sorted(kept, key=lambda i: -model.get_score(i))):
        piece = model.id_to_piece(i).replace("▁", " ").encode().lower().decode("latin-1")
        if " " not in piece[1:]:
            weights[piece] = weights.get(piece, 0.0) + 1 / (rank + 10)
    total = sum(weights.values()) + 256e-6
    return {p: math.log((w + 1e-6 * (len(p) == 1)) / total) for p, w in weights.items()}


class Lattice:
    """The lattices of many words at once, for given log-weights of the pieces."""

    def __init__(self, pieces: list[str], weights: np.ndarray):
        self.weights, self.lengths = weights, np.array([len(p) for p in pieces])
        keys = np.array([self._key(p.encode("latin-1")) for p in pieces], np.uint64)
        self.piece = np.argsort(keys)
        self.keys = keys[self.piece]
        # Most runs of characters aren't pieces; one look at this table tells so.
        self.taken = np.zeros(1 << 20, bool)
        self.taken[keys >> np.uint64(44)] = True

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for b in piece:
            key = (key + b + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
        return key

    def _pieces_in(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces end in a text, and which; in the order of their ends."""
        letters = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        key, ends, found = np.zeros(len(letters), np.uint64), [], []
        for n in range(1, min(int(self.lengths.max()), len(letters)) + 1):
            key = (key[:len(letters) - n + 1] + letters[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
            at = np.flatnonzero(self.taken[key >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
            right = self.keys[place] == key[at]
            ends.append(at[right] + n)
            found.append(self.piece[place[right]])
        ends, found = np.concatenate(ends), np.concatenate(found)
        order = np.argsort(ends, kind="stable")
        return ends[order], found[order]

    def _forward(self, words: list[bytes]):
        """Arcs of all words, each after a space: from, to, piece and word; the words' ends; log-sums of paths.

        Places are numbered so that each word has a start and an end of its own.
        """
        ends, piece = self._pieces_in(b"".join([b" " + w for w in words]))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word = np.repeat(np.arange(len(words)), sizes)[ends - 1]
        target = ends + word
        source = target - self.lengths[piece]
        end = np.cumsum(sizes) + np.arange(len(words))
        start = end - sizes
        alpha = np.full(int(end[-1]) + 1, -np.inf)
        alpha[start] = 0.0
        self._sweep(source, target, self.weights[piece], target - start[word], alpha)
        return source, target, piece, word, end, alpha

    @staticmethod
    def _sweep(source, target, weight, depth, values):
        """Log-sum the arcs into their targets, all arcs of one depth at a time.

        Arcs of one depth must come in the order of their targets.
        """
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        source, target, weight, depth = source[order], target[order], weight[order], depth[order]
        steps = np.flatnonzero(np.diff(depth, prepend=-1))
        for a, b in zip(steps.tolist(), [*steps[1:].tolist(), len(order)]):
            x, t = values[source[a:b]] + weight[a:b], target[a:b]
            first = np.flatnonzero(np.diff(t, prepend=-1))
            most = np.maximum.reduceat(x, first)
            x = np.exp(x - np.repeat(most, np.diff(np.append(first, b - a))))
            values[t[first]] = most + np.log(np.add.reduceat(x, first))

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's probability over all segmentations."""
        if not words:
            return np.zeros(0)
        *_, end, alpha = self._forward(words)
        return alpha[end]

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words."""
        source, target, piece, word, end, alpha = self._forward(words)
        order = np.argsort(source, kind="stable")
        source, target, piece, word = source[order], target[order], piece[order], word[order]
        beta = np.full(len(alpha), -np.inf)
        beta[end] = 0.0
        self._sweep(target, source, self.weights[piece], end[word] - source, beta)
        share = np.exp(alpha[source] + self.weights[piece] + beta[target] - alpha[end][word])
        return np.bincount(piece, share, len(self.weights))


def word_counts(texts: DataFrame) -> DataFrame:
    """Each distinct word of `text` with `n`, its count in rows that aren't `held_out` (0 or more)."""
    def count(batches):
        import pyarrow as pa

        for part in chunks(batches, "text"):
            learnt, other = Counter(), set()
            for text, held_out in zip(part.column("text").to_pylist(), part.column("held_out").to_pylist()):
                (other if held_out else learnt).update((text or b"").lower().split())
            other.difference_update(learnt)
            words = [*learnt, *other]
            table = pa.table({"word": pa.array(words, pa.binary()), "n": pa.array([*learnt.values(), *[0] * len(other)], pa.int64())})
            yield from table.to_batches(max_chunksize=100_000)

    return texts.select("text", "held_out").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fitted(counts: DataFrame, first: dict[str, float], rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """Pieces and their log-weights, fitted to the distinct training words."""
    spark, pieces = counts.sparkSession, list(first)
    weights = np.array([first[p] for p in pieces])
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, weights))

        def expect(batches, shared=shared):
            import pyarrow as pa

            lattice, total = Lattice(*shared.value), 0.0
            for part in chunks(batches, "word", WORDS_BYTES):
                total = total + lattice.expected(part.column("word").to_pylist())
            if not isinstance(total, float):
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        rows = counts.where("n > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
        found = np.full(len(pieces), 1e-3)
        for piece, n in rows:
            found[piece] += n
        weights = np.log(found / found.sum())
    return pieces, weights


def score_texts(docs: DataFrame, held_out: Column, vocabulary_file: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every text by a model learnt from the rows that are not `held_out`.

    Returns the id, `held_out`, `n_tokens` (words and one end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (a word model with add-one smoothing) and `score`, both as log10.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).cast("binary").alias("text"))
    counts = materialize(word_counts(texts), "word-counts")
    ends = texts.where(~F.col("held_out")).count()
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct = seen[0] + ends, seen[1] + (ends > 0)
    model = spark.sparkContext.broadcast(fitted(counts, vocabulary(vocabulary_file)))
    # The share of places at which a text ends.
    end = (ends + 1) / (total + 2)

    def paths(batches):
        import pyarrow as pa

        lattice = Lattice(*model.value)
        for part in chunks(batches, "word", WORDS_BYTES):
            p = lattice.log_probability(part.column("word").to_pylist()) / math.log(10)
            yield from part.append_column("paths", pa.array(p)).to_batches()

    words = materialize(counts.mapInArrow(paths, "word binary, n long, paths double"), "word-paths")
    # Left out once, a word of count n is seen n - 1 times in the other tokens.
    drawn = seen[0]
    strengths = [max(1.0, drawn * s) for s in STRENGTHS]
    likelihoods = words.where("n > 0").agg(*[
        F.sum(F.col("n") * F.greatest(F.log10((F.col("n") - 1 + s * F.pow(F.lit(10.0), "paths")) / max(drawn - 1 + s, 1.0)), F.lit(-300.0))) for s in strengths]).first()
    strength = max(zip([x if x is not None else 0.0 for x in likelihoods], strengths))[1]

    # log10 of n + strength * 10^paths, also where the power is too small for a double.
    both = F.when(F.col("n") > 0, F.log10(F.col("n") + strength * F.pow(F.lit(10.0), "paths"))).otherwise(math.log10(strength) + F.col("paths"))
    words = words.select("word", (F.col("n") > 0).cast("long").alias("known"), "n", (both - math.log10(drawn + strength)).alias("score"),
                         F.log10((F.col("n") + 1) / (total + distinct + 1)).alias("base"))
    frequent = words.where(F.col("n") * FREQUENT_ONE_IN >= max(1, total)).where("n > 0")
    table = spark.sparkContext.broadcast({bytes(r.word): (r.score + math.log10(URN), r.base) for r in frequent.select("word", "score", "base").toLocalIterator()})

    def look_up(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        known, row, ln10 = table.value, TaskContext.get().partitionId() << 40, math.log(10)
        for part in chunks(batches, "text", 4 << 20):
            out = []
            for text in part.column("text").to_pylist():
                tokens = Counter((text or b"").lower().split())
                n, rare, times, base = tokens.total(), [], [], 0.0
                score = (math.lgamma(URN) - math.lgamma(n + URN)) / ln10 + n * math.log10(1 - end)
                for word, k in tokens.items():
                    found = known.get(word)
                    if found is None:
                        rare.append(word)
                        times.append(k)
                        continue
                    first, one = found
                    base += k * one
                    score += first
                    if k > 1:
                        weight = 10 ** first
                        score += (math.lgamma(k + weight) - math.lgamma(1 + weight)) / ln10
                out.append((row, n, n - sum(times), score, base, rare, times))
                row += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            names = ["row", "words", "known", "score", "base", "rare", "times"]
            found = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            yield from pa.table([part.column("id"), part.column("held_out"), *found], names=["id", "held_out", *names]).to_batches(max_chunksize=5_000)

    id_type = texts.schema["id"].dataType.simpleString()
    rows = materialize(texts.mapInArrow(look_up, f"id {id_type}, held_out boolean, row long, words long, known long, score double, "
                                                 "base double, rare array<binary>, times array<long>"), "scored-texts")
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    again = F.aggregate(F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0), lambda a, k: a + F.log10(k + URN * F.pow(F.lit(10.0), F.col("s"))))
    urn = F.col("s") + math.log10(URN) + F.when(F.col("times") > 1, again).otherwise(0.0)
    rest = (rare.join(words.select("word", F.col("known").alias("k"), F.col("score").alias("s"), F.col("base").alias("b")), "word")
            .groupBy("row").agg(F.sum(F.col("k") * F.col("times")).alias("k"), F.sum(F.col("b") * F.col("times")).alias("b"), F.sum(urn).alias("s")))
    end_base = math.log10((ends + 1) / (total + distinct + 1))
    with_rest = lambda c, r: F.col(c) + F.coalesce(F.col(r), F.lit(0))
    return rows.drop("rare", "times").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "held_out", (F.col("words") + 1).alias("n_tokens"),
        (with_rest("known", "k") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (with_rest("base", "b") + end_base).alias("base_score"), (with_rest("score", "s") + math.log10(end)).alias("score"))
