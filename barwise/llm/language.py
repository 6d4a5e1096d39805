"""Language identification that weighs a text together with what surrounds it.

Four kinds of evidence are multiplied, by Bayes' rule:

- the text: likelihoods of its three-byte runs, learnt from labelled texts.  Every labelled language is learnt; the
  fewer texts it has, the more its likelihoods are smoothed with those of all languages together;
- the language that the markup or the metadata declares, weighed by how often such a declaration
  is right for texts of each language;
- the suffix of the address and the host: the share of each language among the texts there.  Shares of a host
  are smoothed with those of its domain, those with its suffix's, and those with all texts'.

Beside the learnt languages stands one more answer, "none of them", under which all runs of a text are equally
probable.  It is weighed by the same evidence: hosts may hold many texts in unknown languages.  A row is accepted
unless that answer is more probable than each language.

Shares and declarations are counted by grouped aggregation over all rows.  A row's own text is left out of its
host's counts.  Missing evidence (null text, declaration or address) says nothing.  Null and empty texts and those
without letters are rejected.  Rows that repeat are judged alike; an empty table gives an empty result; without labelled
texts all rows are rejected and have no language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import chunks

BUCKETS = 1 << 16
# Languages whose counts a task holds before it passes them on.
HELD = 200
# Runs of a text aren't independent: however long it is, it weighs as much as so many that are.
MOST_RUNS = 60.0
# How many texts of the level above weigh as much as the texts of a host, domain or suffix.
SMOOTHING = 8.0


def _runs(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of three bytes with two letters or more, and the text it belongs to.

    All but letters count as spaces, so that marks and numbers between words say nothing.
    """
    data = [b" " + t.lower() + b" " if t else b"" for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    b = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    of = np.repeat(np.arange(len(data)), sizes)
    letter = (b >= 97) & (b <= 122) | (b >= 128)
    b, letters = np.where(letter, b, np.uint32(32)), letter.astype(np.int8)
    kept = (of[:-2] == of[2:]) & (letters[:-2] + letters[1:-1] + letters[2:] >= 2)
    run = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    return run[kept].astype(np.int64), of[:-2][kept]


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each bucket in each, from columns `text` and `language`."""
    labelled = labelled.where("language is not null")
    names = sorted(r[0] for r in labelled.select("language").distinct().collect())
    places = {name: k for k, name in enumerate(names)}

    def cells(found: dict) -> pa.RecordBatch:
        used = {k: np.flatnonzero(n) for k, n in found.items()}
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([k * BUCKETS + u for k, u in used.items()])),
                                           pa.array(np.concatenate([found[k][u] for k, u in used.items()]))], names=["cell", "n"])

    def count(batches) -> Iterator:
        found: dict[int, np.ndarray] = {}
        for part in chunks(batches, "text"):
            language = np.array([places[x] for x in part.column("language").to_pylist()])
            order = np.argsort(language, kind="stable")
            run, of = _runs(part.column("text").take(pa.array(order)).to_pylist())
            language = language[order]
            first = np.flatnonzero(np.diff(language, prepend=-1))
            cuts = [*np.searchsorted(of, first).tolist(), len(run)]
            for k, a, b in zip(language[first].tolist(), cuts, cuts[1:]):
                found[k] = found.get(k, 0) + np.bincount(run[a:b], minlength=BUCKETS)
                if len(found) == HELD:
                    yield cells(found)
                    found = {}
        if found:
            yield cells(found)

    rows = (labelled.select(F.col("text").cast("binary").alias("text"), "language")
            .mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros((len(names), BUCKETS))
    out.ravel()[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    # Texts without runs teach nothing.
    learnt = out.any(axis=1)
    names, out = [x for x, known in zip(names, learnt) if known], out[learnt]
    # What a language hasn't shown yet is as probable as its different runs are many among all its runs (Witten and Bell).
    shared, kinds = out.sum(axis=0) + 1, (out > 0).sum(axis=1, keepdims=True)
    return names, np.log((out + kinds * (shared / shared.sum())) / (out.sum(axis=1, keepdims=True) + kinds))


def _levels(host: Column) -> list[Column]:
    """A host's suffix, its domain and itself; each null where there is none."""
    parts = F.split(host, r"\.")
    return [F.when(F.size(parts) > 1, F.element_at(parts, -1)), F.when(F.size(parts) > 2, F.array_join(F.slice(parts, -2, 2), ".")), host]


def normalised(scores: np.ndarray) -> np.ndarray:
    """Probabilities in proportion to the exponentials of each row."""
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def identify_languages(rows: DataFrame, names: list[str], model: np.ndarray, keys: list[str]) -> DataFrame:
    """Judge `rows`, which have `keys` and the columns `text`, `declared` and `host`.

    Returns `keys`, the most probable `language`, its `probability`, and `accepted`.
    """
    if not names:
        return rows.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    # The last answer is "none of these".
    shared, n = rows.sparkSession.sparkContext.broadcast(model), len(names) + 1

    @F.arrow_udf("array<double>")
    def evidence(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The text's log-likelihood for each answer, their probabilities by the text alone, and last whether it has runs."""
        model = shared.value
        for part in texts:
            values = part.to_pylist()
            out = []
            for a in range(0, len(values), 500):
                some = values[a:a + 500]
                run, of = _runs(some)
                size = np.bincount(of, minlength=len(some))[:, None]
                found = np.column_stack([*[np.bincount(of, m[run], len(some)) for m in model], -math.log(BUCKETS) * size])
                text = found / (1 + size / MOST_RUNS)
                # Without a text there is nothing to count.
                out.append(np.column_stack([text, normalised(text) * (size > 0), size > 0]))
            flat = np.concatenate(out) if out else np.zeros((0, 2 * n + 1))
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * (2 * n + 1), pa.int32()), pa.array(flat.ravel()))

    levels = ["suffix", "domain", "host"]
    seen = rows.select(F.struct(*keys).alias("keys"), F.lower("declared").alias("declared"), *[c.alias(k) for c, k in zip(_levels(F.col("host")), levels)],
                       evidence(F.col("text").cast("binary")).alias("e"))
    seen = materialize(seen.select("*", F.slice("e", 1, n).alias("text"), F.slice("e", n + 1, n).alias("own"),
                                   (F.element_at("e", -1) > 0).alias("has_runs")).drop("e"), "language-evidence")

    def shares(by: list[str]) -> DataFrame:
        sums = F.array(*[F.sum(F.col("own")[i]) for i in range(n)])
        return seen.groupBy(*by).agg(sums.alias("n"))

    everywhere = shares([]).first()
    everywhere = np.array(everywhere.n if everywhere and everywhere.n[0] is not None else [0.0] * n) + 1 / n
    everywhere /= everywhere.sum()
    for level in levels:
        seen = seen.join(shares([level]).where(F.col(level).isNotNull()).withColumnRenamed("n", f"n_{level}"), level, "left")
    # How often texts of each language declare this one.
    declared = materialize(shares_declared(seen, n), "declared-languages")
    seen = seen.join(declared, "declared", "left")

    def grid(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Arrays of `n` numbers as rows, zeros for those that are null, and which aren't."""
        there, out = part.is_valid().to_numpy(zero_copy_only=False), np.zeros((len(part), n))
        out[there] = part.flatten().to_numpy(zero_copy_only=False).reshape(-1, n)
        return out, there[:, None]

    @F.arrow_udf("language string, probability double, known boolean")
    def fused(text: pa.Array, own: pa.Array, suffix: pa.Array, domain: pa.Array, host: pa.Array, right: pa.Array) -> pa.Array:
        """The most probable language by all evidence, and whether it is more probable than none."""
        own, prior = grid(own)[0], everywhere
        for level in (suffix, domain, host):
            counts, there = grid(level)
            others = np.maximum(counts - own, 0)
            prior = np.where(there, (others + SMOOTHING * prior) / (others.sum(axis=1, keepdims=True) + SMOOTHING), prior)
        right, there = grid(right)
        p = normalised(grid(text)[0] + np.log(prior) + np.log(np.where(there, right, 1.0)))
        best, most = p[:, :-1].argmax(axis=1), p[:, :-1].max(axis=1)
        return pa.StructArray.from_arrays([pa.array([names[k] for k in best], pa.string()), pa.array(most), pa.array(most >= p[:, -1])],
                                          names=["language", "probability", "known"])

    best = seen.select("keys", "has_runs", fused("text", "own", *[f"n_{x}" for x in levels], "right").alias("best"))
    return best.select("keys.*", "best.language", "best.probability", (F.col("has_runs") & F.col("best.known")).alias("accepted"))


def shares_declared(seen: DataFrame, n: int) -> DataFrame:
    """For each declared language, its share among texts of each of `n` answers that declare one."""
    counts = seen.where("declared is not null").groupBy("declared").agg(*[F.sum(F.col("own")[i]).alias(f"c{i}") for i in range(n)])
    total = counts.agg(*[F.sum(f"c{i}").alias(f"t{i}") for i in range(n)], F.count("*").alias("kinds"))
    return counts.crossJoin(F.broadcast(total)).select(
        "declared", F.array(*[(F.col(f"c{i}") + 1) / (F.col(f"t{i}") + F.col("kinds")) for i in range(n)]).alias("right"))
