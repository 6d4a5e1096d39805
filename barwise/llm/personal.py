"""Personal data in texts: patterns, and a skip-chain conditional random field that labels what they miss.

Patterns with checks find email and IP addresses, card and phone numbers; what they find stands.  The field
has a node for each of these spans and for every other mention that looks alike: a word with an `@`, or a
number of `LEAST_DIGITS` digits or more.  Nodes next to each other share a potential.  So do distant ones that
repeat each other or end in the same digits, which makes labels consistent over the whole text: a phone number
written once with its country code is found where it stands without.  Loopy message passing gives each node's
probabilities, and mentions that are probably personal are added as spans.

The potentials are log-ratios of counts over all texts, with the patterns' spans as labels (piecewise
training).  Places count code points, ends are exclusive.  Null and empty texts have no spans; rows that repeat
have the same spans; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

KINDS = ["email", "ip", "card", "phone"]
LABELS = [*KINDS, "other"]
OTHER = len(KINDS)
LEAST_DIGITS = 7
# A mention becomes a span if the probability of some kind is at least this.
CERTAIN = 0.5
SWEEPS = 50
SHAPES = 2 + 2 * 1680

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()).add("by_pattern", BooleanType()))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried only from its first digit: from a later one it would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9][0-9().\x20-]*[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the patterns find, by kind and then start."""
    out, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            out.append((0, start, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def nodes(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans and other mentions (label, start, end) in text order; mentions don't overlap spans."""
    out, rest, last = list(found), [], 0
    for _, start, end in sorted(found, key=lambda s: s[1:]):
        if end > last:
            rest += [text[last:start], "\n" * (end - max(last, start))] if start > last else ["\n" * (end - last)]
            last = end
    rest = "".join([*rest, text[last:]])
    if "@" in rest:
        out += [(OTHER, *m.span()) for m in re.finditer(r"\S+", rest) if "@" in m[0][1:-1]]
        rest = re.sub(r"\S+", lambda m: "\n" * len(m[0]) if "@" in m[0][1:-1] else m[0], rest)
    out += [(OTHER, *m.span()) for m in _NUMBER.finditer(rest) if len(_NOT_DIGIT.sub("", m[0])) >= LEAST_DIGITS]
    return sorted(out, key=lambda s: (s[1], s[2], s[0]))


def shape(mention: str) -> int:
    """A class of mentions that are written alike and stand the same checks, one of `SHAPES`."""
    if "@" in mention:
        return int("." in mention.rpartition("@")[2])
    parts = re.findall(r"[0-9]+", mention)
    digits, groups = "".join(parts), len(parts)
    # Card numbers have a check digit, and the parts of an IP address a highest value.
    wrong = 13 <= len(digits) <= 19 and not _luhn(digits) or groups == mention.count(".") + 1 == 4 and any(len(p) > 3 or int(p) > 255 for p in parts)
    marks = ("." in mention) + 2 * ("(" in mention) + 4 * ("-" in mention) + 8 * (" " in mention)
    return 2 + min(len(digits), 20) + 21 * min(groups - 1, 4) + 105 * marks + 1680 * wrong


def _links(mentions: list[str]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours, and pairs of a mention with the last one before it that is the same or similar."""
    similar, last = set(), {}
    for i, mention in enumerate(mentions):
        digits = _NOT_DIGIT.sub("", mention)
        for key in {mention.lower(), digits[-LEAST_DIGITS:] if "@" not in mention else mention.lower().partition("@")[0]}:
            if key in last:
                similar.add((last[key], i))
            last[key] = i
    return [(i, i + 1) for i in range(len(mentions) - 1)], sorted(similar)


def potentials(texts: DataFrame) -> dict[str, np.ndarray]:
    """Log-potentials of shapes, of neighbours and of similar mentions, from a column `text`."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                at = nodes(text, pattern_spans(text))
                mentions = [text[a:b] for _, a, b in at]
                seen.update(("shape", shape(m), label) for m, (label, _, _) in zip(mentions, at))
                for name, pairs in zip(("near", "similar"), _links(mentions)):
                    seen.update((name, at[i][0], at[j][0]) for i, j in pairs)
        rows = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["of", "a", "b", "n"])

    counts = {"shape": np.zeros((SHAPES, len(LABELS))), "near": np.zeros((len(LABELS),) * 2), "similar": np.zeros((len(LABELS),) * 2)}
    rows = texts.where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(count, "of string, a long, b long, n long")
    for r in rows.groupBy("of", "a", "b").agg(F.sum("n").alias("n")).collect():
        counts[r.of][r.a, r.b] += r.n
    labels = counts["shape"].sum(axis=0) + 1
    labels /= labels.sum()
    out = {"shape": np.log((counts["shape"] + labels) / (counts["shape"].sum(axis=1, keepdims=True) + 1))}
    for name in ("near", "similar"):
        both = counts[name] + counts[name].T
        # As often as by chance, unless seen otherwise; similar mentions start with one agreement each.
        both = both + np.outer(labels, labels) + (np.eye(len(LABELS)) if name == "similar" else 0)
        share = both.sum(axis=1) / both.sum()
        out[name] = np.log(both / both.sum() / np.outer(share, share))
    return out


def marginals(unary: np.ndarray, edges: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Each node's label probabilities by loopy message passing.

    `edges` are pairs of nodes, and `pair` has the log-potentials of each edge.
    """
    n, k = unary.shape
    source, target = np.concatenate([edges, edges[:, ::-1]]).T if len(edges) else (np.zeros(0, int),) * 2
    potential = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    message = np.zeros((len(source), k))
    for _ in range(SWEEPS):
        belief = unary.copy()
        np.add.at(belief, target, message)
        x = (belief[source] - message[back])[:, :, None] + potential
        new = np.logaddexp.reduce(x, axis=1)
        new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
        change = np.abs(new - message).max(initial=0.0)
        message = (message + new) / 2
        if change < 1e-4:
            break
    belief = unary.copy()
    np.add.at(belief, target, message)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def find_spans(text: str, learnt: dict[str, np.ndarray]) -> list[tuple[int, int, int, bool]]:
    """Kind, start, end and whether a pattern found it, by kind and then start."""
    found = pattern_spans(text)
    out, at = [(*s, True) for s in found], nodes(text, found)
    if len(at) > len(found):
        mentions = [text[a:b] for _, a, b in at]
        unary = learnt["shape"][[shape(m) for m in mentions]]
        sure = np.array([label for label, _, _ in at])
        # What a pattern found is certain.
        fixed = sure != OTHER
        unary[fixed] = -50.0
        unary[fixed, sure[fixed]] = 0.0
        near, similar = _links(mentions)
        edges = np.array([*near, *similar], dtype=np.int64).reshape(-1, 2)
        pair = np.concatenate([np.repeat(learnt[k][None], len(e), axis=0) for k, e in (("near", near), ("similar", similar))])
        p = marginals(unary, edges, pair)[:, :OTHER]
        out += [(int(p[i].argmax()), a, b, False) for i, (label, a, b) in enumerate(at) if label == OTHER and p[i].max() >= CERTAIN]
    return sorted(out)


def personal_spans(docs: DataFrame, text_column: str = "text") -> Column:
    """A column with the personal data in each text: an array of SPANS, by kind and then start."""
    shared = docs.sparkSession.sparkContext.broadcast(potentials(docs.select(F.col(text_column).alias("text"))))

    @F.arrow_udf(SPANS)
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, may = ("kind", "start", "end", "by_pattern"), re.compile("[0-9@]")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
        for part in texts:
            yield pa.array([[dict(zip(names, (KINDS[s[0]], *s[1:]))) for s in find_spans(t, shared.value)] if t and may.search(t) else []
                            for t in part.to_pylist()], kind)

    return spans(text_column)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(a: Column, s: Column) -> Column:
        between = F.substring(text, (a["at"] + 1).cast("int"), F.greatest(s["start"] - a["at"], F.lit(0)).cast("int"))
        mark = F.when(s["start"] >= a["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(a["done"], between, mark).alias("done"), F.greatest(a["at"], s["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, start, step, lambda a: F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text)))))
