"""Collocations against plain counts, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from barwise.llm.collocations import collocations, summary


def _plain(rows, least, best):
    """The collocations of (lang, text) rows by plain dictionaries."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((2000000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)}
    return out


def test_collocations_match_plain_counts(spark):
    rng = random.Random(2)
    vocabulary = ["New", "york", "the", "of", "de", "es", "élan", "nul\x00", "sep\x1c", "a"] + [f"w{i}" for i in range(300)]
    rows = [(rng.choice(["en", "en", "es", None]), " ".join(rng.choices(vocabulary, k=rng.randint(1, 200))).replace("w7 ", "x. ").replace("w8 ", "new York city\t")) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, " .,\n"), ("de", "es es es")] + [rows[0]] * 40
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n long").repartition(6)
    got = {tuple(r) for r in collocations(df, best=50, least=12).collect()}
    assert got == _plain(rows, 12, 50) and len(got) > 20
    assert collocations(df.limit(0)).count() == 0


def test_summaries_lose_nothing_frequent():
    rng = np.random.default_rng(3)
    values = rng.zipf(1.3, 60_000).astype(np.uint64) % np.uint64(2**31)
    capacity = len(values) // 30 + 1
    keys, counts, fallen = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in np.array_split(values, 13):
        own, n = np.unique(part, return_counts=True)
        keys, counts, fall = summary(np.concatenate([keys, own.astype(np.uint32)]), np.concatenate([counts, n]), capacity)
        fallen += fall
        assert len(keys) <= capacity
    assert fallen < 30
    kept = dict(zip(keys.tolist(), counts.tolist()))
    for value, n in Counter(values.tolist()).items():
        if n >= 30:
            assert n - fallen <= kept[value] <= n
