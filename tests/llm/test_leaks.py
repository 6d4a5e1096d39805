"""Leaks of benchmark items against full edit distance, on random rows made up for the test."""

from __future__ import annotations

import random

from barwise.llm.leaks import leaked_items, plain


def fewest_edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (c != d))
    return min(row)


def edited(rng: random.Random, text: str, edits: int) -> str:
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + rng.randint(0, 1)] = rng.choices("abC d", k=rng.randint(0, 1))
    return "".join(out)


def test_leaks_match_full_distance(spark):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abCdé, ", k=n))
    items = [("exam", k, some(n)) for k, n in enumerate([1, 9, 10, 30, 49, 52, 60, 95, 130])]
    # Items that repeat themselves, equal items, one id twice, and items without any letter.
    items += [("exam", 20, some(7) * 12), ("quiz", 7, items[7][2]), ("quiz", 7, some(50)), ("quiz", 8, " ?! "), ("quiz", 9, None)]
    texts = [("page", i, some(rng.randint(0, 40)) + edited(rng, rng.choice(items[3:12])[2], rng.randint(0, 12)) + some(20)) for i in range(80)]
    texts += [("page", 100, None), ("page", 101, ""), ("page", 102, "..."), ("page", 103, items[8][2].upper().replace(" ", " -\n"))]
    expected: dict = {}
    for table, i, text in texts:
        for item_table, item_id, item in items:
            if plain(item) and plain(text) and (edits := fewest_edits(plain(item), plain(text))) <= len(plain(item)) // 10:
                key = table, i, item_table, item_id
                expected[key] = min(edits, expected.get(key, edits))
    rows = spark.createDataFrame(texts, "text_table string, text_id long, text string")
    bench = spark.createDataFrame(items, "item_table string, item_id long, text string")
    found = [tuple(r) for r in leaked_items(bench, rows).collect()]
    assert len(found) == len(expected) and {r[:4]: r[4] for r in found} == expected
    assert expected["page", 103, "exam", 8] == 0
    assert leaked_items(bench.limit(0), rows).count() == leaked_items(bench, rows.limit(0)).count() == 0
