"""The Merkle manifest against a plain tree, on rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from barwise.llm.manifest import fold, joined, leaf_hash, merkle_manifest

SCHEMA = "doc_id long, source string, text string, leaf string, root string, position long"
H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(hashes):
    """The root of some hashes, and the siblings of each, level by level."""
    paths, members = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = range(0, len(hashes), 16)
        for a in runs:
            for j, own in enumerate(members[a:a + 16]):
                for i in own:
                    paths[i].append(hashes[a:a + j] + hashes[a + j + 1:a + 16])
        hashes, members = [H(*hashes[a:a + 16]) for a in runs], [sum(members[a:a + 16], []) for a in runs]
    return hashes[0], paths


def test_manifest_matches_a_plain_tree(spark):
    # One source is hot, one has a single row, one has no name; ids are null or repeat; texts are odd.
    rows = [(i, "hot" if i % 3 else "b", f"Text {i} é") for i in range(700)]
    rows += [(900, "lone", "x"), (901, None, None), (902, None, ""), (None, "b", "no id"), (5, "hot", "again"), (5, "hot", "again")]
    docs = spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], SCHEMA).repartition(7)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, H(*map(field, (r[0], r[2]))), r[0]))
    names = sorted(groups, key=lambda s: (s is not None, s or ""))
    trees = {s: _tree([leaf for *_, leaf, _ in sorted(groups[s], key=lambda g: g[:3])]) for s in names}
    root, top = _tree([trees[s][0] for s in names])
    expected = Counter()
    for s, above in zip(names, top):
        for (_, _, leaf, i), path in zip(sorted(groups[s], key=lambda g: g[:3]), trees[s][1]):
            expected[i, leaf, trees[s][0], root, "".join(sum(path + above, [])), root] += 1
    found = merkle_manifest(docs, leaf_hash(F.col("doc_id"), F.col("text")), keep={"kept": F.col("text")})
    assert set(found.columns) == {"doc_id", "leaf", "subroot", "root", "siblings", "kept"}
    found = found.select("doc_id", "leaf", "subroot", "root", joined(F.col("siblings")), fold(F.col("leaf"), F.col("siblings")))
    assert Counter(map(tuple, found.collect())) == expected
    assert merkle_manifest(docs.limit(0), leaf_hash(F.col("text"))).count() == 0
