"""The stages from documents to training sequences, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    words = "the wind moves slowly over northern lake and stones while a boat carries its heavy load towards some quiet harbour".split()
    some = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: some(60) for i in range(20)}
    item = some(30)
    texts[20] = texts[3] + " again"
    texts[21] = texts[4]
    texts[22] = some(30) + " " + item + " " + some(20)
    texts[23] = some(30) + " write to jane.roe@mail.example now"
    texts[24], texts[25], texts[26] = "", None, "12345 67890"
    rows = [(i, t, "en", "site", len(t or ""), f"extra {i}") for i, t in texts.items()]
    rows += [rows[5], (5, texts[5], "en", "site", 0, "another"), (None, texts[6], "en", "site", 0, ""), (None, texts[22] + " x", None, None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        assert docs.columns == before
        left[name] = sorted((-1 if r.doc_id is None else r.doc_id) for r in docs.collect())
        assert stage(spark, docs.limit(0), folder).count() == 0
    # Texts without letters have no language.
    assert left["language"] == [-1, -1, *range(6), 5, 5, *range(6, 24)]
    assert left["near duplicates"] == [*range(20), 22, 23]
    assert left["benchmarks"] == left["personal data"] == [*range(20), 23]
    masked = {r.doc_id: r for r in docs.collect()}
    assert "jane.roe" not in masked[23].text and masked[23].n_chars == len(masked[23].text)
    assert masked[0].text == texts[0] and masked[0].row == "extra 0"
