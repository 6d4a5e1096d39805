"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, with all their columns, and returns those
it keeps; the last returns pieces of packed sequences.  Null or empty texts are dropped by the first
stage, which can't tell their language.  Rows that repeat are near duplicates.  Null ids are
allowed, further columns are passed on, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.benchmark import benchmark_matches
from barwise.llm.language import identify_languages, learn
from barwise.llm.near_duplicates import similar_groups
from barwise.llm.packing import pack_documents
from barwise.llm.personal import masked, personal_spans
from barwise.llm.queries import read, tokenizer_file
from barwise.session import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows as `row`, with `id` and `text_hash`, except those whose keys are in `dropped`."""
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    dropped = dropped.select(F.col("doc_id").alias("gone"), F.col("text_hash").alias("gone_hash"))
    return keyed.join(dropped, F.col("id").eqNullSafe(F.col("gone")) & (F.col("text_hash") == F.col("gone_hash")), "left_anti")


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fit no language; the recorded language and the source count as evidence."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    judged = identify_languages(rows, *learn(docs.select("text", F.col("lang").alias("language"))), keys=["doc_id", "text_hash"])
    return _without(docs, judged.where(~F.col("accepted"))).select("row.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the lowest id; all without words stay."""
    groups = similar_groups(docs).select("group_key", F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash").alias("k"))
    kept = (groups.where("group_key is not null").groupBy("group_key").agg(F.min("k").alias("k"))
            .select(F.col("k.doc_id").alias("kept_id"), F.col("k.text_hash").alias("kept_hash")))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    words = F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    one = keyed.where(words).join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    # Rows that repeat an id and its text have the same key; one of them stays, whatever the order of the rows.
    others = [F.col("row")[c] for c, kind in docs.dtypes if "map<" not in kind]
    one = one.groupBy("id", "text_hash").agg(F.min_by("row", F.xxhash64(*others)).alias("row"))
    return one.select("row.*").unionByName(keyed.where(~words).select("row.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, unless it is so short that it may occur by chance."""
    return docs.where(F.size(benchmark_matches(read(spark, data_dir, "benchmark"), F.col("text"))) == 0)


def personal_data_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = docs.select(F.struct("*").alias("row"), personal_spans(docs).alias("spans"))
    text = masked(F.col("row.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal data", personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
