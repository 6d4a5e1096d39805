"""The text operators applied to a folder of tables, with production parameters.

Each function takes a Spark session and the folder, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How near each document is to an edit of itself, and to the next document.

    The edit replaces the second half of the text with the start of the next document's, in
    descending order of ids.
    """
    from .fingerprints import likeness, order_min_hash, with_next

    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, ["text"], {"fingerprint": order_min_hash("text")})
    half = F.floor(F.length("text") / 2).cast("int")
    docs = docs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring("next_text", F.lit(1), half)).alias("edited"))
    docs = docs.select("*", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       order_min_hash("edited").alias("edited_fingerprint"))
    return docs.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds 512 tokens."""
    from .token_counts import token_count

    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs, "text", tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    from .packing import pack_documents

    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word sequences that an earlier document holds."""
    from .repeats import remove_repeats

    cut = remove_repeats(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


# What is known of some hosts; a rule fits a host, its subdomains, and paths that start alike.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by the rules or by models learnt from them."""
    from .url_filter import judge_urls

    return judge_urls(read(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: five-word shingles, 80 % similar."""
    from .near_duplicates import similar_groups

    return similar_groups(read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document, learnt from six in seven of them."""
    from .lattice import score_texts

    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read(spark, data_dir, "documents"), held_out, tokenizer_file("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold benchmark items, short ones included: one row for each match."""
    from .benchmark import benchmark_matches

    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", "text", F.explode(benchmark_matches(read(spark, data_dir, "benchmark"), F.col("text"), short=True)).alias("m"))
    return found.select("doc_id", "m.*", F.expr("substring(text, m.start + 1, m.end - m.start)").alias("passage"))


def languages_of_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every page.

    Documents bring their recorded language and source; pages the language that their markup declares
    and the host of their address.
    """
    from .language import identify_languages, learn
    from .url_filter import host_and_path

    docs, pages = read(spark, data_dir, "documents"), read(spark, data_dir, "pages")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    none = F.lit(None).cast("long")
    rows = docs.select("doc_id", none.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    rows = rows.unionByName(pages.select(
        none.alias("doc_id"), "page_id", visible.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(host_and_path(F.col("url"))[0], F.lit("")).alias("host")))
    return identify_languages(rows, *learn(docs.select("text", F.col("lang").alias("language"))), keys=["doc_id", "page_id"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what patterns find, and all spans."""
    from .personal import KINDS, personal_spans

    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", personal_spans(docs).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("found", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    from .neighbours import nearest_neighbours

    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the manifest, and whether its proof still holds after an edit.

    The edit lower-cases the text of every fifth document or so; its proof then fails, unless nothing changed.
    """
    from .manifest import fold, joined, leaf_hash, merkle_manifest

    docs = read(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    hashed = lambda text: leaf_hash(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    edited = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, hashed(F.translate("text", capitals, capitals.lower())))
    rows = merkle_manifest(docs, hashed(F.col("text")), keep={"edited": edited})
    folded = fold(F.coalesce("edited", "leaf"), F.col("siblings"))
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(joined(F.col("siblings")).cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    from .collocations import collocations

    return collocations(read(spark, data_dir, "documents"))


def agreeing_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of documents, pages and crawled texts, and whether it agrees with what their sites declare."""
    from .agreement import HIDDEN, html_language, judge_agreement, main_language
    from .language import learn

    docs, pages, crawled = [read(spark, data_dir, t) for t in ("documents", "pages", "crawl_texts")]
    row = lambda source, key, text, declared, url: [F.lit(source).alias("source"), F.col(key).cast("long").alias("id"), text.alias("text"),
                                                    declared.alias("declared"), url.alias("url")]
    rows = docs.select(*row("documents", "doc_id", F.col("text"), F.col("lang"), F.lit(None).cast("string")))
    rows = rows.unionByName(pages.select(*row("pages", "page_id", F.regexp_replace("html", HIDDEN, " "), html_language(F.col("html")), F.col("url"))))
    rows = rows.unionByName(crawled.select(*row("crawl_texts", "text_id", F.col("text"), F.col("lang"), F.col("url"))))
    return judge_agreement(rows, *learn(docs.select(F.lower("text").alias("text"), main_language(F.col("lang")).alias("language"))))


def edited_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text and benchmark or exam item that leaks into it, with up to a tenth of the item's characters edited."""
    from .leaks import leaked_items

    items = [read(spark, data_dir, t).select(F.lit(t).alias("item_table"), "item_id", "text") for t in ("benchmark", "exam_items")]
    texts = [read(spark, data_dir, t).select(F.lit(t).alias("text_table"), F.col(key).cast("long").alias("text_id"), "text")
             for t, key in (("documents", "doc_id"), ("crawl_texts", "text_id"))]
    return leaked_items(items[0].unionByName(items[1]), texts[0].unionByName(texts[1]))
