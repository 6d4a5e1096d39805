"""Token counts of whole texts under a given tokenizer, without shuffling any pre-token.

A pre-token here is a word with the white space before it.  The tokenizer's own splitting never
joins anything across the edge between a character and white space after it, so a text's
token count is the sum over its pre-tokens.  Lengths come from two tiers: a compact table of the
pre-tokens that are frequent in the corpus, broadcast to all tasks, and a bounded cache in each
worker that encodes what the table misses.

Null and empty texts count 0 tokens; special strings inside a text count as the tokenizer's
default has it.  Rows that repeat are each counted; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# A pre-token is frequent if it makes up at least one in so many; the table can't have more rows.
FREQUENT_ONE_IN = 1 << 16
# Lengths that a worker keeps of other pre-tokens before it starts afresh.
CACHE_ENTRIES = 300_000
# Longer pre-tokens are encoded each time, so that neither tier holds long strings.
KEPT_CHARACTERS = 64


def _tokenizer(source: bytes):
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(source)


def frequent_pre_tokens(texts: DataFrame, column: str, one_in: int = FREQUENT_ONE_IN) -> list[str]:
    """Pre-tokens that make up at least one in `one_in` of the corpus, at most `one_in` of them.

    Every task counts its own pre-tokens and passes on those that reach the share within some
    chunk of it.  One that reaches the share of the whole reaches it in a chunk.
    """
    def count(batches):
        import pyarrow as pa

        from .words import chunks

        for part in chunks(batches, "text"):
            seen = Counter()
            for text in part.column("text").to_pylist():
                seen.update(PRE_TOKEN.findall(text))
            total = seen.total()
            kept = [(k, n) for k, n in seen.items() if n * one_in >= total and n > 1 and len(k) <= KEPT_CHARACTERS]
            yield pa.RecordBatch.from_pydict(
                {"pre_token": pa.array([k for k, _ in kept] + [None], pa.string()),
                 "n": pa.array([n for _, n in kept] + [total], pa.int64())})

    counted = (texts.select(F.col(column).alias("text")).where(F.col("text").isNotNull())
               .mapInArrow(count, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n")))
    # The row without a pre-token has the total; a share of the whole is at most `one_in` rows.
    rows = counted.orderBy(F.desc("n")).limit(one_in + 1).collect()
    total = next((r.n for r in rows if r.pre_token is None), 0)
    return [r.pre_token for r in rows if r.pre_token is not None and r.n * one_in >= total]


def token_count(docs: DataFrame, column: str, tokenizer_file: str, one_in: int = FREQUENT_ONE_IN) -> Column:
    """A column with the number of tokens of `column`, by the `tokenizers` file given."""
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        source = f.read()
    frequent = frequent_pre_tokens(docs, column, one_in)
    encoded = _tokenizer(source).encode_batch(frequent, add_special_tokens=False) if frequent else []
    shared = spark.sparkContext.broadcast((source, {k: len(e.ids) for k, e in zip(frequent, encoded)}))

    @F.pandas_udf(LongType())
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        source, table = shared.value
        tokenizer, cache = _tokenizer(source), {}

        def length(pre_token: str) -> int:
            n = len(tokenizer.encode(pre_token, add_special_tokens=False).ids)
            if len(pre_token) <= KEPT_CHARACTERS:
                if len(cache) >= CACHE_ENTRIES:
                    cache.clear()
                cache[pre_token] = n
            return n

        def total(text: str | None) -> int:
            n, misses = 0, []
            for pre_token in PRE_TOKEN.findall(text or ""):
                known = table.get(pre_token)
                if known is None:
                    misses.append(pre_token)
                else:
                    n += known
            for pre_token in misses:
                known = cache.get(pre_token)
                n += length(pre_token) if known is None else known
            return n

        for part in texts:
            yield pd.Series([total(t) for t in part], dtype="int64")

    return count(F.col(column))
