"""Whether the language of a text agrees with what its site says.

A text's language is the one that most of it is written in, by the model of `language.learn`.  A text has no
language if most of its letters fit none of the learnt ones better than chance.  Its site speaks through the language
that the row declares, and through its host: the language that more than half of the host's declaring rows declare.
A row is accepted if its language is one of those two, or if there is neither.

Letter case says nothing.  Null texts and those without letters have no language and are rejected.  Rows that repeat
are judged alike, and each counts for its host.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .language import BUCKETS, _runs

# What is between tags, without scripts, styles and comments.
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
HTML_LANG = r"""(?is)<html\b[^>]*?\slang\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def main_language(declared: Column) -> Column:
    """A declared language without its region, in lower case; null if nothing is left."""
    trimmed = F.lower(F.regexp_replace(declared, r"^\s+|\s+$", ""))
    return F.nullif(F.regexp_extract(trimmed, r"^[^-_]*", 0), F.lit(""))


def html_language(html: Column) -> Column:
    """The language that the html element declares."""
    return F.concat(*[F.regexp_extract(html, HTML_LANG, k) for k in (1, 2, 3)])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without port and user; null if there is none."""
    part = F.regexp_extract(F.lower(url), r"^[^/?#]*://(?:[^/?#]*@)?([^/?#]*)", 1)
    return F.nullif(F.regexp_replace(part, r":[0-9]*$", ""), F.lit(""))


def language_of(spark: SparkSession, text: Column, names: list[str], model: np.ndarray) -> Column:
    """The language that most of a text is written in, null if none of `names`."""
    if not names:
        return F.lit(None).cast("string")
    shared = spark.sparkContext.broadcast(model.astype(np.float32))

    @F.arrow_udf("string")
    def language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for part in texts:
            found = []
            for value in part:
                run, _ = _runs([value.as_py()])
                scores = model[:, run]
                best = int(scores.sum(axis=1).argmax()) if len(run) else 0
                # Runs that the language has more often than chance.
                known = int((scores[best] > -math.log(BUCKETS)).sum())
                found.append(names[best] if 2 * known > len(run) else None)
            yield pa.array(found, pa.string())

    return language(F.lower(text).cast("binary"))


def judge_agreement(rows: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """Judge `rows` of `source`, `id`, `text`, `declared` and `url`.

    Returns `source`, `id`, `declared`, `host_language`, `language` and `accepted`.
    """
    judged = materialize(rows.select("source", "id", main_language(F.col("declared")).alias("declared"), host_of(F.col("url")).alias("host"),
                                     language_of(rows.sparkSession, F.col("text"), names, model).alias("language")), "text-languages")
    counts = judged.where("host is not null and declared is not null").groupBy("host", "declared").agg(F.count("*").alias("n"))
    hosts = (counts.groupBy("host").agg(F.max_by("declared", "n").alias("host_language"), F.max("n").alias("most"), F.sum("n").alias("all"))
             .where("2 * most > all").select("host", "host_language"))
    agrees = (F.coalesce(F.col("language") == F.col("declared"), F.lit(False)) | F.coalesce(F.col("language") == F.col("host_language"), F.lit(False))
              | (F.col("declared").isNull() & F.col("host_language").isNull()))
    return judged.join(hosts, "host", "left").select("source", "id", "declared", "host_language", "language",
                                                     (F.col("language").isNotNull() & agrees).alias("accepted"))
