"""URL filtering by host and path rules, and by character language models where no rule fits.

The URLs that rules decide train two variable-order Markov models over characters, one of accepted
and one of rejected URLs.  A run of characters is a state of the models if it is frequent enough;
its counts are smoothed with those of the next shorter run.  A URL without a rule is judged by the
difference of its log-likelihoods under the two models, per character, against a threshold
calibrated on labelled URLs that the models have not seen.

Everything here is DataFrame functions.  The states are broadcast: a run is kept only if it makes up at
least one in `MOST_STATES` of its length's runs, so there are at most `ORDER + 1` times as many.

Null URLs and those without `://` have an empty host and path, fit no rule, and are judged by
their characters alone.  Rows that repeat are judged alike; an empty table gives an empty result.
Where rules accept none or reject none of the URLs, all others are allowed.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

ORDER = 4
MOST_STATES = 1 << 15
SMOOTHING = 4.0
SYMBOLS = 256
CALIBRATION_FOLDS = 5
START, END = "\x02", "\x03"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (in lower case) and the path of a URL; both empty without a `://`."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (a host, then a path) that fits a URL, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, start = rule.split("/", 1)
        same = (host == name) | host.endswith("." + name)
        fits.append(F.when(same & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits)


def _runs_at(text: Column, lengths: range, at: Column) -> list[Column]:
    """The runs of each length that end at a place; null where the text is shorter."""
    return [F.when(at >= n, F.substring(text, at - n + 1, F.lit(n))) for n in lengths]


def train_states(urls: DataFrame) -> tuple[DataFrame, float]:
    """Models of the URLs in `url` by their `accepted`: one row per state.

    `ratio` is the log-likelihood difference of its last character after the others, and `skip` what
    a character that was not seen after the whole run adds before the next shorter run is used.
    The number returned is the difference for a character that no state has.
    """
    text = F.concat(F.lit(START), lower_ascii(F.coalesce("url", F.lit(""))), F.lit(END))
    places = urls.select("accepted", text.alias("t")).select("accepted", "t", F.explode(F.sequence(F.lit(1), F.length("t"))).alias("at"))
    runs = places.select("accepted", F.explode(F.array(*_runs_at(F.col("t"), range(1, ORDER + 2), F.col("at")))).alias("run")).where("run is not null")
    counts = runs.groupBy("run").agg(*[F.sum((F.col("accepted") == a).cast("long")).cast("double").alias(n) for n, a in (("yes", True), ("no", False))])
    counts = materialize(counts.withColumn("size", F.length("run")), "url-runs")
    total = counts.where("size = 1").agg(F.sum("yes"), F.sum("no")).first()
    yes, no = total[0] or 0.0, total[1] or 0.0
    counts = counts.where(F.col("yes") + F.col("no") >= max(2.0, (yes + no) / MOST_STATES))

    def smoothed(n: str, of: Column, shorter: Column | float) -> Column:
        return (F.col(n) + SMOOTHING * shorter) / (of + SMOOTHING)

    level = counts.where("size = 1").select("run", "yes", "no", smoothed("yes", F.lit(yes), 1 / SYMBOLS).alias("p_yes"), smoothed("no", F.lit(no), 1 / SYMBOLS).alias("p_no"))
    levels = [level]
    for size in range(2, ORDER + 2):
        before = levels[-1].select(F.col("run").alias("context"), F.col("yes").alias("of_yes"), F.col("no").alias("of_no"))
        shorter = levels[-1].select(F.col("run").alias("rest"), F.col("p_yes").alias("s_yes"), F.col("p_no").alias("s_no"))
        level = (counts.where(F.col("size") == size)
                 .withColumns({"context": F.substring("run", 1, size - 1), "rest": F.substring("run", 2, size - 1)})
                 .join(before, "context").join(shorter, "rest")
                 .select("run", "yes", "no", smoothed("yes", F.col("of_yes"), F.col("s_yes")).alias("p_yes"), smoothed("no", F.col("of_no"), F.col("s_no")).alias("p_no")))
        levels.append(materialize(level, f"url-states-{size}"))
    states = levels[0]
    for level in levels[1:]:
        states = states.unionByName(level)
    states = states.select("run", F.log(F.col("p_yes") / F.col("p_no")).alias("ratio"), F.log((F.col("no") + SMOOTHING) / (F.col("yes") + SMOOTHING)).alias("skip"))
    return materialize(states, "url-states"), math.log((no + SMOOTHING) / (yes + SMOOTHING))


def likelihood_difference(urls: DataFrame, states: DataFrame, unseen: float, keep: list[str]) -> DataFrame:
    """`keep` and `score`: the log-likelihood difference per character; null where `url` isn't to be judged.

    `urls` needs a boolean column `judged`.  Each place looks its runs up in the broadcast states, and the
    places of a URL are summed where they are, so only one row for each URL is shuffled.
    """
    text = F.concat(F.lit(START), lower_ascii(F.coalesce("url", F.lit(""))), F.lit(END))
    rows = urls.select(*keep, F.monotonically_increasing_id().alias("_row"), F.when(F.col("judged"), text).alias("_t"))
    places = rows.select("*", F.explode_outer(F.when(F.col("_t").isNotNull(), F.sequence(F.lit(2), F.length("_t")))).alias("_at"))
    names = [f"_run{n}" for n in range(1, ORDER + 2)], [f"_context{n}" for n in range(1, ORDER + 1)]
    places = places.select(
        *keep, "_row", "_at", *[c.alias(n) for n, c in zip(names[0], _runs_at(F.col("_t"), range(1, ORDER + 2), F.col("_at")))],
        *[c.alias(n) for n, c in zip(names[1], _runs_at(F.col("_t"), range(1, ORDER + 1), F.col("_at") - 1))])
    for n in names[0] + names[1]:
        value = "ratio" if n in names[0] else "skip"
        places = places.join(F.broadcast(states.select(F.col("run").alias(n), F.col(value).alias(f"{n}_{value}"))), n, "left")
    # From the longest run down: its ratio if it is a state, else what skipping its context adds.
    score = F.coalesce(F.col("_run1_ratio"), F.lit(unseen))
    for n in range(1, ORDER + 1):
        score = F.coalesce(F.col(f"_run{n + 1}_ratio"), F.coalesce(F.col(f"_context{n}_skip"), F.lit(0.0)) + score)
    return (places.select(*keep, "_row", F.when(F.col("_at").isNotNull(), score).alias("_score"))
            .groupBy("_row", *keep).agg(F.avg("_score").alias("score")).drop("_row"))


def calibrated_threshold(scored: DataFrame) -> float | None:
    """The score that best separates `accepted` from other rows, each kind counting as much.

    Scores are counted in steps of 1/200, so that what is ordered stays small.
    """
    rows = (scored.groupBy(F.round(F.col("score") * 200).alias("step"))
            .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).orderBy("step").collect())
    yes, no = sum(r.yes for r in rows), sum(r.no for r in rows)
    if not yes or not no:
        return None
    best, found, below_yes, below_no = -1.0, [], 0, 0
    for i, r in enumerate(rows):
        # Rejecting all below this step.
        right = (yes - below_yes) / yes + below_no / no
        if right > best + 1e-12:
            best, found = right, []
        if right > best - 1e-12:
            found.append((r.step + (rows[i - 1].step if i else r.step)) / 400)
        below_yes, below_no = below_yes + r.yes, below_no + r.no
    return found[len(found) // 2]


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every URL by the rules (`host/path` to `allow` or `block`), else by the models.

    Returns the id, `host`, `path`, `rule`, `verdict`, and `score` where the models judged.
    """
    url = F.col(url_column)
    host, path = host_and_path(url)
    urls = pages.select(F.col(id_column).alias("id"), url.alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()])
    labelled = urls.where("rule is not null").select("url", (ruled == "allow").alias("accepted"), F.lit(True).alias("judged"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    states, unseen = train_states(labelled.where(~held_out))
    threshold = calibrated_threshold(likelihood_difference(labelled.where(held_out), states, unseen, ["accepted"]))
    scored = likelihood_difference(urls.withColumn("judged", F.col("rule").isNull()), states, unseen, ["id", "host", "path", "rule"])
    by_model = F.when(F.col("score") < (-math.inf if threshold is None else threshold), "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce(ruled, by_model).alias("verdict"), "score")
