"""Languages of texts and what their sites say, on sentences and sites made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from barwise.llm.agreement import host_of, html_language, judge_agreement, main_language
from barwise.llm.language import learn

EN = "the wind moves slowly over the northern lake and the stones "
DE = "der Wind weht langsam über den nördlichen See und die Steine "
RU = "ветер медленно движется над северным озером "
ROWS = "source string, id long, text string, declared string, url string"


def test_agreement(spark):
    model = learn(spark.createDataFrame([(EN * 5, "en"), (DE.lower() * 5, "de"), ("12", "xx"), (None, "en")], "text string, language string"))
    site = "http://a.example/"
    rows = [
        ("t", 1, EN, " EN-us ", site + "1"),
        ("t", 2, DE.upper(), "en", "HTTP://A.example:80"),
        ("t", 3, RU, "en", site),
        ("t", 4, EN, None, site),
        ("t", 5, DE, None, site),
        ("t", 6, DE, "-", None),
        ("t", 7, "12 !", None, None),
        ("t", 8, None, "en", None),
        ("t", 9, EN, "de", "https://half.example?x"),
        ("t", 10, EN, "en", "https://half.example#y"),
        ("t", 11, EN + RU * 3, "en", None),
        ("t", 11, EN + RU * 3, "en", None),
    ]
    found = judge_agreement(spark.createDataFrame(rows, ROWS), *model).drop("source").orderBy("id").collect()
    assert [tuple(r) for r in found] == [
        (1, "en", "en", "en", True), (2, "en", "en", "de", False), (3, "en", "en", None, False), (4, None, "en", "en", True),
        (5, None, "en", "de", False), (6, None, None, "de", True), (7, None, None, None, False), (8, "en", None, None, False),
        (9, "de", None, "en", False), (10, "en", None, "en", True), (11, "en", None, None, False), (11, "en", None, None, False)]
    nothing = spark.createDataFrame([], ROWS)
    assert judge_agreement(nothing, *model).count() == 0
    unlearnt = judge_agreement(spark.createDataFrame(rows, ROWS), *learn(nothing.select("text", F.col("declared").alias("language"))))
    assert unlearnt.where("accepted or language is not null").count() == 0


def test_declarations(spark):
    rows = spark.createDataFrame([("<!doctype html><HTML class=x lang='de_AT'>", "https://me@Host.example:8080/p"), ("<html xml:lang=fr>", "no host"),
                                  (None, None), ('<html\nlang="">', "x://")], "html string, url string")
    found = rows.select(main_language(html_language(F.col("html"))), host_of(F.col("url"))).collect()
    assert [tuple(r) for r in found] == [("de", "host.example"), (None, None), (None, None), (None, None)]
