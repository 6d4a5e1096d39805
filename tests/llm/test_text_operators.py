"""The text operators against brute force and plain libraries, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import benchmark, components, fingerprints, language, lattice, near_duplicates, packing, personal, repeats, token_counts, url_filter

WORDS = ["the", "of", "Lake", "river,", "stone", "moves", "slowly.", "über", "élan", "and", "north", "wind", "12", "x"]
SCHEMA = "doc_id long, text string, kept string, text_hash string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Random texts with copies, near copies and shared passages; ids repeat and are null; texts are odd."""
    rng = random.Random(5)
    passage = rng.choices(WORDS, k=40)
    rows = []
    for i in range(60):
        words = rng.choices(WORDS, k=rng.randint(1, 90))
        if i % 4 == 0:
            words[3:3] = passage
        if i % 5 == 1:
            words = rows[-1][1].split()
            if i % 10 == 1:
                words[len(words) // 2] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(60, None), (61, ""), (62, " \n\t"), (63, "long " * 3000), (64, "a b <|endoftext|> c  d\n\n e\x1cf!"), (5, rows[5][1]), (5, rows[6][1]), (None, rows[7][1]), (None, None)]
    return [(i, t, "clash", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeats_match_brute_force(docs, texts, empty):
    first: dict = {}
    order = lambda i: math.inf if i is None else i
    words = [(order(i), (t or "").encode().split()) for i, t, *_ in texts]
    for i, w in words:
        for k in range(len(w) - 12):
            key = tuple(w[k:k + 13])
            first[key] = min(first.get(key, math.inf), i)
    expected = Counter()
    for (i, w), row in zip(words, texts):
        covered = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        expected[row[0], b" ".join(x for j, x in enumerate(w) if j not in covered).decode(), len(w), len(covered)] += 1
    assert Counter(map(tuple, repeats.remove_repeats(docs).collect())) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_groups_match_brute_force(docs, texts, empty):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t, *_ in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(texts, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(texts, sets, group))
    found = near_duplicates.similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    assert near_duplicates.similar_groups(empty).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 8, 20, 21, 22, 25, 26, 27, 40, 126, 130, 159, 300]:
        for _ in range(60):
            both = np.unique(rng.integers(1, 2**63, n, dtype=np.uint64))
            lost, more = rng.integers(0, n // 5 + 1, 2)
            other = np.unique(np.concatenate([both[lost:], rng.integers(1, 2**63, more, dtype=np.uint64)]))
            same = len(np.intersect1d(both, other))
            if 100 * same < 80 * (len(both) + len(other) - same) or same == len(both) == len(other):
                continue
            # How frequent shared shingles are is the same for both sets.
            level, many = (lambda t: np.maximum(0, (t % np.uint64(7)).astype(np.int64) - 2)), np.intersect1d(both, other)
            found = []
            for tokens in sorted((both, other), key=len):
                repeated = np.isin(tokens, many)
                found.append(near_duplicates.signatures(tokens, repeated, np.where(repeated, level(tokens), 0), 80))
            (small, n_short), (large, _) = found
            assert np.isin(small[:n_short], large).any()


def test_template_pages_match_brute_force(spark):
    # Pages of one template: 80 words, of which three differ.  Few pairs are similar; most only share the template.
    rng = random.Random(11)
    template = [f"w{k}" for k in range(80)]
    pages = []
    for i in range(300):
        words = list(template)
        for k in (10, 35, 60):
            words[k] = f"v{k}-{rng.randint(1, 12)}"
        pages.append(words)
    sets = [{tuple(w[k:k + 5]) for k in range(76)} for w in pages]
    group = list(range(300))
    for a, b in itertools.combinations(range(300), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(pages)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.similar_groups(rows).collect()} == dict(enumerate(group))


def test_components(spark):
    links = [(a, a + 1) for a in range(1, 40)] + [(100, b) for b in range(101, 140)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{n: 1 for n in range(2, 41)}, **{n: 100 for n in range(101, 140)}}


def test_fingerprints(docs, texts, empty):
    long = " ".join(random.Random(1).choices(WORDS, k=3000))
    near = lambda a, b: np.mean([a[i:i + 8] == b[i:i + 8] for i in range(0, 512, 8)])
    base = fingerprints.fingerprint(long)
    assert base == fingerprints.fingerprint(long) and len(base) == 512
    assert near(base, fingerprints.fingerprint(long[:5000] + "edit" + long[5000:])) > 0.9
    assert fingerprints.fingerprint("") == fingerprints.fingerprint(None) != fingerprints.fingerprint("a")
    # Order counts: the same runs of characters in another order are less alike.
    assert near(base, fingerprints.fingerprint(long[8000:] + long[:8000])) < 0.8
    rows = docs.where("doc_id is not null and doc_id <> 5").select("doc_id", "text")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(rows, ["text"], {}, buckets=7).collect()}
    order = sorted((r for r in texts if r[0] not in (None, 5)), key=lambda r: -r[0])
    assert got == {a[0]: b[1] for a, b in zip(order, order[1:] + order[:1])}
    assert fingerprints.with_next(empty, ["text"], {}).count() == 0


def test_token_counts(docs, texts, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected = Counter((t, len(plain.encode(t or "", add_special_tokens=False).ids)) for _, t, *_ in texts)
    got = docs.select("text", token_counts.token_count(docs, "text", tokenizer("byte_bpe_50k.json"), one_in=50).alias("n"))
    assert Counter(map(tuple, got.collect())) == expected
    assert empty.select(token_counts.token_count(empty, "text", tokenizer("byte_bpe_50k.json"))).count() == 0


def test_packing_is_a_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = Counter((i, *plain.encode(t or "", add_special_tokens=False).ids, 1) for i, t, *_ in texts)
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1, window=64).collect()
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.token_ids) // 4))
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 64
    # Pieces of documents whose ids don't repeat, put together again.
    once = {i for i, n in Counter(t[0] for t in texts).items() if n == 1}
    joined: dict = {}
    for r in sorted((r for r in rows if r.doc_id in once), key=lambda r: r.start):
        assert len(joined.setdefault(r.doc_id, [])) == r.start
        joined[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    assert Counter((i, *ids) for i, ids in joined.items()) == Counter({k: n for k, n in expected.items() if k[0] in once})
    assert sum(len(r.token_ids) // 4 for r in rows) == sum((len(k) - 1) * n for k, n in expected.items())
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json"), end_id=1).count() == 0


def test_best_fit_takes_the_tightest_room():
    sequence, offset, used = packing.best_fit_decreasing(np.array([3, 7, 2, 6, 4, 8]), 10)
    assert used == 3 and sequence.tolist() == [1, 1, 0, 2, 2, 0] and offset.tolist() == [7, 0, 8, 0, 6, 0]


def test_lattice_sums_all_segmentations():
    pieces = [" ", " a", "a", "b", "ab", " ab", "ba"]
    weights = np.log(np.array([0.1, 0.2, 0.1, 0.2, 0.1, 0.1, 0.2]))
    p = dict(zip(pieces, np.exp(weights)))

    def total(rest):
        return 1.0 if not rest else sum(p[rest[:n]] * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in p)

    words = [b"a", b"ab", b"abba", b"b", b"aababab"]
    model = lattice.Lattice(pieces, weights)
    assert np.allclose(np.exp(model.log_probability(words)), [total(" " + w.decode()) for w in words])
    used = model.expected(words)
    assert math.isclose(sum(n * len(x) for n, x in zip(used, pieces)), sum(len(w) + 1 for w in words))


def test_scores(docs, texts, empty):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    rows = lattice.score_texts(docs, held_out, tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t, *_ in texts if not out(i) for w in [*(t or "").encode().lower().split(), None])
    total, distinct = counts.total(), len(counts)
    expected = Counter()
    for i, t, *_ in texts:
        tokens = [*(t or "").encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        expected[i, out(i), len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert lattice.score_texts(empty, held_out, tokenizer("piece_bpe_32k.model")).count() == 0


def test_edit_distance_and_matches(spark, docs, empty):
    def edits(a, b):
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
        return min(row)

    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        assert benchmark.nearest_end(a, b)[0] == edits(a, b)
    item = "Which of the three rivers reaches the northern lake before winter ends?"
    changed = item.replace("three", "thre").replace("reaches ", "reaches\n").upper()
    # Made-up benchmark and documents.
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    rows = spark.createDataFrame([(1, f"So: {changed} Yes."), (2, "Nothing here, short."), (3, None), (4, item)], "doc_id long, text string")
    got = {r.doc_id: [(m.item_id, r.text[m.start:m.end], m.edits) for m in r.m] for r in rows.select("*", benchmark.benchmark_matches(items, F.col("text")).alias("m")).collect()}
    assert got == {1: [(7, changed, 1)], 2: [], 3: [], 4: [(7, item, 0)]}
    assert empty.select(benchmark.benchmark_matches(items.limit(0), F.col("text"))).count() == 0


def test_no_match_within_the_budget_is_missed():
    """Items that repeat themselves, in random texts with random edits, against the full edit distance."""
    rng = random.Random(8)
    for _ in range(1500):
        unit = "".join(rng.choices("ab c", k=rng.randint(2, 9)))
        item = benchmark.normal((unit * 40)[:rng.randint(30, 90)] + "".join(rng.choices("abcd", k=rng.randint(0, 20))))
        if benchmark.is_short(item):
            continue
        budget = int(len(item) * 0.1)
        held = list(item)
        for _ in range(rng.randint(0, budget + 2)):
            at = rng.randrange(len(held))
            held[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "x", "b"])
        around = lambda: (unit * 20)[:rng.randint(0, 60)] + "".join(rng.choices("abcd ", k=rng.randint(0, 30)))
        text = around() + "".join(held) + around()
        least, _ = benchmark.nearest_end(item, benchmark.normal(text))
        found = benchmark.Finder([(1, item)], 0.1).find(text)
        assert bool(found) == (least <= budget), (item, text)
        assert all(e <= budget for *_, e in found)


def test_short_benchmark_items(spark):
    # Made-up benchmark and documents.
    items = spark.createDataFrame([(1, "Who built it?"), (2, "art"), (3, "湖の北にある町の名前は何ですか"), (4, "北の町")], "item_id long, text string")
    rows = spark.createDataFrame([(1, "Ask: who  built it? Nobody."), (2, "A party starts; art, too."), (3, "問い:湖の北にある町の名前は何ですか。"), (4, "あの北の町へ"), (5, "Who built its")], "doc_id long, text string")
    found = lambda **k: {r.doc_id: [(m.item_id, r.text[m.start:m.end], m.edits) for m in r.m] for r in rows.select("*", benchmark.benchmark_matches(items, F.col("text"), **k).alias("m")).collect()}
    sentence = (3, "湖の北にある町の名前は何ですか", 0)
    assert found(short=True) == {1: [(1, "who  built it?", 0)], 2: [(2, "art", 0)], 3: [sentence], 4: [(4, "北の町", 0)], 5: []}
    assert found() == {1: [], 2: [], 3: [sentence], 4: [], 5: []}


def test_personal_data(spark, empty):
    # All numbers and addresses are made up for the test.
    rows = spark.createDataFrame([
        (1, "Call +1 (555) 010-4477 or write to a.b@mail.example.org, ip 10.0.0.1; later (555) 010-4477 again."),
        (2, "Card 4111 1111 1111 1111 is valid, 4111111111111112 is not."), (3, None), (4, ""), (5, "1.2.3.999 and 12345 " + "a" * 5000)], "doc_id long, text string")
    got = {r.doc_id: r for r in rows.select("*", personal.personal_spans(rows).alias("s")).select("*", personal.masked(F.col("text"), F.col("s")).alias("m")).collect()}
    by_pattern = {i: [(s.kind, r.text[s.start:s.end]) for s in r.s if s.by_pattern] for i, r in got.items()}
    assert by_pattern == {1: [("email", "a.b@mail.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-4477")], 2: [("card", "4111 1111 1111 1111")], 3: [], 4: [], 5: []}
    assert got[1].m.startswith("Call <phone> or write to <email>, ip <ip>; later ") and got[5].m == got[5].text and got[3].m is None
    assert empty.select(personal.personal_spans(empty)).count() == 0


def test_messages_are_exact_on_a_chain():
    rng = np.random.default_rng(1)
    unary, pair = rng.normal(size=(4, 3)), rng.normal(size=(3, 3, 3))
    joint = np.zeros((3,) * 4)
    for x in itertools.product(range(3), repeat=4):
        joint[x] = math.exp(sum(unary[i, x[i]] for i in range(4)) + sum(pair[i, x[i], x[i + 1]] for i in range(3)))
    joint /= joint.sum()
    got = personal.marginals(unary, np.array([(0, 1), (1, 2), (2, 3)]), pair)
    assert np.allclose(got, [joint.sum(axis=tuple(j for j in range(4) if j != i)) for i in range(4)], atol=1e-3)


def test_languages(spark):
    rng = random.Random(4)
    kinds = {"en": ["the", "with", "this", "where"], "fr": ["les", "avec", "cette", "où"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k, f"{k}.example.org") for i, k in enumerate(["en", "fr"] * 40)]
    rows += [(90, "x", None, "fr.example.org"), (91, None, "fr", None), (92, "12 $$ 34", "en", "en.example.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    model = language.learn(docs.where("doc_id < 40").select("text", F.col("declared").alias("language")))
    got = {r.doc_id: r for r in language.identify_languages(docs, *model, keys=["doc_id"]).collect()}
    assert len(got) == len(rows) and all(got[i].language == k and got[i].accepted for i, _, k, _ in rows[:80])
    # Without a telling text, host and declaration decide, but the row isn't accepted.
    assert got[91].language == "fr" and not got[91].accepted and not got[92].accepted
    assert language.identify_languages(docs.limit(0), *model, keys=["doc_id"]).count() == 0
    assert not language.identify_languages(docs, *language.learn(docs.limit(0).select("text", F.col("declared").alias("language"))), keys=["doc_id"]).where("accepted").count()


def test_all_evidence_decides_acceptance(spark):
    # Made-up texts.  Those of one site are all in a language that was never learnt.
    rng = random.Random(5)
    kinds = {"en": ["the", "with", "this", "where"], "fr": ["les", "avec", "cette", "où"], "xx": ["zqo", "qwuz", "jyxk", "vvoq"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), None if k == "xx" else k, f"{k}.example.org") for i, k in enumerate(["en", "fr", "xx"] * 60)]
    # The same text, which tells little by itself, stands on a site in a known language and on the other one.
    rows += [(900, "thx", "en", "en.example.org"), (901, "thx", None, "xx.example.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    model = language.learn(docs.where("declared is not null and doc_id < 900").select("text", F.col("declared").alias("language")))
    got = {r.doc_id: r.accepted for r in language.identify_languages(docs, *model, keys=["doc_id"]).collect()}
    assert all(got[i] == (declared is not None) for i, _, declared, _ in rows[:180])
    assert got[900] and not got[901]


def test_languages_with_few_texts(spark):
    # Made-up texts: 3000 in one language, and two in each of two others, one with a script of its own.
    rng = random.Random(6)
    kinds = {"en": ["the", "with", "this", "where"], "ka": ["ეს", "არის", "წიგნი", "სახლი"], "fi": ["tämä", "kirja", "talossa", "yö"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k, None) for i, k in enumerate(["en"] * 3000 + ["ka", "fi"] * 2)]
    docs = spark.createDataFrame([*rows, (9000, "это другая книга", None, None)], "doc_id long, text string, declared string, host string")
    model = language.learn(docs.select("text", F.col("declared").alias("language")))
    got = {r.doc_id: r for r in language.identify_languages(docs, *model, keys=["doc_id"]).collect()}
    assert all(got[i].language == k and got[i].accepted for i, _, k, _ in rows)
    assert not got[9000].accepted


def test_urls(spark):
    rules = {"bad.org/": "block", "bad.org/ok/": "allow", "good.net/": "allow"}
    rows = [(i, f"http://h{i}.{'bad.org/spam-win-' if i % 2 else 'good.net/article-'}{i}") for i in range(200)]
    rows += [(300, "https://X.BAD.org/ok/1?a#b"), (301, None), (302, "no scheme"), (303, "http://notbad.org"), (304, "http://other.com/spam-win-7"), (305, "http://other.com/article-8")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    assert tuple(got[300])[:5] == (300, "x.bad.org", "/ok/1", "bad.org/ok/", "allow")
    assert (got[301].host, got[301].path, got[302].host, got[303].rule) == ("", "", "", None)
    assert (got[304].verdict, got[305].verdict) == ("block", "allow")
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
