"""Phrases, ranked search and vector search against brute-force versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cuadra.llm import phrases, ranking, rotated
from cuadra.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Invented texts: none, blank, repeated, odd characters, one word only, and long ones.
ODD = [None, "", " \t\n", "...", "one", "One two", "one two", "a\x00b c\x1fd\x85e", "ÀB àb É é ß", "x" * 9_000, "go " * 3_000,
       "red, green. red; green!\nred green: red\tgreen?" * 40, "no stop " * 900 + "end"]


def brute_phrases(docs, least, best=2_000):
    counts, n, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in often.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark, small):
    rows = [("de" if i % 3 else None, t, i, "x") for i, t in enumerate(ODD * 2)]
    rows += [(r.lang, r.text, 0, None) for r in read_table(spark, small, "documents").collect()]
    docs = spark.createDataFrame(rows, "lang string, text string, n int, phrase string")
    for least, best in ((5, 2_000), (30, 7)):
        found = phrases.phrases(docs, least=least, best=best).collect()
        assert sorted(map(tuple, found)) == brute_phrases([r[:2] for r in rows], least, best)
    assert phrases.phrases(docs.limit(0)).count() == 0


def test_rare_pairs_are_never_spelled_out(spark):
    # Invented words: every word is frequent, one pair is, and nearly all others occur once.
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 300, 200)) + ". left right" for _ in range(60)]
    chunks = phrases.parse(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), "lang")
    words = phrases.Frequent(phrases.count_words(chunks).filter("a >= 20").selectExpr("xxhash64(group, phrase) AS hash"))
    pairs = phrases.frequent_pairs(chunks, words, 20)
    found = phrases.count_phrases(chunks, [words, pairs], 4).collect()
    assert ("en", "left right", 60) in found and len(found) < 20


def test_equal_passages_fall_into_equal_chunks():
    rng = np.random.default_rng(2)
    passage, *rest = (b" ".join(b"w%d" % w for w in rng.integers(0, 500, 300)) for _ in range(3))
    rows, chunks, own = phrases.Parser(4)([rest[0] + b" " + passage, passage + b" " + rest[1]])
    assert own.sum() == 1_200
    both = set(np.array(chunks, object)[rows == 0]) & set(np.array(chunks, object)[rows == 1])
    assert sum(len(c.split()) - 3 for c in both) > 200


def brute_search(docs, items, k):
    counts = {key: Counter(TERM.findall((text or "").translate(LOWER))) for key, text in docs if key is not None}
    counts = {key: c for key, c in counts.items() if c}
    documents, words = len(counts), sum(c.total() for c in counts.values())
    holders, out = Counter(t for c in counts.values() for t in c), []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in set(TERM.findall((text or "").translate(LOWER)))}
        scores = []
        for key, c in counts.items():
            m = 50 + 50 * c.total() * documents // words
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), key))
        out += [(item, rank, key, -s) for rank, (s, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("segment_bytes, visit_docs", [(1 << 24, 1 << 11), (20_000, 4)])
def test_ranked_search_equals_brute_force(spark, small, tmp_path, monkeypatch, segment_bytes, visit_docs):
    monkeypatch.setattr(ranking, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(ranking, "VISIT_DOCS", visit_docs)
    docs = [(None if i == 6 else -i, t, "x") for i, t in enumerate(ODD)] + [(r.doc_id, r.text, None) for r in read_table(spark, small, "documents").collect()]
    items = list(enumerate(ODD)) + [(100 + r.item_id, r.text) for r in read_table(spark, small, "benchmark").collect()]
    ranking.write_index(spark.createDataFrame(docs, "doc_id long, text string, term string"), f"{tmp_path}/index")
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranking.search(spark.read.parquet(f"{tmp_path}/index"), asked, k=9).collect()
    assert sorted(map(tuple, found)) == brute_search([d[:2] for d in docs], items, 9)


def test_an_empty_index_answers_nothing(spark, tmp_path):
    ranking.write_index(spark.createDataFrame([(1, None), (2, "?")], "doc_id long, text string"), f"{tmp_path}/index")
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranking.search(spark.read.parquet(f"{tmp_path}/index"), asked).count() == 0


def test_vector_search_finds_the_nearest(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((3_000, 48)).round(2)
    points[100:400] = points[0]                          # a frequent vector
    rows = [(i, p.tolist(), 1.0) for i, p in enumerate(points)]
    rows += [(-1, None, 1.0), (-2, [0.0] * 48, 1.0), (-3, [1.0, None], 1.0), (-4, [float("nan")] * 48, 1.0), (None, [1.0] * 48, 1.0),
             (-5, [], 1.0), (-6, [3.0, 4.0], 1.0), (-7, [0.0, 1.0], 1.0), (1, points[1].tolist(), 1.0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found = defaultdict(list)
    for r in rotated.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0 OR vec_id < 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert found.pop(-6) == [(math.sqrt(18), -7)] and found.pop(-7) == [(math.sqrt(18), -6)]
    assert set(found) == set(range(0, 3_000, 50))
    hits = 0
    for query, near in found.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(3_000), far)).tolist() if i != query][:10]
        assert near == sorted(near) and all(abs(s - far[i]) < 1e-12 for s, i in near)
        hits += len(set(true) & {i for _, i in near})
    assert hits >= 0.99 * 10 * len(found)
    assert rotated.nearest_vectors(vectors.limit(0), vectors).count() == 0
