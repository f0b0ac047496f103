"""Near-duplicate pairs and groups against a brute-force comparison of every pair of posts."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F
from lakemarts.operators import similarity
from lakemarts.schemas import SOCIAL_POSTS
from lakemarts.sources.tables import read_source


def _brute_force(rows, threshold=Fraction(4, 5), min_words=5):
    texts = {}
    for pid, text, ingested in sorted(rows, key=lambda r: (r[0], r[1] is None, r[2])):
        texts.setdefault(pid, text)
    sets = {}
    for pid, t in texts.items():
        if t is None:
            continue
        w = set(re.findall("[a-z]+", t.lower()))
        if len(w) >= min_words:
            sets[pid] = w
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if Fraction(inter, union) >= threshold:
            pairs[(a, b)] = inter / union
    return pairs


def _groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    out = {}
    for members in comps.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def _check(spark, posts):
    rows = [(r.post_id, r.post_text, r.ingested_at) for r in posts.select("post_id", "post_text", "ingested_at").collect()]
    expected = _brute_force(rows)
    got = {(r.post_id_a, r.post_id_b): r.similarity for r in similarity.near_duplicate_pairs(posts).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
    groups = {r.post_id: (r.group_id, r.group_size) for r in similarity.near_duplicate_groups(spark, posts).collect()}
    assert groups == _groups(expected)
    return len(expected)


def test_against_brute_force_on_small_tables(spark, testdata):
    posts = read_source(spark, os.path.join(testdata, "sf0.001"), "social_posts")
    assert _check(spark, posts) > 0


def test_edge_cases(spark):
    t = dt.datetime(2024, 1, 1)
    # Invented posts for the test: exact copies, a chain a~b~c where a and c are not
    # similar, texts that differ only in case, punctuation or repeated words, and short ones.
    texts = {
        1: "alpha beta gamma delta epsilon zeta eta theta iota kappa",
        2: "alpha beta gamma delta epsilon zeta eta theta iota lambda",
        3: "alpha beta gamma delta epsilon zeta eta theta mu lambda",
        4: "ALPHA, beta; gamma! delta epsilon zeta eta theta iota kappa kappa",
        5: "one two three four",
        6: "one two three four",
        7: None,
        8: "",
        9: "p q r s t",
        10: "p q r s t u",
    }
    rows = [(k, "b", "web", None, "u", v, t, t, None) for k, v in texts.items()]
    rows.append((1, "b", "web", None, "u", texts[1], t, t + dt.timedelta(days=1), None))
    posts = spark.createDataFrame(rows, SOCIAL_POSTS)
    _check(spark, posts)
    pairs = {(r.post_id_a, r.post_id_b) for r in similarity.near_duplicate_pairs(posts).collect()}
    assert (1, 4) in pairs and (9, 10) in pairs and (1, 3) not in pairs
    groups = {r.post_id: r.group_id for r in similarity.near_duplicate_groups(spark, posts).collect()}
    assert groups[3] == 1 and 5 not in groups


def test_no_pair_at_the_threshold_is_missed(spark):
    """Thousands of made-up pairs of word sets whose similarity is exactly 0.8, of many sizes."""
    draw = random.Random(3)
    rows, pairs = [], set()
    for i in range(3_000):
        shared = 4 * draw.randint(1, 40)
        words = draw.sample(range(10**6), shared + shared // 4)
        alone = draw.randint(0, shared // 4)  # words that only the first has; the second has the rest
        for j, own in enumerate((words[shared : shared + alone], words[shared + alone :])):
            rows.append((2 * i + j, sorted(f"w{w}" for w in words[:shared] + own)))
        if min(len(rows[-1][1]), len(rows[-2][1])) >= 5:
            pairs.add((2 * i, 2 * i + 1))
    classes = spark.createDataFrame(rows, "class_id long, words array<string>").withColumn("n_words", F.size("words"))
    found = similarity.similar_classes(classes.where("n_words >= 5")).collect()
    assert {(r.class_a, r.class_b) for r in found} == pairs
    assert all(5 * r.inter == 4 * r.union for r in found)


def test_unrelated_word_sets_seldom_share_a_signature(spark):
    """Made-up sets from a small vocabulary, as promotions have: few of all pairs may be compared."""
    draw = random.Random(4)
    rows = [(i, sorted(f"w{w}" for w in draw.sample(range(159), draw.randint(8, 24)))) for i in range(20_000)]
    classes = spark.createDataFrame(rows, "class_id long, words array<string>").withColumn("n_words", F.size("words"))
    shared = similarity._signatures(classes, Fraction(4, 5)).groupBy("signature").count()
    assert shared.selectExpr("sum(count * (count - 1) / 2)").first()[0] < 20_000


def test_variants_of_one_promotion_are_compared_as_a_crowd(spark, monkeypatch):
    """Made-up variants of two promotions, with copies: whole results, while few pairs are looked up one by one."""
    monkeypatch.setattr(similarity, "SLICE_POSTS", 250)
    draw, t = random.Random(5), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(700):
        words = [f"{'xy'[i % 2]}{chr(97 + k)}" for k in range(24)]
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(24)] = "z" + "".join(draw.choices("abcdefghijkl", k=2))
        rows.append((i, "b", "web", None, "u", " ".join(words), t, t, None))
    posts = spark.createDataFrame(rows, SOCIAL_POSTS)
    assert _check(spark, posts) > 20_000
    classes, _ = similarity.word_set_classes(similarity.distinct_post_words(posts))
    found = similarity.similar_classes(classes)
    assert found.count() == found.select("class_a", "class_b").distinct().count() > 10_000
    signed, crowds = similarity._shared_signatures(classes, Fraction(4, 5))
    assert crowds.count() > 300
    assert signed.groupBy("signature").count().agg(F.max("count")).first()[0] <= similarity.CROWD_SETS


def test_connected_components_long_chain_and_islands(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    other = [(500, 501), (502, 501), (503, 502)]
    edges = spark.createDataFrame(chain + other, "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 201)) + [500, 501, 502, 503, 900]], "id long")
    labels = {r.id: r.label for r in similarity.connected_components(spark, nodes, edges).collect()}
    assert all(labels[i] == 1 for i in range(1, 201))
    assert all(labels[i] == 500 for i in (500, 501, 502, 503))
    assert labels[900] == 900
