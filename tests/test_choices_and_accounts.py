"""Influence of accounts, missed spellings, and jobs that choose model settings."""

from __future__ import annotations

import math
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeropinion.operators.influence import account_influence
from aeropinion.operators.spellings import missed_spellings, possible_forms
from aeropinion.plans import posts, trends
from aeropinion.sources.tables import read_table

LINKS = "status_id long, user_id long, in_reply_to_status_id long, retweet_of_status_id long"


def expected_influence(rows):
    """The linear equations solved directly."""
    author = {r[0]: r[1] for r in rows}
    place = {u: i for i, u in enumerate(sorted(set(author.values())))}
    w = np.zeros((len(place), len(place)))
    for _, user, reply, repost in rows:
        for up in {reply, repost} & author.keys():
            if author[up] != user:
                w[place[user], place[author[up]]] += 1
    out = w.sum(axis=1)
    follow = np.where(out[:, None] > 0, w / np.where(out, out, 1)[:, None], 1 / len(place))
    r = np.linalg.solve(np.eye(len(place)) - 0.85 * follow.T, np.full(len(place), 0.15 / len(place)))
    return {u: (r[i], int((w[:, i] > 0).sum())) for u, i in place.items()}


def check_influence(got, rows, error=1e-6):
    want = expected_influence(rows)
    assert {r.user_id: r.n_accounts for r in got} == {u: n for u, (_, n) in want.items()}
    for r in got:
        assert r.influence == pytest.approx(want[r.user_id][0], rel=error)
    assert math.isclose(sum(r.influence for r in got), 1, abs_tol=1e-8)


def test_influence_in_rings_and_dead_ends(spark):
    rows = [(1, 10, None, None), (2, 20, 1, None), (3, 30, 2, 1), (4, 10, 3, 3), (5, 20, 5, None), (6, 40, 99, None),
            (7, 50, 4, 2), (8, 30, None, 4), (9, 60, 6, 6)]
    check_influence(account_influence(spark.createDataFrame(rows, LINKS), 1e-6).collect(), rows, 1e-5)


def test_influence_without_links(spark):
    assert account_influence(spark.createDataFrame([], LINKS)).collect() == []
    assert [r.influence for r in account_influence(spark.createDataFrame([(1, 1, None, None), (2, 2, None, None)], LINKS)).collect()] == [0.5, 0.5]


def test_influential_accounts(spark, sf0001):
    rows = [tuple(r) for r in posts.posts(spark, sf0001, "user_id", "in_reply_to_status_id", "retweet_of_status_id")
            .select("status_id", "user_id", "in_reply_to_status_id", "retweet_of_status_id").collect()]
    check_influence(trends.influential_accounts(spark, sf0001).collect(), rows)


def words_of(text):
    plain = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.category(c).startswith("M")).lower()
    return re.findall(r"[^\W_]+", plain)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_spellings(texts, terms, tagged):
    keys, found = defaultdict(set), Counter()
    for term, brand in terms:
        if len(key := "".join(words_of(term))) >= 6:
            keys[brand].add(key)
    for post, text in texts:
        words = words_of(text)
        pairs = set(zip(words, words[1:]))
        for brand, known in keys.items():
            if (post, brand) not in tagged:
                found.update((brand, w) for w in set(words) if any(k in w or one_edit(k, w) for k in known))
                found.update((brand, f"{a} {b}") for a, b in pairs if a + b in known)
    return found


def test_missed_spellings(spark, sf0001, odd_dir):
    for root in (sf0001, odd_dir):
        texts = [tuple(r) for r in posts.posts(spark, root, "text").select("status_id", "text").collect()]
        terms = [tuple(r) for r in read_table(spark, root, "watch_terms").select("term", "brand").collect()]
        tagged = {tuple(r) for r in posts.tag_brand_mentions(spark, root).collect()}
        got = {(r.brand, r.spelling): r.n_posts for r in posts.missed_brand_spellings(spark, root).collect()}
        assert got and got == expected_spellings(texts, terms, tagged)


def test_spellings_made_up_for_the_test(spark):
    texts = ["Ｓｋｙｌａｒｋ", "skylrk sky lark", "mySKYLARKs", "skylark", "sky_lark", "skilerk", "kylark ylark", "skylárk!", None, "", "sky", "lark sky"]
    rows = spark.createDataFrame(list(enumerate(texts)), "status_id long, text string")
    terms = spark.createDataFrame([("Skylark", "S"), ("sky  lark", "S"), ("fly", "F")], "term string, brand string")
    got = {(r.brand, r.spelling): r.n_posts for r in missed_spellings(rows, terms).collect()}
    assert got == {("S", "skylark"): 2, ("S", "myskylarks"): 1, ("S", "kylark"): 1, ("S", "sky lark"): 1}


def test_spellings_in_two_words(spark):
    """Texts made up for the test; the long watch list is not inlined."""
    texts = ["s kylark", "skylar k", "sky lark sky lark", "the sky", "lark", None, "", "sky lar k"]
    rows = spark.createDataFrame(list(enumerate(texts)), "status_id long, text string")
    terms = spark.createDataFrame([("Skylark", "S")], "term string, brand string")
    many = terms.union(spark.range(1500).selectExpr("concat('qqqqqqqq', id) AS term", "'Q' AS brand"))
    want = {"kylark": 1, "s kylark": 1, "skylar": 1, "skylar k": 1, "sky lark": 1}
    for watched in (terms, many):
        assert {r.spelling: r.n_posts for r in missed_spellings(rows, watched).collect()} == want


def test_words_are_joined_only_after_the_start_of_a_key(spark):
    _, make_a_key = possible_forms(spark.createDataFrame([("S", "skylark")], "brand string, key string"))
    pairs = spark.createDataFrame([("sky", "lark"), ("sky", "late"), ("late", "lark"), ("sky", None)], "a string, b string")
    assert [r[0] for r in pairs.select(make_a_key(F.col("a"), F.col("b"))).collect()] == [True, False, False, None]
    unread = F.raise_error(F.lit("joined")).cast("string")
    assert [r[0] for r in pairs.filter("a = 'late'").select(make_a_key(F.col("a"), unread)).collect()] == [False]


def test_spellings_read_posts_once(spark, sf0001):
    plan = posts.missed_brand_spellings(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [status_id") <= 1
