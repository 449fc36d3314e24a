"""Trend, thread and queue jobs: against SQL, brute force on made-up links, and the laws they keep."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aeropinion.operators import lookups
from aeropinion.operators.threads import thread_totals
from aeropinion.plans import corpus, posts, streams, training, trends
from aeropinion.sources.tables import read_table
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("name", ["opinion_trend_by_day", "negative_opinion_surges", "most_reposted_complaints", "brand_reply_threads"])
def test_trend_jobs_match_sql(spark, sf001, odd_dir, name):
    for root in (sf001, odd_dir):
        assert_same(getattr(trends, name)(spark, root), duck(root), getattr(trends, name.upper() + "_SQL"))


@pytest.mark.parametrize("rings", [False, True])
def test_thread_totals(spark, rings):
    pick = random.Random(3)
    up = {i: i - 1 for i in range(1, 40)} | {i: pick.randrange(i) for i in range(40, 90)}
    if rings:
        up |= {100: 100, 101: 102, 102: 101} | {i: 110 + (i - 109) % 7 for i in range(110, 117)}
        up |= {i: pick.randrange(100, i) for i in range(117, 140)}
        up |= {i: i + 1 for i in range(200, 230)} | {230: 101}
        up = {a: b for a, b in up.items() if b in up or b == 0 or b < 100}
    size, depth = dict.fromkeys({*up, *up.values()}, 0), dict.fromkeys({*up, *up.values()}, 0)
    for node in up:
        at, steps, met = node, 0, {node}
        while at in up and up[at] not in met:
            at, steps = up[at], steps + 1
            met.add(at)
            size[at], depth[at] = size[at] + 1, max(depth[at], steps)
    got = {r.node: (r.size, r.depth) for r in thread_totals(spark.createDataFrame(list(up.items()), "node long, up long")).collect()}
    assert got == {n: (size[n], depth[n]) for n in size}


def test_no_links(spark):
    assert thread_totals(spark.createDataFrame([], "node long, up long")).count() == 0


def test_complaint_mix(spark, sf0001):
    mix = trends.complaint_mix_by_brand(spark, sf0001).collect()
    named = training.enriched_posts(spark, sf0001).select(F.explode("brands").alias("brand")).groupBy("brand").count().collect()
    for brand, n in named:
        rows = [r for r in mix if r.brand == brand]
        assert sum(r.n_posts for r in rows) == n and sum(r.share for r in rows) == pytest.approx(1)
    total = {(r.brand, r.category): r.n_posts for r in mix}
    for r in training.opinion_by_category(spark, sf0001).groupBy("brand", "category").agg(F.sum("n_posts").alias("n")).collect():
        assert total[r.brand, r.category] >= r.n


def test_topic_mix(spark, sf0001):
    vocabulary = {r.term for r in corpus.top_vocabulary(spark, sf0001).collect()}
    brands = {}
    for r in trends.topic_mix_by_brand(spark, sf0001).collect():
        brands.setdefault(r.brand, []).append(r)
        assert set(r.terms) <= vocabulary and r.share >= 0
    assert brands
    for rows in brands.values():
        assert {r.topic for r in rows} == {0, 1, 2, 3} and len({r.n_posts for r in rows}) == 1
        assert sum(r.share for r in rows) == pytest.approx(1, abs=1e-6)


def test_enriched_queue(spark, odd_dir):
    stream = streams.read_table_stream(spark, odd_dir, "queue_messages")
    got = streams.enrich_queue_to_topic(spark, odd_dir, source=stream)
    assert_same(got.drop("prediction", "category"), duck(odd_dir), "SELECT DISTINCT * FROM (" + streams.SENTIMENT_STREAM_FROM_QUEUE_SQL + ")")
    rows = got.collect()
    names = {float(r.code): r.name for r in read_table(spark, odd_dir, "category_codes").collect()}
    assert all(r.category == names.get(r.prediction) for r in rows)
    assert len({(r.text, r.sentiment, r.prediction) for r in rows}) == len({r.text for r in rows})


def test_large_lookup_tables_are_joined(spark, sf0001, monkeypatch):
    """The same rows whether lookup tables are inlined or, being too large, joined."""
    jobs = [posts.sentence_sentiment, posts.post_sentiment, corpus.remove_stopwords, corpus.strip_stopwords_text,
            corpus.word_counts, training.tf_idf]
    inlined = [rows_of_spark(job(spark, sf0001)) for job in jobs]
    monkeypatch.setattr(lookups, "MAX_INLINE_STOP_WORDS", 3)
    monkeypatch.setattr(lookups, "MAX_INLINE_LEXICON", 3)
    for job, rows in zip(jobs, inlined, strict=True):
        assert rows_of_spark(job(spark, sf0001)) == rows, job.__name__


def test_only_reposted_posts_are_scored(spark, sf0001):
    plan = trends.most_reposted_complaints(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan
