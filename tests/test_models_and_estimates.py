"""Model invariants, estimate error bounds and plan shape."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aeropinion.plans import posts, training


def test_classifier_beats_majority_and_round_trips(spark, sf001):
    metrics = {r.metric: r.value for r in training.train_complaint_classifier(spark, sf001).collect()}
    _, test = training.split_lines(spark, sf001)
    labels = [r.label for r in test.collect()]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    assert metrics["accuracy"] > majority
    assert all(metrics[f"auc_{c}"] > 0.5 for c in (0, 2, 4, 6))
    trip = training.model_round_trip(spark, sf001).collect()
    assert trip and all(r.prediction_before == r.prediction_after for r in trip)
    assert {r.prediction_before for r in trip} <= {0.0, 2.0, 4.0, 6.0}


def test_classified_probabilities(spark, sf001):
    rows = training.classify_posts(spark, sf001).collect()
    codes = [0.0, 2.0, 4.0, 6.0]
    for r in rows:
        assert abs(sum(r.probability) - 1) < 1e-9 and min(r.probability) >= 0
        best = max(r.probability)
        assert r.prediction == codes[r.probability.index(best)]


def test_confusion_counts(spark, sf001):
    rows = training.evaluate_classifier(spark, sf001).collect()
    assert len(rows) == 16
    _, test = training.split_lines(spark, sf001)
    assert sum(r.n for r in rows) == test.count()


def test_approximate_estimates_within_bounds(spark, sf001):
    tagged = posts.tagged_posts(spark, sf001, "user_id").select(F.explode("brands").alias("brand"), "user_id", "text")
    exact = {r.brand: r.n for r in tagged.groupBy("brand").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.brand: r.users_est for r in posts.approx_distinct_users_by_brand(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)

    lengths = {}
    for r in tagged.filter(F.col("text").isNotNull()).select("brand", F.length("text").alias("n")).collect():
        lengths.setdefault(r.brand, []).append(r.n)
    for r in posts.approx_text_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r.brand])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_terms_bounds(spark, sf001):
    from aeropinion.functions import text as T
    from aeropinion.operators.lookups import stop_word_list
    from aeropinion.sources.tables import read_table
    stop = stop_word_list(read_table(spark, sf001, "stop_words"))
    words = posts.posts(spark, sf001, "text").select(F.explode(T.remove_words(T.letter_tokens("text"), stop)).alias("w"))
    counts = {r.w: r.c for r in words.groupBy("w").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_est for r in posts.approx_top_terms(spark, sf001).collect()}
    assert len(got) <= 100
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in got
    for w, n in got.items():
        assert counts[w] <= n <= counts[w] + 0.001 * total


def test_no_python_in_text_plans(spark, sf0001):
    for job in (posts.opinion_report, posts.sentence_sentiment, posts.tag_brand_mentions):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_shares_sum_to_one(spark, sf0001):
    totals = {}
    for r in posts.opinion_report(spark, sf0001).collect():
        totals[r.brand] = totals.get(r.brand, 0) + r.share
    assert totals and all(math.isclose(v, 1.0) for v in totals.values())
