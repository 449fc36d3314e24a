"""Hashed terms, named predictions, the grid search, term vectors and split CSV files."""

from __future__ import annotations

import collections
import tempfile
from aeropinion.plans import training
from aeropinion.sources.tables import read_table


def test_hashed_terms(spark, sf0001):
    stop = {r.word.strip().lower() for r in read_table(spark, sf0001, "stop_words").collect() if r.word}
    want = collections.Counter((r.line_no, w) for r in training.parsed_lines(spark, sf0001).good.collect()
                               for w in (r.text or "").lower().split() if w not in stop)
    got = training.hashed_term_freq(spark, sf0001).collect()
    assert {(r.line_no, r.term): r.tf for r in got} == want and len(got) == len(want)
    buckets = {(r.term, r.bucket) for r in got}
    assert len(buckets) == len({t for t, _ in buckets}) and all(0 <= b < 1000 for _, b in buckets)


def test_every_rated_post_gets_a_category(spark, sf0001):
    rows = training.predict_category_names(spark, sf0001).collect()
    names = {r.code: r.name for r in read_table(spark, sf0001, "category_codes").collect()}
    assert {r.post_ref for r in rows} == {r.post_ref for r in read_table(spark, sf0001, "rated_posts").collect()}
    assert len(rows) == len({r.post_ref for r in rows}) and all(r.category == names[r.prediction] for r in rows)


def test_grid_search_reports_each_point(spark, sf0001):
    rows = training.tune_classifier(spark, sf0001, num_features=(20, 1000), min_doc_freq=(0,)).collect()
    assert len(rows) == 2
