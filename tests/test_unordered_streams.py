"""Streams over a table folder give what they give over a single file, also out of order and over several batches."""

from __future__ import annotations

import os
import tempfile

import pytest

from aeropinion.plans import streams
from aeropinion.plans.training import enrich_posts_batch
from aeropinion.sources import batch_files, json_lines
from aeropinion.sources.tables import read_table
from tests.oracle import assert_same, duck

TABLES = ("statuses", "queue_messages", "watch_terms", "lexicon", "stop_words", "training_lines")


@pytest.fixture(scope="module")
def folders(spark, odd_dir):
    """The odd tables, the streamed ones as folders of files in no useful order."""
    root = tempfile.mkdtemp(prefix="run-")
    for name in TABLES:
        table = read_table(spark, odd_dir, name)
        (table.repartition(4) if name in TABLES[:2] else table.coalesce(1)).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture
def one_file_a_batch(monkeypatch):
    read = streams.read_table_stream
    monkeypatch.setattr(streams, "read_table_stream", lambda spark, root, table, n=None: read(spark, root, table, 1))


@pytest.mark.parametrize("name", ["stream_filtered_posts", "stream_dedupe_statuses", "stream_group_messages", "publish_matching_posts",
                                  "queue_round_trip", "stream_late_rows_quarantine", "sentiment_stream_from_queue"])
def test_folder_of_files(spark, odd_dir, folders, name):
    assert_same(getattr(streams, name)(spark, folders), duck(odd_dir), getattr(streams, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["stream_dedupe_statuses", "stream_group_messages", "stream_late_rows_quarantine"])
def test_several_batches(spark, odd_dir, folders, one_file_a_batch, name):
    assert_same(getattr(streams, name)(spark, folders), duck(odd_dir), getattr(streams, name.upper() + "_SQL"))


def test_enriched_index_equals_batch_job(spark, folders, one_file_a_batch):
    got = {tuple(r) for r in streams.enrich_stream_to_index(spark, folders).collect()}
    want = {tuple(r) for r in enrich_posts_batch(spark, folders).collect()}
    assert got == want and got


def test_many_batches_are_one_scan(spark):
    base = f"{tempfile.mkdtemp(prefix='run-')}/out"
    for i in range(12):
        batch_files.write_batch_once(spark.range(i, i + 2).coalesce(1), base, i)
    rows = batch_files.read_batches(spark, base, "id long")
    assert sorted(tuple(r) for r in rows.collect()) == sorted((i + k, i) for i in range(12) for k in (0, 1))
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_strict_json(spark):
    """Lines made up for the test."""
    lines = ["{'id': 1}", '{"id":1} xyz', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "[1]", "3", '{"id":1', "",
             ' {"id":"12","user":"x","text":"a"} ', '{"id":99999999999999999999}', '{"user":{"id":7,"lang":"en"}}']
    parsed = json_lines.parse_annotations(spark.createDataFrame(list(enumerate(lines)), "line_no long, raw string"))
    assert sorted(r.line_no for r in parsed.bad.collect()) == list(range(8))
    assert sorted(tuple(r) for r in parsed.good.collect()) == [
        (8, 12, "a", None, None, None), (9, None, None, None, None, None), (10, None, None, None, 7, "en")]
