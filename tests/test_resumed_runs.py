"""Jobs that run again into one sink, stop midway, or get lookup tables too large to inline."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aeropinion.operators.brands import with_brands
from aeropinion.plans import posts, streams
from aeropinion.plans.training import enrich_posts_batch
from aeropinion.sources import batch_files, keyed_table
from aeropinion.sources.tables import read_table
from aeropinion.streaming import jobs
from tests.oracle import assert_same, duck


def folder() -> str:
    return f"{tempfile.mkdtemp(prefix='run-')}/x"


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def halves(spark, sf0001):
    """Posts and messages in two folders by arrival, and in one with both (files added in order)."""
    made = {}
    for table, order in (("statuses", "received_at"), ("queue_messages", "ts")):
        whole = read_table(spark, sf0001, table)
        at = F.unix_micros(F.col(order).cast("timestamp"))
        early = at < whole.select(at.alias("at")).approxQuantile("at", [0.5], 0.01)[0]
        parts = [whole.filter(early), whole.filter(~early)]
        places = [folder(), folder()]
        for part, place in zip(parts, places):
            part.coalesce(1).write.parquet(place)
        made[table] = (whole.schema, parts, places)
    return made


def stream(spark, halves, table, i):
    schema, _, places = halves[table]
    return spark.readStream.schema(schema).parquet(places[i])


def test_two_runs_fill_one_index(spark, sf0001, halves):
    index = folder()
    streams.enrich_stream_to_index(spark, sf0001, index, stream(spark, halves, "statuses", 0))
    got = streams.enrich_stream_to_index(spark, sf0001, index, stream(spark, halves, "statuses", 1))
    assert rows(got) == rows(enrich_posts_batch(spark, sf0001))


def test_two_runs_fill_one_sql_table(spark, sf0001, halves):
    table = "TWO_RUNS"
    for i in (0, 1, 1):
        got = streams.stream_to_sql_table(spark, sf0001, table=table, source=stream(spark, halves, "queue_messages", i))
    assert rows(got) == rows(streams.sentiment_stream_from_queue(spark, sf0001))


def growing(spark, halves, table):
    """A folder that has the first half of a table, and a function that adds the second."""
    schema, parts, _ = halves[table]
    place = folder()
    parts[0].coalesce(1).write.parquet(place)
    return lambda: spark.readStream.schema(schema).parquet(place), lambda: parts[1].coalesce(1).write.mode("append").parquet(place)


@pytest.mark.parametrize("job", ["stream_running_counts", "publish_matching_posts", "enrich_stream_to_index", "stream_filtered_posts",
                                 "stream_complaint_answers"])
def test_stopped_run_goes_on(spark, sf0001, halves, job):
    run, (source, grow) = folder(), growing(spark, halves, "statuses")
    call = getattr(streams, job)
    first = call(spark, sf0001, source=source(), run=run).count()
    assert first and call(spark, sf0001, source=source(), run=run).count() == first
    grow()
    assert rows(call(spark, sf0001, source=source(), run=run)) == rows(call(spark, sf0001))


def test_batch_that_fails_is_written_once(spark, sf0001, halves, monkeypatch):
    """The job dies after a micro-batch is in the index but before its checkpoint says so."""
    run, index = folder(), folder()
    write = streams.search_index.write_index

    def fail(*args, **kwargs):
        write(*args, **kwargs)
        raise ConnectionError

    monkeypatch.setattr(streams.search_index, "write_index", fail)
    with pytest.raises(Exception):
        streams.enrich_stream_to_index(spark, sf0001, index, run=run)
    monkeypatch.undo()
    assert rows(streams.enrich_stream_to_index(spark, sf0001, index, run=run)) == rows(enrich_posts_batch(spark, sf0001))
    assert len(batch_files.committed_attempts(spark, index)) == 1


def test_totals_need_only_the_last_snapshot(spark):
    base = folder()
    for i in range(7):
        batch_files.write_totals(spark.createDataFrame([(i % 3, i)], "k int, n int"), base, i, ["k"], snapshot_every=3)
    assert rows(batch_files.read_totals(spark, base, "k int, n int", ["k"])) == [(0, 6), (1, 4), (2, 5)]
    assert len(batch_files.read_batches(spark, f"{base}/changes", "k int, n int", after=5).collect()) == 1


def test_sums_need_only_the_last_snapshot(spark):
    base = folder()
    for i in (0, 1, 2, 2, 3, 4):  # the third batch is replayed
        batch_files.write_totals(spark.createDataFrame([(i % 2, 10 ** i)], "k int, n long"), base, i, ["k"], 3, batch_files.sum_per_key)
    assert rows(batch_files.read_totals(spark, base, "k int, n long", ["k"], batch_files.sum_per_key)) == [(0, 10101), (1, 1010)]


def test_merges_write_only_new_rows(spark):
    table, schema = folder(), "id long, at int, text string"
    merge = lambda made: keyed_table.merge(spark.createDataFrame(made, schema), table, "id", "at", full_every=3)
    current = lambda: rows(keyed_table.read_current(spark, table, "id", "at"))
    with pytest.raises(FileNotFoundError):
        merge([(1, 1, "a")])
    keyed_table.create(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 5, None)], schema), table, "id", "at")
    assert current() == [(1, 2, "b"), (2, 5, None)]
    for _ in range(2):
        merge([(1, 1, "old"), (2, 6, "c"), (3, 1, "d")])
    assert current() == [(1, 2, "b"), (2, 6, "c"), (3, 1, "d")]
    assert spark.read.parquet(f"{table}/change=1").count() == 3
    assert keyed_table.versions(spark, table) == [(0, "full"), (1, "change"), (2, "change")]
    os.makedirs(f"{table}/change=3")  # what a merge that failed leaves
    merge([])
    assert keyed_table.versions(spark, table) == [(4, "full")]
    merge([(3, 2, None)])
    assert current() == [(1, 2, "b"), (2, 6, "c"), (3, 2, None)]


def test_stream_with_many_watch_terms(spark, sf0001, halves):
    """100,000 terms made up for the test, besides the real ones."""
    terms = read_table(spark, sf0001, "watch_terms").select("term", "brand")
    made = spark.range(100_000).selectExpr("concat('air made', id % 300, ' up', id) AS term", "concat('brand', id % 1000) AS brand")
    many = terms.unionByName(made)
    deliveries = read_table(spark, sf0001, "statuses")
    small = rows(jobs.filtered_posts(deliveries, terms))
    assert small and rows(jobs.filtered_posts(deliveries, many)) == small
    tricky = spark.createDataFrame([(1, "Air MADE7 up307"), (2, "air up307"), (3, None), (4, "")], "status_id long, text string")
    assert [(r.status_id, r.brands) for r in with_brands(tricky, many).orderBy("status_id").collect()] == [(1, ["brand307"]), (2, []), (3, []), (4, [])]
    root = folder()
    for name, table in (("watch_terms", many), ("statuses", deliveries)):
        table.write.parquet(f"{root}/{name}.parquet")
    assert rows(streams.stream_filtered_posts(spark, root)) == small
    assert streams.publish_matching_posts(spark, root).count() == streams.publish_matching_posts(spark, sf0001).count()


@pytest.mark.parametrize("job", ["stream_running_counts", "stream_windowed_sentiment", "stream_hourly_brand_volume",
                                 "stream_brand_counts_from_queue"])
def test_counting_streams_with_large_lookups(spark, odd_dir, job):
    """Terms made up for the test, besides the real ones, make the watch list and the lexicon too large to inline."""
    root = folder()
    made = {"watch_terms": spark.range(1500).selectExpr("concat('air made', id) AS term", "'made up' AS brand"),
            "lexicon": spark.range(2500).selectExpr("concat('madeupword', id) AS term", "1 AS weight", "'opinion' AS kind")}
    for name in ("watch_terms", "lexicon", "statuses", "queue_messages"):
        table = read_table(spark, odd_dir, name)
        if name in made:
            table = table.unionByName(made[name].select(*[F.col(f.name).cast(f.dataType) for f in table.schema]))
        table.write.parquet(f"{root}/{name}.parquet")
    got = rows(getattr(streams, job)(spark, root))
    assert got and got == rows(getattr(streams, job)(spark, odd_dir))


def test_daily_runs(spark, sf0001, monkeypatch):
    """The third run fails after its documents are written; calling the job again goes on there."""
    progress, write, left = folder(), streams.search_index.write_index, [1, 1, 1]

    def fail(*args, **kwargs):
        write(*args, **kwargs)
        left.pop()
        if not left:
            raise ConnectionError

    monkeypatch.setattr(streams.search_index, "write_index", fail)
    with pytest.raises(Exception):
        streams.index_in_daily_runs(spark, sf0001, progress)
    monkeypatch.undo()
    got = streams.index_in_daily_runs(spark, sf0001, progress)
    assert_same(got, duck(sf0001), streams.INDEX_IN_DAILY_RUNS_SQL)
    assert got.orderBy("run_date").collect()[-1].n_docs == enrich_posts_batch(spark, sf0001).count()


def test_closed_hours_leave_the_state(spark, sf0001):
    """A post of a later year, made up for the test, closes all hours."""
    place, run = folder(), folder()
    table = read_table(spark, sf0001, "statuses")
    table.coalesce(1).write.parquet(place)
    source = lambda: spark.readStream.schema(table.schema).parquet(place)
    groups = lambda: streams.stream_group_messages(spark, sf0001, source(), delay="40 days", run=run)
    assert groups().count() == 0
    table.limit(1).withColumns({"status_id": F.lit(1), "created_at": F.col("created_at") + F.expr("INTERVAL 1 YEAR")}) \
        .write.mode("append").parquet(place)
    assert rows(groups()) == rows(streams.stream_group_messages(spark, sf0001))
    meta = spark.read.format("state-metadata").load(f"{run}/checkpoint").collect()
    hours = next(r.operatorId for r in meta if r.operatorName == "stateStoreSave")
    assert spark.read.format("statestore").option("operatorId", hours).load(f"{run}/checkpoint").count() <= 1


def test_complaint_answers(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same(streams.stream_complaint_answers(spark, root), duck(root), streams.STREAM_COMPLAINT_ANSWERS_SQL)
