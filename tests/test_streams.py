"""Streams over several micro-batches end where the batch jobs end, also across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from aeropinion.operators import brands
from aeropinion.plans import posts, streams
from aeropinion.sources.tables import read_table
from aeropinion.streaming import jobs


def split_folder(spark, src, n_files=3):
    """A data folder whose statuses table is several files, read one file per micro-batch."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("watch_terms", "lexicon", "stop_words"):
        read_table(spark, src, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    statuses = read_table(spark, src, "statuses")
    parts = statuses.repartitionByRange(n_files, "received_at", "status_id")
    parts.write.parquet(os.path.join(folder, "statuses_parts"))
    return folder


def test_dedupe_and_counts_over_micro_batches(spark, sf0001):
    folder = split_folder(spark, sf0001)
    source = os.path.join(folder, "statuses_parts")
    # Streams over the split table, one file per micro-batch.
    stream = (spark.readStream.schema(read_table(spark, sf0001, "statuses").schema)
              .option("maxFilesPerTrigger", "1").parquet(source))
    from aeropinion.session import new_run_dir
    from aeropinion.streaming import jobs as J
    run = new_run_dir(spark, "test-dedupe")
    q = J.run_available(stream.dropDuplicates(["status_id"]).select("status_id", "received_at"),
                        f"{run}/checkpoint", sink_path=f"{run}/out")
    q.awaitTermination()
    got = {(r.status_id, r.received_at) for r in spark.read.parquet(f"{run}/out").collect()}
    first = (read_table(spark, sf0001, "statuses").groupBy("status_id").agg(F.min("received_at").alias("r")))
    assert got == {(r.status_id, r.r) for r in first.collect()}
    # A restart over the same checkpoint adds nothing.
    q = J.run_available(stream.dropDuplicates(["status_id"]).select("status_id", "received_at"),
                        f"{run}/checkpoint", sink_path=f"{run}/out")
    q.awaitTermination()
    assert spark.read.parquet(f"{run}/out").count() == len(got)


def test_running_counts_equal_batch(spark, sf0001):
    got = {(r.brand, r.sentiment): r.n_rows for r in streams.stream_running_counts(spark, sf0001).collect()}
    statuses = read_table(spark, sf0001, "statuses")
    from aeropinion.operators.brands import with_brands
    from aeropinion.operators.sentiment import with_sentiment
    rows = statuses.filter((F.col("lang") == "en") & (F.col("text") != "")) \
        .withColumn("rid", F.monotonically_increasing_id())
    rows = with_brands(rows, read_table(spark, sf0001, "watch_terms"), id_cols=("rid",))
    rows = with_sentiment(rows, read_table(spark, sf0001, "lexicon"), id_cols=("rid",))
    want = {(r.brand, r.sentiment): r.n for r in rows.filter(F.col("sentiment").isNotNull())
            .select(F.explode("brands").alias("brand"), "sentiment").groupBy("brand", "sentiment")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_the_index_takes_only_english_texts_to_tagging(spark, monkeypatch):
    """Deliveries made up for the test; the second post is sent again in another language."""
    tagged = []
    monkeypatch.setattr(jobs, "with_brands", lambda posts, terms: tagged.append(posts) or brands.with_brands(posts, terms))
    monkeypatch.setattr(jobs, "with_sentiment", lambda posts, lexicon: posts.withColumn("sentiment", F.lit(None).cast("string")))
    monkeypatch.setattr(jobs.C, "predict", lambda model, posts, codes: posts.withColumn("prediction", F.lit(0.0)))
    rows = [(1, 10, "en", "delta is late"), (2, 10, "en", "delta again"), (2, 20, "fr", "delta encore"), (3, 10, None, "delta"), (4, 10, "en", "hello")]
    batch = spark.createDataFrame(rows, "status_id long, at long, lang string, text string").withColumn("received_at", F.timestamp_seconds("at")).drop("at")
    changes = jobs.index_changes(batch, [("Delta", ("delta",))], None, None)
    assert {r.status_id: (r[jobs.DELETED], r.text) for r in changes.collect()} == {1: (False, "delta is late"), 2: (True, None), 3: (True, None), 4: (True, None)}
    assert {r.status_id: r.text for r in tagged[0].collect()} == {1: "delta is late", 2: None, 3: None, 4: "hello"}
