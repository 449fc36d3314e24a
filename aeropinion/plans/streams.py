"""Streaming jobs run to completion over the tables of a data folder.

Each job reads its input table as a file stream with a declared schema,
runs with a checkpoint under a fresh folder of the shared checkpoint area
and an ``availableNow`` trigger, and returns what its sink holds at the
end, read back as a batch DataFrame.  ``source`` replaces the table by any other
stream of the same columns, such as a Kafka topic.  ``run`` names the folder in which
a job keeps its progress: passing that of an earlier run goes on where it stopped, also
after a failure.  Without it a job starts a new run, which may add to the sink of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeropinion import schemas
from aeropinion.operators import classifier as C
from aeropinion.operators.brands import terms_if_small
from aeropinion.operators.deliveries import first_deliveries
from aeropinion.operators.lookups import lexicon_if_small, with_category
from aeropinion.operators.sentiment import with_sentiment
from aeropinion.operators.threads import first_answers
from aeropinion.plans import sql as Q
from aeropinion.plans.training import complaint_model_path
from aeropinion.session import new_run_dir
from aeropinion.sources import search_index, sql_table
from aeropinion.sources.batch_files import latest_per_key, read_batches, read_totals, run_name, sum_per_key, write_batch_once, write_totals
from aeropinion.sources.queue import decode_messages, read_messages, write_messages
from aeropinion.sources.tables import read_table
from aeropinion.sources.training_lines import LABEL_CODES
from aeropinion.streaming import jobs as J
from aeropinion.streaming.sources import read_table_stream
from aeropinion.functions import text as Tx

from pyspark.ml import PipelineModel


def _topic_run(spark: SparkSession, purpose: str, topic: str | None, servers: str | None) -> str:
    """Where a publishing job keeps its progress: beside a topic that is a folder, so that the next run goes on there."""
    return f"{topic}-run" if topic and not servers else new_run_dir(spark, purpose)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _statuses(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """The given stream of posts, else the table read as a stream."""
    return read_table_stream(spark, root, "statuses") if source is None else source


def _messages(spark: SparkSession, root: str, source: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    """The given stream of queue messages (see ``read_kafka_stream``), else the table read as a stream."""
    return read_table_stream(spark, root, "queue_messages", max_files) if source is None else source


BRAND_SENTIMENT = {"brand": "string", "sentiment": "string"}

FILTERED_SCHEMA = T.StructType([*[schemas.STATUSES[c] for c in ("status_id", "received_at", "created_at", "user_id", "lang", "text")],
                                T.StructField("brands", T.ArrayType(T.StringType()))])


def stream_filtered_posts(spark: SparkSession, root: str, source: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """English deliveries naming a brand, landed as files exactly once."""
    run = run or new_run_dir(spark, "filtered-posts")
    watch_terms = terms_if_small(read_table(spark, root, "watch_terms"))
    _finish(J.run_available(_statuses(spark, root, source), f"{run}/checkpoint",
                            for_each_batch=lambda df, batch_id: write_batch_once(J.filtered_posts(df, watch_terms), f"{run}/out", batch_id)))
    return read_batches(spark, f"{run}/out", FILTERED_SCHEMA).drop("batch_id")


def stream_dedupe_statuses(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """Each post passed on once, as first delivered; seen ids live in checkpointed state."""
    return _first_seen(spark, _statuses(spark, root, source), ["user_id", "text", "retweet_count"])


def _first_seen(spark: SparkSession, stream: DataFrame, columns: list[str]) -> DataFrame:
    """The first delivery of each post by ``received_at``, in whatever order deliveries are read."""
    run = new_run_dir(spark, "first-deliveries")
    first = first_deliveries(stream, ["received_at", *columns])
    _finish(J.run_available(first, f"{run}/checkpoint", output_mode="update",
                            for_each_batch=lambda df, bid: write_batch_once(df, f"{run}/first", bid)))
    return latest_per_key(read_batches(spark, f"{run}/first", first.schema), ["status_id"])


def _add_up(spark: SparkSession, stream: DataFrame, count, run: str, keys: dict[str, str], out: str) -> DataFrame:
    """Count every micro-batch once with ``count`` and add the counts to the totals, also those of earlier runs in the same folder.

    Micro-batches can join lookup tables of any size, and the totals outlast a change of these.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_totals(count(batch), f"{run}/counts", batch_id, list(keys), combine=sum_per_key)

    _finish(J.run_available(stream, f"{run}/checkpoint", for_each_batch=write))
    schema = ", ".join(f"{name} {kind}" for name, kind in {**keys, out: "long"}.items())
    return read_totals(spark, f"{run}/counts", schema, list(keys), sum_per_key)


def stream_running_counts(spark: SparkSession, root: str, source: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Running number of English brand posts per brand and sentiment, over all that ``run`` has seen."""
    watch_terms, lexicon = terms_if_small(read_table(spark, root, "watch_terms")), lexicon_if_small(read_table(spark, root, "lexicon"))
    delivery = ("status_id", "received_at")

    def count(batch: DataFrame) -> DataFrame:
        tagged = J.brand_posts(J.english(batch).select(*delivery, "text"), watch_terms, delivery)
        return J.count_sentiments(with_sentiment(tagged, lexicon, id_cols=delivery), "n_rows")

    return _add_up(spark, _statuses(spark, root, source), count, run or new_run_dir(spark, "running-counts"), BRAND_SENTIMENT, "n_rows")


def stream_group_messages(spark: SparkSession, root: str, source: DataFrame | None = None, delay: str | None = None,
                          run: str | None = None) -> DataFrame:
    """Per brand and hour, the cleaned texts of its English posts in time order.

    With ``delay`` the job keeps only open hours: it gives out an hour once posts that much
    later arrive, and drops posts that come after. ``run`` then goes on with the hours left open.
    """
    if delay:
        run = run or new_run_dir(spark, "closed-hours")
        hours = J.closed_hours(_statuses(spark, root, source), read_table(spark, root, "watch_terms"), delay)
        _finish(J.run_available(hours, f"{run}/checkpoint", sink_path=f"{run}/out"))
        return spark.read.schema(hours.schema).parquet(f"{run}/out")
    first = _first_seen(spark, _statuses(spark, root, source), ["created_at", "lang", "text"])
    return J.grouped_messages(first, read_table(spark, root, "watch_terms"))


def open_windows(spark: SparkSession, checkpoint: str, columns: list[str]) -> DataFrame:
    """Windows still open in a stopped windowed aggregation, read from its checkpointed state.

    In append mode a window leaves the state store when it is emitted, so
    what remains is exactly the windows the watermark has not yet passed.
    ``columns`` names the grouping keys then the aggregates, in order; a
    window key is replaced by its start.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = sorted(r.operatorId for r in meta.collect() if r.operatorName == "stateStoreSave")
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    flat = state.select("key.*", "value.*")
    picked = []
    for name, field in zip(columns, flat.schema.fields):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StructType) and "start" in field.dataType.fieldNames():
            c = c.getField("start")
        picked.append(c.alias(name))
    return flat.select(*picked)


def _windowed(spark: SparkSession, posts: DataFrame, count, purpose: str, keys: dict[str, str], lookups: list) -> DataFrame:
    """Count a stream of posts by hour to the end: hours given out plus those still open.

    ``count`` uses the ``lookups``. If one is too large to inline, the counts of micro-batches are added up.
    """
    run, columns = new_run_dir(spark, purpose), [*keys, "n_posts"]
    if any(isinstance(lookup, DataFrame) for lookup in lookups):
        return _add_up(spark, posts, count, run, keys, "n_posts")
    out = count(posts)
    _finish(J.run_available(out, f"{run}/checkpoint", sink_path=f"{run}/out"))
    final = spark.read.schema(out.schema).parquet(f"{run}/out")
    still_open = open_windows(spark, f"{run}/checkpoint", columns)
    return final.unionByName(still_open.select(*[F.col(c).cast(f.dataType) for c, f in
                                                 zip(out.columns, out.schema.fields)]))


def stream_windowed_sentiment(spark: SparkSession, root: str, delay: str = "2 hours", source: DataFrame | None = None) -> DataFrame:
    """English brand posts per brand, hour and sentiment; an hour is final once posts created ``delay`` later arrive."""
    lookups = [terms_if_small(read_table(spark, root, "watch_terms")), lexicon_if_small(read_table(spark, root, "lexicon"))]
    return _windowed(spark, J.timely_posts(_statuses(spark, root, source), delay), lambda posts: J.windowed_sentiment(posts, *lookups),
                     "windowed-sentiment", {"brand": "string", "window_start": "timestamp", "sentiment": "string"}, lookups)


def stream_hourly_brand_volume(spark: SparkSession, root: str, delay: str = "24 hours", source: DataFrame | None = None) -> DataFrame:
    """Posts per brand and hour; an hour is final once posts created ``delay`` later arrive."""
    lookups = [terms_if_small(read_table(spark, root, "watch_terms"))]
    return _windowed(spark, J.timely_posts(_statuses(spark, root, source), delay), lambda posts: J.hourly_brand_volume(posts, *lookups),
                     "hourly-volume", {"brand": "string", "window_start": "timestamp"}, lookups)


LATE_SCHEMA = T.StructType([T.StructField("status_id", T.LongType()),
                            T.StructField("received_at", T.TimestampType()),
                            T.StructField("created_at", T.TimestampType()),
                            T.StructField("lateness_s", T.LongType())])


def stream_late_rows_quarantine(spark: SparkSession, root: str, max_delay_s: int = 7200, source: DataFrame | None = None) -> DataFrame:
    """Late deliveries go to quarantine (repeats collapsed); on-time rows pass to the main output."""
    run = new_run_dir(spark, "late-rows")
    flagged = J.late_deliveries(_statuses(spark, root, source), max_delay_s)
    # No watermark: it would drop the very rows that this job is to keep.
    late = (flagged.filter(F.col("_late"))
            .dropDuplicates(["status_id", "received_at"])
            .select("status_id", "received_at", "created_at",
                    F.floor((F.unix_micros("received_at") - F.unix_micros("created_at")) / 1_000_000)
                    .cast("long").alias("lateness_s")))
    on_time = flagged.filter(~F.col("_late")).drop("_late")
    _finish(J.run_available(late, f"{run}/checkpoint-late", sink_path=f"{run}/quarantine"))
    _finish(J.run_available(on_time, f"{run}/checkpoint-main", sink_path=f"{run}/main"))
    return spark.read.schema(LATE_SCHEMA).parquet(f"{run}/quarantine")


def publish_matching_posts(spark: SparkSession, root: str, topic: str | None = None, servers: str | None = None,
                           source: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Publish the text of each English brand post once (first delivery) with a null key.

    Every micro-batch publishes the posts that no earlier one has seen, from their first delivery
    within it; a message that is out can't be recalled. ``topic`` is a folder, or with ``servers`` a
    Kafka topic. The posts seen so far are keyed state in the checkpoint of ``run``, so a micro-batch
    reads only what arrives.
    """
    run = run or _topic_run(spark, "post-topic", topic, servers)
    topic = topic or f"{run}/topic"
    watch_terms = terms_if_small(read_table(spark, root, "watch_terms"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("first_seen = last_seen")
        write_messages(J.brand_posts(J.english(new, nonempty=False), watch_terms), topic, batch_id, servers, run=run_name(run))

    _finish(J.run_available(J.seen_posts(_statuses(spark, root, source)), f"{run}/checkpoint", output_mode="update", for_each_batch=publish))
    return read_messages(spark, topic, servers)


def queue_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Publish matching posts, then read the topic from the start and decode the values."""
    topic = f"{new_run_dir(spark, 'round-trip-topic')}/topic"
    publish_matching_posts(spark, root, topic)
    back = read_messages(spark, topic)
    return back.select(F.col("value").cast("string").alias("text"))


QUEUE_OUT_SCHEMA = T.StructType([T.StructField("topic", T.StringType()),
                                 T.StructField("partition", T.IntegerType()),
                                 T.StructField("offset", T.LongType()),
                                 T.StructField("text", T.StringType()),
                                 T.StructField("sentiment", T.StringType())])


def score_message_batch(batch: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode, strip and score one batch of raw messages; also return the dropped counts."""
    decoded = decode_messages(batch)
    rows = decoded.rows.withColumn("text", Tx.strip_repost_prefix("text"))
    scored = with_sentiment(rows, lexicon, strip_prefix=False, id_cols=("topic", "partition", "offset"))
    return scored.select(*QUEUE_OUT_SCHEMA.fieldNames()), decoded.dropped_counts()


def queue_sentiment_sink(lexicon: DataFrame, out: str):
    """``foreachBatch`` function writing scored rows and dropped counts once per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows, dropped = score_message_batch(batch, lexicon)
            write_batch_once(rows, f"{out}/rows", batch_id)
            write_batch_once(dropped, f"{out}/dropped", batch_id)
        finally:
            batch.unpersist()
    return write


def sentiment_stream_from_queue(spark: SparkSession, root: str, max_files: int | None = None,
                                processing_time: str | None = None, run: str | None = None, source: DataFrame | None = None) -> DataFrame:
    run = run or new_run_dir(spark, "queue-sentiment")
    stream = _messages(spark, root, source, max_files)
    sink = queue_sentiment_sink(lexicon_if_small(read_table(spark, root, "lexicon")), f"{run}/out")
    _finish(J.run_available(stream, f"{run}/checkpoint", for_each_batch=sink,
                            processing_time=processing_time))
    return read_batches(spark, f"{run}/out/rows", QUEUE_OUT_SCHEMA).drop("batch_id")


ENRICHED_SCHEMA = T.StructType([*QUEUE_OUT_SCHEMA.fields, T.StructField("prediction", T.DoubleType()),
                                T.StructField("category", T.StringType())])


def enrich_queue_to_topic(spark: SparkSession, root: str, topic: str | None = None, servers: str | None = None,
                          source: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """The main job fed by the queue: adds sentiment and complaint category, and publishes to a second topic.

    Each message's value is a JSON object. ``topic`` is a folder, or with ``servers`` a Kafka topic. Counts of
    undecodable messages go to ``dropped`` under the run's folder; passing ``run`` again resumes from its
    checkpoint. A message that a restart publishes twice is read back once.
    """
    run = run or _topic_run(spark, "enrich-queue", topic, servers)
    topic = topic or f"{run}/topic"
    model = PipelineModel.load(complaint_model_path(spark, root))
    lexicon, codes = lexicon_if_small(read_table(spark, root, "lexicon")), read_table(spark, root, "category_codes")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, dropped = score_message_batch(batch, lexicon)
        cleaned = rows.withColumn("_original", F.col("text")).withColumn("text", Tx.keep_plain_words("text"))
        predicted = C.predict(model, cleaned, LABEL_CODES).withColumn("text", F.col("_original"))
        named = with_category(predicted, codes, "prediction").select(*ENRICHED_SCHEMA.fieldNames())
        value = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        write_messages(named.select(value.alias("text")), topic, batch_id, servers, run=run_name(run))
        write_batch_once(dropped, f"{run}/dropped", batch_id)

    _finish(J.run_available(_messages(spark, root, source), f"{run}/checkpoint", for_each_batch=write))
    values = read_messages(spark, topic, servers).select(F.from_json(F.col("value").cast("string"), ENRICHED_SCHEMA).alias("m"))
    return values.select("m.*").dropDuplicates(["topic", "partition", "offset"])


def stream_complaint_answers(spark: SparkSession, root: str, hours: int = 24, source: DataFrame | None = None,
                             run: str | None = None) -> DataFrame:
    """Each complaint with its first answer within ``hours``, or without one if they are over.

    What ``run`` has seen is kept, so complaints left open are settled when it goes on.
    """
    run = run or new_run_dir(spark, "complaint-answers")
    watch_terms, lexicon = terms_if_small(read_table(spark, root, "watch_terms")), lexicon_if_small(read_table(spark, root, "lexicon"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_totals(J.conversation_posts(batch, watch_terms, lexicon), f"{run}/posts", batch_id, ["status_id"])

    _finish(J.run_available(J.first_and_last_seen(_statuses(spark, root, source)), f"{run}/checkpoint", output_mode="update", for_each_batch=write))
    return first_answers(read_totals(spark, f"{run}/posts", J.CONVERSATION_SCHEMA, ["status_id"]), hours)


def stream_brand_counts_from_queue(spark: SparkSession, root: str, source: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Running number of queue messages per brand and sentiment, over all that ``run`` has seen."""
    watch_terms, lexicon = terms_if_small(read_table(spark, root, "watch_terms")), lexicon_if_small(read_table(spark, root, "lexicon"))

    def count(batch: DataFrame) -> DataFrame:
        scored, _ = score_message_batch(batch, lexicon)
        return J.count_sentiments(J.brand_posts(scored, watch_terms, ("topic", "partition", "offset")), "n_messages")

    return _add_up(spark, _messages(spark, root, source), count, run or new_run_dir(spark, "queue-brand-counts"), BRAND_SENTIMENT, "n_messages")


def stream_to_sql_table(spark: SparkSession, root: str, url: str = sql_table.LOCAL_URL, table: str | None = None,
                        source: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Scored queue messages in a SQL table, once each, however often a run stops or how many runs feed the table."""
    run = run or new_run_dir(spark, "queue-sql")
    table = table or f"QUEUE_SENTIMENT_{run_name(run).upper()}"
    staging = f"STAGED_{run_name(run).upper()}"
    sql_table.create_message_table(spark, url, table)
    lexicon = lexicon_if_small(read_table(spark, root, "lexicon"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, _ = score_message_batch(batch, lexicon)
        sql_table.write_batch(rows, url, table, staging)

    _finish(J.run_available(_messages(spark, root, source), f"{run}/checkpoint", for_each_batch=write))
    sql_table.drop_staging(spark, url, staging)
    return sql_table.read_table(spark, url, table)


def _index_posts(spark: SparkSession, root: str, index: str, runs: list[tuple[DataFrame, str]]) -> None:
    """Enrich and index one stream of posts after the other, each as a run of its own."""
    model = PipelineModel.load(complaint_model_path(spark, root))
    watch_terms, lexicon = terms_if_small(read_table(spark, root, "watch_terms")), lexicon_if_small(read_table(spark, root, "lexicon"))

    for posts, run in runs:
        def write(batch: DataFrame, batch_id: int, run: str = run) -> None:
            changes = J.index_changes(batch, watch_terms, lexicon, model)
            search_index.write_index(changes, index, "status_id", batch_id, version_col="received_at", run=run_name(run))

        # A micro-batch has all columns of its stream, so those not needed are left out before.
        needed = posts.select("status_id", "received_at", "lang", "text")
        _finish(J.run_available(needed, f"{run}/checkpoint", for_each_batch=write))


def enrich_stream_to_index(spark: SparkSession, root: str, index: str | None = None, source: DataFrame | None = None,
                           run: str | None = None) -> DataFrame:
    """Main job: stream posts, keep English brand posts, score, clean, classify and index them.

    The index may hold documents of earlier runs: each post keeps its newest
    delivery, and leaves the index if that one no longer qualifies.
    """
    run = run or new_run_dir(spark, "enrich-stream")
    index = index or f"{run}/index"
    _index_posts(spark, root, index, [(_statuses(spark, root, source), run)])
    docs = search_index.read_index(spark, index, INDEX_SCHEMA, version_type="timestamp")
    return docs.select("status_id", "text", "sentiment", "prediction")


def index_in_daily_runs(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """The main job once per UTC day of arrival, all into one index, and what each run changed there.

    The index and the progress of every run lie in the folder ``progress``. Passing it again resumes a
    run that was stopped and adds the days that came since.
    """
    progress = progress or new_run_dir(spark, "daily-index")
    arrived, day = F.unix_seconds("received_at"), 86400
    days = read_table(spark, root, "statuses").select(F.floor(arrived / day).alias("day")).distinct().orderBy("day").collect()
    within = lambda d: (F.col("received_at") >= F.timestamp_seconds(F.lit(d * day))) & (F.col("received_at") < F.timestamp_seconds(F.lit((d + 1) * day)))
    _index_posts(spark, root, f"{progress}/index", [(_statuses(spark, root).filter(within(d)), f"{progress}/day-{d}") for (d,) in days])
    return index_changes_by_day(search_index.read_versions(spark, f"{progress}/index"))


def index_changes_by_day(versions: DataFrame) -> DataFrame:
    """Documents added, replaced, removed and held per day of arrival, from all versions of an index's documents."""
    at = F.col("_version").cast("timestamp")
    state = F.struct(F.col("_source").isNotNull().alias("held"),
                     F.coalesce(F.get_json_object("_source", "$.sentiment") == "NEGATIVE", F.lit(False)).alias("negative"))
    last = versions.groupBy("_id", F.floor(F.unix_seconds(at) / 86400).cast("int").alias("day")).agg(F.max_by(state, at).alias("now"))
    none = F.struct(F.lit(False).alias("held"), F.lit(False).alias("negative"))
    moves = last.withColumn("old", F.coalesce(F.lag("now").over(Window.partitionBy("_id").orderBy("day")), none))
    count = lambda column: F.count_if(F.col(f"now.{column}")) - F.count_if(F.col(f"old.{column}"))
    by_day = moves.groupBy("day").agg(
        F.count_if(F.expr("now.held AND NOT old.held")).alias("n_added"), F.count_if(F.expr("now.held AND old.held")).alias("n_replaced"),
        F.count_if(F.expr("old.held AND NOT now.held")).alias("n_removed"), count("held").alias("docs"), count("negative").alias("negative"))
    so_far = Window.orderBy("day")  # one row per day
    return by_day.select(F.date_from_unix_date("day").alias("run_date"), "n_added", "n_replaced", "n_removed",
                         F.sum("docs").over(so_far).alias("n_docs"), F.sum("negative").over(so_far).alias("n_negative"))


INDEX_SCHEMA = T.StructType([T.StructField("status_id", T.LongType()), T.StructField("text", T.StringType()),
                             T.StructField("sentiment", T.StringType()), T.StructField("prediction", T.DoubleType())])


# ----------------------------------------------------------------------------------------------
# Checking SQL (DuckDB) for the final sink content of each stream

_DELIVERY_BRANDS = """terms AS (
  SELECT brand, list_distinct(list_transform(regexp_extract_all(term, '[A-Za-z0-9_]+'),
                                             lambda w: lower(w))) AS words FROM watch_terms),
{name} AS (
  SELECT r.*, (SELECT list(DISTINCT t.brand ORDER BY t.brand) FROM terms t
               WHERE len(t.words) > 0 AND list_has_all(list_transform(
                 regexp_extract_all(coalesce(r.text, ''), '[A-Za-z0-9_]+'), lambda w: lower(w)), t.words)) AS brands
  FROM {src} r)"""

STREAM_FILTERED_POSTS_SQL = "WITH " + _DELIVERY_BRANDS.format(name="b", src="statuses") + """
SELECT status_id, received_at, created_at, user_id, lang, text, brands FROM b
WHERE lang = 'en' AND text IS NOT NULL AND len(brands) > 0"""

STREAM_DEDUPE_STATUSES_SQL = "WITH " + Q.FIRST + """
SELECT status_id, received_at, user_id, text, retweet_count FROM fst"""

STREAM_RUNNING_COUNTS_SQL = "WITH " + _DELIVERY_BRANDS.format(name="b", src="statuses") + """,
rows AS (SELECT row_number() OVER () AS rid, * FROM b
         WHERE lang = 'en' AND text IS NOT NULL AND text <> '' AND len(brands) > 0),
src AS (SELECT rid AS sid, """ + Q.STRIP.format(t="text") + """ AS txt FROM rows),
""" + Q.SENTIMENT + """
SELECT brand, sentiment, count(*) AS n_rows FROM (
  SELECT unnest(r.brands) AS brand, """ + Q.BUCKET.format(c="pc.cls") + """ AS sentiment
  FROM rows r JOIN post_cls pc ON pc.sid = r.rid)
GROUP BY 1, 2"""

STREAM_GROUP_MESSAGES_SQL = "WITH " + Q.FIRST + ",\n" + _DELIVERY_BRANDS.format(name="b", src="fst") + """,
rows AS (SELECT unnest(brands) AS brand, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour,
                created_at, status_id, """ + Q.STRIP.format(t="text") + """ AS text
         FROM b WHERE lang = 'en' AND text IS NOT NULL AND len(brands) > 0)
SELECT brand, hour, list(text ORDER BY created_at, status_id) AS messages, count(*)::INTEGER AS n
FROM rows GROUP BY 1, 2"""

STREAM_HOURLY_BRAND_VOLUME_SQL = "WITH " + Q.FIRST + ",\n" + _DELIVERY_BRANDS.format(name="b", src="fst") + """
SELECT unnest(brands) AS brand, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS window_start
FROM b"""
STREAM_HOURLY_BRAND_VOLUME_SQL = ("SELECT brand, window_start, count(*) AS n_posts FROM ("
                                  + STREAM_HOURLY_BRAND_VOLUME_SQL + ") GROUP BY 1, 2")

STREAM_LATE_ROWS_QUARANTINE_SQL = """
SELECT DISTINCT status_id, received_at, created_at,
       floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000)::BIGINT AS lateness_s
FROM statuses WHERE epoch_us(received_at) - epoch_us(created_at) > 7200::BIGINT * 1000000"""

PUBLISH_MATCHING_POSTS_SQL = "WITH " + Q.FIRST + ",\n" + _DELIVERY_BRANDS.format(name="b", src="fst") + """
SELECT NULL::BLOB AS key, encode(text) AS value FROM b
WHERE lang = 'en' AND text IS NOT NULL AND len(brands) > 0"""

QUEUE_ROUND_TRIP_SQL = "WITH " + Q.FIRST + ",\n" + _DELIVERY_BRANDS.format(name="b", src="fst") + """
SELECT text FROM b WHERE lang = 'en' AND text IS NOT NULL AND len(brands) > 0"""

_QUEUE_SCORED = """msgs AS (
  SELECT topic, "partition", "offset", """ + Q.STRIP.format(t="decode(value)") + """ AS text
  FROM queue_messages WHERE value IS NOT NULL AND TRY(decode(value)) IS NOT NULL),
src AS (SELECT topic || ':' || "partition" || ':' || "offset" AS sid, text AS txt FROM msgs),
""" + Q.SENTIMENT + """,
qs AS (SELECT m.topic, m."partition", m."offset", m.text, """ + Q.BUCKET.format(c="pc.cls") + """ AS sentiment
       FROM msgs m LEFT JOIN post_cls pc ON pc.sid = m.topic || ':' || m."partition" || ':' || m."offset")"""

SENTIMENT_STREAM_FROM_QUEUE_SQL = "WITH " + _QUEUE_SCORED + "\nSELECT * FROM qs"

STREAM_TO_SQL_TABLE_SQL = SENTIMENT_STREAM_FROM_QUEUE_SQL

STREAM_BRAND_COUNTS_FROM_QUEUE_SQL = "WITH " + _QUEUE_SCORED + ",\n" + \
    _DELIVERY_BRANDS.format(name="b", src="(SELECT * FROM qs WHERE sentiment IS NOT NULL)") + """
SELECT brand, sentiment, count(*) AS n_messages FROM (SELECT unnest(brands) AS brand, sentiment FROM b)
GROUP BY 1, 2"""

STREAM_WINDOWED_SENTIMENT_SQL = "WITH " + Q.SCORED_BRAND_POSTS + """
SELECT s.brand, to_timestamp(floor(epoch(c.created_at) / 3600) * 3600) AS window_start, s.sentiment,
       count(*) AS n_posts
FROM scored s JOIN cur c USING (status_id) WHERE s.sentiment IS NOT NULL GROUP BY 1, 2, 3"""

INDEX_IN_DAILY_RUNS_SQL = """WITH days AS (
  SELECT *, floor(epoch(received_at) / 86400)::INTEGER AS d FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id, d ORDER BY received_at DESC) = 1),
""" + _DELIVERY_BRANDS.format(name="b", src="days") + """,
wanted AS (SELECT * FROM b WHERE lang = 'en' AND text <> '' AND len(brands) > 0),
src AS (SELECT status_id || ':' || d AS sid, """ + Q.STRIP.format(t="text") + """ AS txt FROM wanted),
""" + Q.SENTIMENT + """,
states AS (SELECT b.status_id, b.d, w.d IS NOT NULL AS held, coalesce(""" + Q.BUCKET.format(c="pc.cls") + """ = 'NEGATIVE', false) AS negative
           FROM b LEFT JOIN wanted w USING (status_id, d) LEFT JOIN post_cls pc ON pc.sid = b.status_id || ':' || b.d),
moves AS (SELECT *, lag(held, 1, false) OVER p AS was_held, lag(negative, 1, false) OVER p AS was_negative
          FROM states WINDOW p AS (PARTITION BY status_id ORDER BY d)),
changes AS (SELECT d, count(*) FILTER (held AND NOT was_held) AS n_added, count(*) FILTER (held AND was_held) AS n_replaced,
                   count(*) FILTER (was_held AND NOT held) AS n_removed,
                   count(*) FILTER (negative) - count(*) FILTER (was_negative) AS negative FROM moves GROUP BY d)
SELECT DATE '1970-01-01' + d AS run_date, n_added, n_replaced, n_removed,
       sum(n_added - n_removed) OVER (ORDER BY d)::BIGINT AS n_docs, sum(negative) OVER (ORDER BY d)::BIGINT AS n_negative
FROM changes"""

STREAM_COMPLAINT_ANSWERS_SQL = "WITH " + Q.FIRST + ",\n" + _DELIVERY_BRANDS.format(name="b", src="fst") + """,
src AS (SELECT status_id AS sid, """ + Q.STRIP.format(t="text") + """ AS txt FROM b
        WHERE lang = 'en' AND text <> '' AND retweet_of_status_id IS NULL AND len(brands) > 0),
""" + Q.SENTIMENT + """,
complaints AS (SELECT f.* FROM fst f JOIN post_cls pc ON pc.sid = f.status_id WHERE """ + Q.BUCKET.format(c="pc.cls") + """ = 'NEGATIVE'),
answers AS (SELECT c.status_id, a.status_id AS answer_id, a.received_at AS answered_at
            FROM complaints c JOIN fst a ON a.in_reply_to_status_id = c.status_id AND a.user_id <> c.user_id
             AND a.received_at <= c.received_at + INTERVAL 24 HOUR
            QUALIFY row_number() OVER (PARTITION BY c.status_id ORDER BY a.received_at, a.status_id) = 1)
SELECT c.status_id, c.received_at, a.answer_id, a.answered_at FROM complaints c LEFT JOIN answers a USING (status_id)
WHERE a.answer_id IS NOT NULL OR c.received_at + INTERVAL 24 HOUR <= (SELECT max(received_at) FROM statuses)"""
