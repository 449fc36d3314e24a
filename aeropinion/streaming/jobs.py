"""Streaming jobs.  Each builder returns a streaming DataFrame; ``run_*`` helpers start them.

Scoring, brand tagging and text cleaning are projections (no shuffle), so
they run unchanged on micro-batches.  Stateful steps use Spark's state
store: ``dropDuplicates`` for once-per-post semantics and watermarked windowed
aggregations for event-time counts.  On a large cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
state lives off-heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeropinion.functions import text as T
from aeropinion.functions.sentiment import InlineLexicon
from aeropinion.operators import classifier as C
from aeropinion.operators.brands import Terms, naming_a_brand, with_brands
from aeropinion.operators.deliveries import current_deliveries
from aeropinion.operators.guards import filter_computed
from aeropinion.operators.sentiment import with_sentiment
from aeropinion.sources.search_index import DELETED
from aeropinion.sources.training_lines import LABEL_CODES


def english(df: DataFrame, nonempty: bool = True) -> DataFrame:
    ok = (F.col("lang") == "en") & F.col("text").isNotNull()
    if nonempty:
        ok = ok & (F.col("text") != "")
    return df.filter(ok)


def brand_posts(df: DataFrame, watch_terms: DataFrame | Terms, id_cols: Sequence[str] = ("status_id",)) -> DataFrame:
    return naming_a_brand(with_brands(df, watch_terms, id_cols=id_cols))


def filtered_posts(posts: DataFrame, watch_terms: DataFrame | Terms) -> DataFrame:
    """Every delivery that is English, has text and names a watched brand."""
    kept = brand_posts(english(posts, nonempty=False), watch_terms, ("status_id", "received_at"))
    return kept.select("status_id", "received_at", "created_at", "user_id", "lang", "text", "brands")


def index_changes(batch: DataFrame, watch_terms: DataFrame | Terms, lexicon: DataFrame | InlineLexicon, model: PipelineModel) -> DataFrame:
    """What a micro-batch changes in the index: one row per post, from its newest delivery in the batch.

    English brand posts get sentiment, cleaned text and predicted complaint code;
    all others are marked as deleted, as an earlier delivery may have qualified.
    Each delivery is tagged once, and only the text of wanted ones is scored. Texts in
    other languages are dropped at once, so they are neither shuffled nor tagged.
    """
    english_text = F.when(F.col("lang") == "en", F.col("text"))
    posts = with_brands(current_deliveries(batch.withColumn("text", english_text), ["text"]), watch_terms)
    wanted = (F.col("text") != "") & (F.size("brands") > 0)
    flagged = posts.withColumn(DELETED, ~F.coalesce(wanted, F.lit(False))).select(
        "status_id", "received_at", DELETED, F.when(~F.col(DELETED), F.col("text")).alias("text"))
    scored = with_sentiment(flagged, lexicon)
    cleaned = scored.withColumn("text", T.keep_plain_words(T.strip_repost_prefix("text")))
    predicted = C.predict(model, cleaned.select("status_id", "received_at", DELETED, "text", "sentiment"), LABEL_CODES)
    return predicted.select("status_id", "received_at", DELETED, "text", "sentiment", "prediction")


def seen_posts(stream: DataFrame) -> DataFrame:
    """Each post of a micro-batch with when it was first and last seen, and the text of its first delivery if English.

    Both times are those of micro-batches, so they are equal in the first one that
    has the post. All posts seen are keyed state (update mode).
    """
    text = F.when(F.col("lang") == "en", F.col("text"))
    rows = stream.select("status_id", "received_at", "lang", text.alias("text"), F.current_timestamp().alias("_now"))
    first = rows.groupBy("status_id").agg(F.min_by(F.struct("lang", "text"), F.col("received_at")).alias("_first"),
                                          F.min("_now").alias("first_seen"), F.max("_now").alias("last_seen"))
    return first.select("status_id", "_first.lang", "_first.text", "first_seen", "last_seen")


CONVERSATION_SCHEMA = "status_id long, received_at timestamp, last_received_at timestamp, user_id long, answered_id long, complaint boolean"


def first_and_last_seen(stream: DataFrame) -> DataFrame:
    """Each post as first delivered, and when it was last delivered (keyed state, update mode).

    The state holds the text only of English posts that repost nothing.
    """
    text = F.when((F.col("lang") == "en") & F.col("retweet_of_status_id").isNull(), F.col("text"))
    first = F.min_by(F.struct("received_at", "user_id", F.col("in_reply_to_status_id").alias("answered_id"), text.alias("text")), F.col("received_at"))
    return stream.groupBy("status_id").agg(first.alias("_first"), F.max("received_at").alias("last_received_at")) \
        .select("status_id", "_first.*", "last_received_at")


def conversation_posts(batch: DataFrame, watch_terms: DataFrame | Terms, lexicon: DataFrame | InlineLexicon) -> DataFrame:
    """Posts of a micro-batch without their texts: whom each answers, and whether it is a complaint about a brand."""
    tagged = with_brands(batch, watch_terms)
    about_brands = tagged.withColumn("text", F.when((F.size("brands") > 0) & (F.col("text") != ""), F.col("text")))
    complaint = F.coalesce(F.col("sentiment") == "NEGATIVE", F.lit(False)).alias("complaint")
    return with_sentiment(about_brands, lexicon).select("status_id", "received_at", "last_received_at", "user_id", "answered_id", complaint)


def hour_start(ts) -> F.Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def timely_posts(stream: DataFrame, delay: str) -> DataFrame:
    """Each post once, unless its hour is over: posts created ``delay`` before the newest one are dropped."""
    return stream.withWatermark("created_at", delay).dropDuplicatesWithinWatermark(["status_id"])


def windowed_sentiment(posts: DataFrame, watch_terms: DataFrame | Terms, lexicon: DataFrame | InlineLexicon) -> DataFrame:
    """Hourly posts per brand and sentiment; on a stream an hour is given out once the watermark passes it."""
    scored = with_sentiment(brand_posts(english(posts), watch_terms), lexicon)
    rows = filter_computed(scored, F.col("sentiment").isNotNull()).select(
        F.explode_outer("brands").alias("brand"), "sentiment", "created_at")
    counts = rows.groupBy("brand", F.window("created_at", "1 hour").alias("w"), "sentiment") \
        .agg(F.count(F.lit(1)).alias("n_posts"))
    return counts.select("brand", F.col("w.start").alias("window_start"), "sentiment", "n_posts")


def hourly_brand_volume(posts: DataFrame, watch_terms: DataFrame | Terms) -> DataFrame:
    """Hourly posts per brand in any language; on a stream as in ``windowed_sentiment``."""
    rows = brand_posts(posts, watch_terms).select(F.explode_outer("brands").alias("brand"), "created_at")
    counts = rows.groupBy("brand", F.window("created_at", "1 hour").alias("w")) \
        .agg(F.count(F.lit(1)).alias("n_posts"))
    return counts.select("brand", F.col("w.start").alias("window_start"), "n_posts")


def count_sentiments(tagged: DataFrame, out: str) -> DataFrame:
    """Rows per brand and sentiment, of those that have both; repeated rows count again."""
    rows = filter_computed(tagged, F.col("sentiment").isNotNull()).select(F.explode_outer("brands").alias("brand"), "sentiment")
    return rows.groupBy("brand", "sentiment").agg(F.count(F.lit(1)).alias(out))


def grouped_messages(first: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Per brand and hour, the stripped texts of first deliveries in time order."""
    posts = brand_posts(english(first, nonempty=False), watch_terms)
    rows = posts.select(F.explode_outer("brands").alias("brand"), hour_start("created_at").alias("hour"),
                        F.struct("created_at", "status_id", T.strip_repost_prefix("text").alias("text"))
                        .alias("m"))
    groups = rows.groupBy("brand", "hour").agg(F.array_sort(F.collect_list("m")).alias("m"))
    return groups.select("brand", "hour", F.col("m.text").alias("messages"), F.size("m").cast("int").alias("n"))


def closed_hours(stream: DataFrame, watch_terms: DataFrame, delay: str) -> DataFrame:
    """``grouped_messages`` on a stream: an hour is given out, and leaves the state, once the watermark passes it."""
    rows = brand_posts(english(timely_posts(stream, delay), nonempty=False), watch_terms).select(
        F.explode_outer("brands").alias("brand"), "created_at", "status_id", T.strip_repost_prefix("text").alias("text"))
    groups = rows.groupBy("brand", F.window("created_at", "1 hour").alias("w")) \
        .agg(F.collect_list(F.struct("created_at", "status_id", "text")).alias("m"))
    return groups.select("brand", F.col("w.start").alias("hour"), F.array_sort("m")["text"].alias("messages"), F.size("m").alias("n"))


def late_deliveries(stream: DataFrame, max_delay_s: int = 7200) -> DataFrame:
    lateness = F.unix_micros("received_at") - F.unix_micros("created_at")
    return stream.withColumn("_late", lateness > F.lit(max_delay_s * 1_000_000))


def run_available(df: DataFrame, checkpoint: str, output_mode: str = "append",
                  sink_path: str | None = None, fmt: str = "parquet",
                  for_each_batch: Callable[[DataFrame, int], None] | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` to a file sink or a ``foreachBatch`` function with a checkpoint.

    Without ``processing_time`` it processes what is available and stops.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    if for_each_batch is not None:
        return writer.foreachBatch(for_each_batch).start()
    return writer.format(fmt).start(sink_path)
