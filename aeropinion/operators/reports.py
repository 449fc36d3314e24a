"""Opinion and activity reports over posts.

Every report aggregates with hash aggregation and map-side partial
aggregation, so the hot brand (a third of all posts) and the hot bot
account are pre-combined on each partition before the shuffle.  Top-k per
group uses ``row_number`` with a rank filter, which Spark turns into a
partial group limit before the shuffle, so only k rows per group and
partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeropinion.functions.text import letter_tokens, strip_repost_prefix, trim_space
from aeropinion.operators.guards import filter_computed


def share_within(df: DataFrame, group_cols: list[str], count_col: str = "n_posts",
                 out: str = "share") -> DataFrame:
    """Add each row's share of its group's total.

    Used on already aggregated rows (a handful per group), so the window's
    per-group partition is small.
    """
    total = F.sum(count_col).over(Window.partitionBy(*group_cols))
    return df.withColumn(out, F.col(count_col) / total)


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def opinion_counts(scored: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Posts per brand and sentiment (and ``extra_keys``) with shares of the brand's total.

    ``scored`` carries ``brands`` (array) and ``sentiment``; a post counts once
    per brand it names; posts with null sentiment are left out.
    """
    rows = filter_computed(scored, F.col("sentiment").isNotNull()) \
        .select(F.explode_outer("brands").alias("brand"), "sentiment", *extra_keys)
    counts = rows.groupBy("brand", "sentiment", *extra_keys).agg(F.count(F.lit(1)).alias("n_posts"))
    return share_within(counts, ["brand"])


def brand_daily_mentions(tagged: DataFrame) -> DataFrame:
    """Per brand and UTC date of ``created_at``: posts, distinct users, reposts."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    rows = tagged.select(F.explode_outer("brands").alias("brand"), day.alias("day"), "status_id",
                         "user_id", "retweet_of_status_id")
    return rows.groupBy("brand", "day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("user_id").alias("n_users"),
        F.count("retweet_of_status_id").alias("n_reposts"))


def top_hashtags(tagged: DataFrame, k: int = 10) -> DataFrame:
    tags = tagged.select(F.explode_outer("brands").alias("brand"),
                         F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("hashtag"))
    counts = tags.groupBy("brand", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    top = top_k_per_group(counts, ["brand"], [F.desc("n_posts"), F.asc("hashtag")], k)
    return top.select("brand", "rank", "hashtag", "n_posts")


def top_posters(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most active users with their share of all posts.

    The total is a scalar subquery over the same deduplicated posts, so no
    single-partition window or cross join is needed.
    """
    per_user = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count("retweet_of_status_id").alias("n_reposts"))
    top = per_user.orderBy(F.desc("n_posts"), F.asc("user_id")).limit(n)
    total = posts.agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n_posts"), F.asc("user_id"))).cast("int"))
    return ranked.select("rank", "user_id", "n_posts", "n_reposts",
                         (F.col("n_posts") / total).alias("share"))


def language_mix(tagged: DataFrame) -> DataFrame:
    rows = tagged.select(F.explode_outer("brands").alias("brand"), "lang")
    counts = rows.groupBy("brand", "lang").agg(F.count(F.lit(1)).alias("n_posts"))
    return share_within(counts, ["brand"])


def sentiment_by_location(scored: DataFrame) -> DataFrame:
    loc = F.col("location")
    sanitised = loc.isNotNull() & (loc != "?") & loc.contains(",")
    rows = filter_computed(scored, sanitised & F.col("sentiment").isNotNull())
    return (rows.groupBy(trim_space("location").alias("place"), "sentiment")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def brand_pairs(tagged: DataFrame) -> DataFrame:
    """Posts naming two brands together, per unordered brand pair.

    Pairs are formed inside each post's sorted brand array, so the work is
    bounded by the number of brands a single post names.
    """
    b = F.col("brands")
    n = F.size(b)
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.transform(
        F.slice(b, i + 1, F.greatest(n - i, F.lit(0))),
        lambda other: F.struct(F.element_at(b, i).alias("brand_a"), other.alias("brand_b")))))
    rows = tagged.filter(n >= 2).select(F.explode(pairs).alias("p"))
    return (rows.groupBy(F.col("p.brand_a").alias("brand_a"), F.col("p.brand_b").alias("brand_b"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def negative_terms(scored: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """Per brand, the ``k`` words in most negative posts; words of ``stop_words(word)`` are left out once counted."""
    words = F.array_distinct(letter_tokens(strip_repost_prefix("text")))
    rows = (filter_computed(scored, F.col("sentiment") == "NEGATIVE")
            .select(F.explode_outer("brands").alias("brand"), F.explode_outer(words).alias("word"))
            .filter(F.col("word").isNotNull()))
    counts = rows.groupBy("brand", "word").agg(F.count(F.lit(1)).alias("n_posts")).join(stop_words, "word", "left_anti")
    top = top_k_per_group(counts, ["brand"], [F.desc("n_posts"), F.asc("word")], k)
    return top.select("brand", "rank", "word", "n_posts")


def posting_bursts(posts: DataFrame, threshold: int = 30, minutes: int = 10) -> DataFrame:
    """Users with at least ``threshold`` posts in a ``minutes`` window aligned to UTC midnight."""
    win = F.window("created_at", f"{minutes} minutes")
    counts = posts.groupBy("user_id", win.alias("w")).agg(F.count(F.lit(1)).alias("n_posts"))
    return counts.filter(F.col("n_posts") >= threshold).select(
        "user_id", F.col("w.start").alias("window_start"), "n_posts")
