"""How opinion moves: by day, by hour, and how far complaints spread.

All inputs are posts with ``brands`` (array) and ``sentiment``. Counts are
aggregated before any window, so a window sees one row per brand and day or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeropinion.functions.sentiment import NEGATIVE
from aeropinion.operators.guards import filter_computed
from aeropinion.operators.reports import top_k_per_group
from aeropinion.operators.threads import thread_totals


def opinion_by_day(scored: DataFrame) -> DataFrame:
    """Per brand and UTC day: posts, negative posts, their share and its change since the last day with posts."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    rows = filter_computed(scored, F.col("sentiment").isNotNull()).select(
        F.explode_outer("brands").alias("brand"), day.alias("day"), "sentiment")
    days = rows.groupBy("brand", "day").agg(F.count(F.lit(1)).alias("n_posts"),
                                            F.count_if(F.col("sentiment") == NEGATIVE).alias("n_negative"))
    share = days.withColumn("negative_share", F.col("n_negative") / F.col("n_posts"))
    before = F.lag("negative_share").over(Window.partitionBy("brand").orderBy("day"))
    return share.withColumn("change", F.col("negative_share") - before)


def negative_surges(scored: DataFrame, min_posts: int = 10, factor: float = 3) -> DataFrame:
    """Hours with at least ``min_posts`` negative posts and ``factor`` times the hourly mean of the 24 hours before.

    The first 24 hours of a brand have no full day before them and are left out.
    """
    rows = filter_computed(scored, F.col("sentiment") == NEGATIVE).select(
        F.explode_outer("brands").alias("brand"), F.floor(F.unix_seconds("created_at") / 3600).alias("_hour"))
    hours = rows.groupBy("brand", "_hour").agg(F.count(F.lit(1)).alias("n_negative"))
    brand = Window.partitionBy("brand")
    day_before = F.coalesce(F.sum("n_negative").over(brand.orderBy("_hour").rangeBetween(-24, -1)), F.lit(0))
    known = hours.withColumns({"_before": day_before, "_first": F.min("_hour").over(brand)})
    surges = known.filter((F.col("_hour") >= F.col("_first") + 24) & (F.col("n_negative") >= min_posts)
                          & (F.col("n_negative") * 24 >= F.col("_before") * factor))
    return surges.select("brand", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"), "n_negative",
                         (F.col("_before") / 24).alias("usual"))


def repost_counts(reposts: DataFrame) -> DataFrame:
    """``status_id, n_reposts`` of the posts with any repost, reposts of reposts included.

    ``reposts`` has status_id and retweet_of_status_id of all posts.
    """
    links = reposts.filter(F.col("retweet_of_status_id").isNotNull()).select(
        F.col("status_id").alias("node"), F.col("retweet_of_status_id").alias("up"))
    return thread_totals(links).filter("size > 0").select(F.col("node").alias("status_id"), F.col("size").alias("n_reposts"))


def most_reposted(scored: DataFrame, spread: DataFrame, n: int = 10) -> DataFrame:
    """Each brand's ``n`` negative posts with the most reposts, as counted by ``spread``."""
    complaints = filter_computed(scored, (F.col("sentiment") == NEGATIVE) & F.col("retweet_of_status_id").isNull())
    rows = complaints.select("status_id", "brands", "text").join(spread, "status_id") \
        .select(F.explode("brands").alias("brand"), "status_id", "n_reposts", "text")
    top = top_k_per_group(rows, ["brand"], [F.desc("n_reposts"), F.asc("status_id")], n)
    return top.select("brand", "rank", "status_id", "n_reposts", "text")
