"""How far each account's voice carries through replies and reposts.

A post links its author to the authors of the posts it answers or reposts. An
account's influence is the share of time that a reader spends with it who follows
links with probability ``FOLLOW`` and otherwise goes on at a random account.

The influence is added up by the length of the paths that lead to an account.
What longer paths bring shrinks by at least ``FOLLOW`` per step, so the work ends
once the rest is below ``tolerance``. Readers who meet an account without links go on
at random, which raises all accounts alike, so scaling the sum to 1 covers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeropinion.session import new_run_dir

FOLLOW = 0.85


def account_links(posts: DataFrame) -> DataFrame:
    """``source, target, share``: the share of an account's links that lead to another one."""
    named = F.array_distinct(F.array_compact(F.array("in_reply_to_status_id", "retweet_of_status_id")))
    named_posts = posts.select(F.col("user_id").alias("source"), F.explode(named).alias("status_id"))
    pairs = named_posts.join(posts.select("status_id", F.col("user_id").alias("target")), "status_id") \
        .filter("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(pairs.groupBy("source").agg(F.sum("n").alias("total")), "source") \
        .select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def account_influence(posts: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Influence and number of linking accounts per author of ``posts``, which has one row per post.

    Influence sums to 1, with an error below ``tolerance``.
    """
    spark = posts.sparkSession
    run = new_run_dir(spark, "influence")
    account_links(posts).write.parquet(f"{run}/links")
    posts.select("user_id").distinct().write.parquet(f"{run}/accounts")
    written, accounts = spark.read.parquet(f"{run}/links"), spark.read.parquet(f"{run}/accounts")
    n = total = accounts.count()
    links = written.repartition("source").persist()  # each step joins on the source
    reached, step = accounts.select("user_id", F.lit(1.0).alias("weight")), 0
    try:
        while True:
            folder = f"{run}/paths/length={step}"
            links.join(reached, links["source"] == reached["user_id"]).groupBy(F.col("target").alias("user_id")) \
                .agg((F.sum(F.col("share") * F.col("weight")) * FOLLOW).alias("weight")).write.parquet(folder)
            reached, step = spark.read.schema("user_id long, weight double").parquet(folder), step + 1
            brought = reached.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
            total += brought
            if brought * FOLLOW / (1 - FOLLOW) <= tolerance * n:
                break
    finally:
        links.unpersist()
    paths = spark.read.schema("user_id long, weight double, length int").parquet(f"{run}/paths")
    heard = paths.groupBy("user_id").agg(F.sum("weight").alias("weight"))
    linking = written.groupBy(F.col("target").alias("user_id")).agg(F.count(F.lit(1)).alias("n_accounts"))
    rated = accounts.join(heard, "user_id", "left").join(linking, "user_id", "left")
    return rated.select("user_id", ((1 + F.coalesce("weight", F.lit(0.0))) / F.lit(float(total or 1))).alias("influence"),
                        F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"))
