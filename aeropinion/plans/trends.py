"""Jobs that follow opinion over time and through conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.functions.text import strip_repost_prefix
from aeropinion.operators import topics as L
from aeropinion.operators import trends
from aeropinion.operators.brands import explode_brands
from aeropinion.operators.guards import filter_computed
from aeropinion.operators.influence import account_influence
from aeropinion.operators.lookups import with_category
from aeropinion.operators.reports import share_within
from aeropinion.operators.threads import thread_totals
from aeropinion.plans import sql as Q
from aeropinion.plans.posts import english_brand_posts, posts, scored_brand_posts, tagged_posts
from aeropinion.plans.topics import load_topic_model
from aeropinion.plans.training import enriched_posts
from aeropinion.sources.tables import read_table


def opinion_trend_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily share of negative posts per brand and its change, to see when opinion turns."""
    return trends.opinion_by_day(english_brand_posts(spark, root, "created_at"))


OPINION_TREND_BY_DAY_SQL = "WITH " + Q.SCORED_BRAND_POSTS + """,
days AS (SELECT s.brand, to_timestamp(floor(epoch(c.created_at) / 86400) * 86400)::DATE AS day, count(*) AS n_posts,
                count(*) FILTER (WHERE s.sentiment = 'NEGATIVE') AS n_negative
         FROM scored s JOIN cur c USING (status_id) WHERE s.sentiment IS NOT NULL GROUP BY 1, 2)
SELECT *, n_negative / n_posts AS negative_share,
       n_negative / n_posts - lag(n_negative / n_posts) OVER (PARTITION BY brand ORDER BY day) AS change FROM days"""


def negative_opinion_surges(spark: SparkSession, root: str, min_posts: int = 10, factor: float = 3) -> DataFrame:
    """Hours in which negative posts about a brand surge above its previous day."""
    return trends.negative_surges(english_brand_posts(spark, root, "created_at"), min_posts, factor)


NEGATIVE_OPINION_SURGES_SQL = "WITH " + Q.SCORED_BRAND_POSTS + """,
hours AS (SELECT s.brand, floor(epoch(c.created_at) / 3600)::BIGINT AS h, count(*) AS n
          FROM scored s JOIN cur c USING (status_id) WHERE s.sentiment = 'NEGATIVE' GROUP BY 1, 2),
known AS (SELECT a.*, (SELECT coalesce(sum(b.n), 0) FROM hours b WHERE b.brand = a.brand AND b.h BETWEEN a.h - 24 AND a.h - 1) AS before,
                 (SELECT min(b.h) FROM hours b WHERE b.brand = a.brand) AS first_h FROM hours a)
SELECT brand, to_timestamp(h * 3600) AS hour, n AS n_negative, before / 24 AS usual FROM known
WHERE h >= first_h + 24 AND n >= 10 AND n * 24 >= 3 * before"""


def most_reposted_complaints(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each brand's negative posts that spread furthest by reposts.

    Only posts that start a spread can be among them, so no other text is moved or scored.
    """
    links = posts(spark, root, "retweet_of_status_id")
    spread = trends.repost_counts(links)
    starts = spread.join(links.filter(F.col("retweet_of_status_id").isNull()), "status_id", "left_semi").checkpoint()
    deliveries = read_table(spark, root, "statuses").join(starts, "status_id", "left_semi")
    return trends.most_reposted(scored_brand_posts(spark, root, deliveries, "retweet_of_status_id"), starts, n)


MOST_REPOSTED_COMPLAINTS_SQL = "WITH RECURSIVE " + Q.SCORED_BRAND_POSTS + """,
below AS (SELECT retweet_of_status_id AS top, status_id FROM cur WHERE retweet_of_status_id IS NOT NULL
          UNION SELECT b.top, c.status_id FROM below b JOIN cur c ON c.retweet_of_status_id = b.status_id),
spread AS (SELECT top AS status_id, count(*) AS n_reposts FROM below GROUP BY 1)
SELECT s.brand, (row_number() OVER (PARTITION BY s.brand ORDER BY p.n_reposts DESC, status_id))::INTEGER AS rank,
       status_id, p.n_reposts, c.text
FROM scored s JOIN spread p USING (status_id) JOIN cur c USING (status_id)
WHERE s.sentiment = 'NEGATIVE' AND c.retweet_of_status_id IS NULL QUALIFY rank <= 10"""


def brand_reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """The conversation below each post that names a brand: its size and depth."""
    links = posts(spark, root, "in_reply_to_status_id").filter(F.col("in_reply_to_status_id").isNotNull()) \
        .select(F.col("status_id").alias("node"), F.col("in_reply_to_status_id").alias("up"))
    threads = thread_totals(links).filter("size > 0").withColumnRenamed("node", "status_id")
    return explode_brands(tagged_posts(spark, root)).join(threads, "status_id").select("status_id", "brand", "depth", "size")


BRAND_REPLY_THREADS_SQL = "WITH RECURSIVE " + Q.CURRENT + ",\n" + Q.TAGGED + """,
below AS (SELECT in_reply_to_status_id AS top, status_id, 1 AS steps FROM cur WHERE in_reply_to_status_id IS NOT NULL
          UNION ALL SELECT b.top, c.status_id, b.steps + 1 FROM below b JOIN cur c ON c.in_reply_to_status_id = b.status_id)
SELECT t.status_id, t.brand, max(steps) AS depth, count(*) AS size
FROM tagged t JOIN below b ON b.top = t.status_id GROUP BY 1, 2"""


def complaint_mix_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """How each brand's English posts split across the predicted complaint categories."""
    named = with_category(enriched_posts(spark, root), read_table(spark, root, "category_codes"), "prediction")
    counts = named.select(F.explode_outer("brands").alias("brand"), "category") \
        .groupBy("brand", "category").agg(F.count(F.lit(1)).alias("n_posts"))
    return share_within(counts, ["brand"])


def topic_mix_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """What people talk about for each brand: the mean topic mixture of its English posts that hold vocabulary terms."""
    model = load_topic_model(spark, root)
    english = tagged_posts(spark, root, "lang").filter((F.col("lang") == "en") & F.col("text").isNotNull())
    mixed = L.topic_mixtures(model, english.select("brands", strip_repost_prefix("text").alias("text")), unknown=None)
    rows = filter_computed(mixed, F.col("topic_distribution").isNotNull()) \
        .select(F.explode_outer("brands").alias("brand"), F.posexplode("topic_distribution").alias("topic", "_weight"))
    shares = rows.groupBy("brand", "topic").agg(F.count(F.lit(1)).alias("n_posts"), F.avg("_weight").alias("share"))
    terms = L.describe_topics(model, 10).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("terms"))
    return shares.join(terms, "topic").select("brand", "topic", "n_posts", "share", "terms")


def influential_accounts(spark: SparkSession, root: str) -> DataFrame:
    """How far each account's voice carries through replies and reposts, so that staff know whom to answer first."""
    return account_influence(posts(spark, root, "user_id", "in_reply_to_status_id", "retweet_of_status_id"))
