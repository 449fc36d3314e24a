"""Jobs over the post stream table ``statuses``: cleaning, tagging, sentiment and reports.

Every job starts from the current delivery of each post (greatest
``received_at``), carrying only the columns it needs so the scan and the
dedupe shuffle stay narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.functions import text as T
from aeropinion.functions.sampling import md5_keep
from aeropinion.operators import reports
from aeropinion.operators.brands import tag_brand_mentions as _tag_brand_mentions
from aeropinion.operators.brands import naming_a_brand, with_brands
from aeropinion.operators.deliveries import current_deliveries
from aeropinion.operators.deliveries import dedupe_statuses as _dedupe_statuses
from aeropinion.operators.lookups import clean_lexicon, load_stopwords
from aeropinion.operators.sentiment import sentence_rows, with_sentiment
from aeropinion.operators.spellings import missed_spellings
from aeropinion.plans import sql as Q
from aeropinion.sources.tables import read_table


def posts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current deliveries of ``statuses`` with the given columns."""
    return current_deliveries(read_table(spark, root, "statuses"), list(columns))


def english_brand_posts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current posts with lang exactly 'en', non-empty text, naming at least one brand.

    Adds ``brands`` (sorted array), ``class`` and ``sentiment``.
    """
    return scored_brand_posts(spark, root, read_table(spark, root, "statuses"), *columns)


def scored_brand_posts(spark: SparkSession, root: str, deliveries: DataFrame, *columns: str) -> DataFrame:
    """``english_brand_posts`` of the given deliveries, which hold all of a post or none."""
    cur = current_deliveries(deliveries, ["lang", "text", *columns])
    kept = cur.filter((F.col("lang") == "en") & F.col("text").isNotNull() & (F.col("text") != ""))
    tagged = naming_a_brand(with_brands(kept, read_table(spark, root, "watch_terms")))
    return with_sentiment(tagged, read_table(spark, root, "lexicon"))


def tag_brand_mentions(spark: SparkSession, root: str) -> DataFrame:
    return _tag_brand_mentions(posts(spark, root, "text"), read_table(spark, root, "watch_terms"))


TAG_BRAND_MENTIONS_SQL = "WITH " + Q.CURRENT + ",\n" + Q.TAGGED + "\nSELECT status_id, brand FROM tagged"


def missed_brand_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of brand names that the watch list misses, with the posts each one loses."""
    return missed_spellings(posts(spark, root, "text"), read_table(spark, root, "watch_terms"))


def filter_language(spark: SparkSession, root: str, langs: tuple[str, ...] = ("en",)) -> DataFrame:
    return posts(spark, root, "lang", "text").filter(F.col("lang").isin(list(langs))) \
        .select("status_id", "text")


FILTER_LANGUAGE_SQL = "WITH " + Q.CURRENT + "\nSELECT status_id, text FROM cur WHERE lang = 'en'"


def filter_nonempty(spark: SparkSession, root: str) -> DataFrame:
    return posts(spark, root, "text").filter(F.col("text").isNotNull() & (F.col("text") != "")) \
        .select("status_id", "text")


FILTER_NONEMPTY_SQL = ("WITH " + Q.CURRENT + "\nSELECT status_id, text FROM cur "
                       "WHERE text IS NOT NULL AND text <> ''")


def filter_location(spark: SparkSession, root: str) -> DataFrame:
    loc = F.col("location")
    known = F.coalesce(loc.isNotNull() & (loc != "?"), F.lit(False))
    organised = F.coalesce(loc.contains(","), F.lit(False))
    return posts(spark, root, "location").select(
        "status_id", "location", known.alias("known"), organised.alias("organised"),
        (known & organised).alias("sanitised"))


FILTER_LOCATION_SQL = "WITH " + Q.CURRENT + """
SELECT status_id, location,
       coalesce(location IS NOT NULL AND location <> '?', false) AS known,
       coalesce(contains(location, ','), false) AS organised,
       coalesce(location IS NOT NULL AND location <> '?' AND contains(location, ','), false) AS sanitised
FROM cur"""


def strip_repost_prefix(spark: SparkSession, root: str) -> DataFrame:
    return posts(spark, root, "text").select("status_id", T.strip_repost_prefix("text").alias("text"))


STRIP_REPOST_PREFIX_SQL = ("WITH " + Q.CURRENT + "\nSELECT status_id, " + Q.STRIP.format(t="text")
                           + " AS text FROM cur")


def keep_plain_words(spark: SparkSession, root: str, commas_to_spaces: bool = True) -> DataFrame:
    return posts(spark, root, "text").select(
        "status_id", T.keep_plain_words("text", commas_to_spaces).alias("text"))


KEEP_PLAIN_WORDS_SQL = "WITH " + Q.CURRENT + """
SELECT status_id,
       CASE WHEN text IS NULL THEN NULL ELSE
         array_to_string(list_filter(string_split(replace(text, ',', ' '), ' '),
                                     lambda t: regexp_full_match(t, '[A-Za-z0-9.]+')), ' ') END AS text
FROM cur"""


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` posts with the smallest ids (a top-n, not a full sort)."""
    return posts(spark, root, "text").select("status_id", "text").orderBy("status_id").limit(n)


PREVIEW_ROWS_SQL = ("WITH " + Q.CURRENT + "\nSELECT status_id, text FROM cur "
                    "ORDER BY status_id LIMIT 20")


def dedupe_statuses(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe_statuses(read_table(spark, root, "statuses"))


DEDUPE_STATUSES_SQL = """
SELECT status_id, min(received_at) AS first_received_at, max(received_at) AS received_at,
       count(*) AS n_deliveries,
       arg_max(retweet_count, received_at) AS retweet_count,
       arg_max(favorite_count, received_at) AS favorite_count
FROM statuses GROUP BY status_id"""


def post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    scored = with_sentiment(posts(spark, root, "text"), read_table(spark, root, "lexicon"))
    return scored.select("status_id", "class", "sentiment")


POST_SENTIMENT_SQL = ("WITH " + Q.CURRENT + ",\nsrc AS (SELECT status_id AS sid, "
                      + Q.STRIP.format(t="text") + " AS txt FROM cur),\n" + Q.SENTIMENT + """
SELECT c.status_id, pc.cls AS class, """ + Q.BUCKET.format(c="pc.cls") + """ AS sentiment
FROM cur c LEFT JOIN post_cls pc ON pc.sid = c.status_id""")


def sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sentence_rows(posts(spark, root, "text"), read_table(spark, root, "lexicon"))


SENTENCE_SENTIMENT_SQL = ("WITH " + Q.CURRENT + ",\nsrc AS (SELECT status_id AS sid, "
                          + Q.STRIP.format(t="text") + " AS txt FROM cur),\n" + Q.SENTIMENT + """
SELECT sid AS status_id, pos::INTEGER AS pos, sentence, n_chars::INTEGER AS n_chars, score,
       cls AS class, """ + Q.BUCKET.format(c="cls") + """ AS sentiment
FROM sent""")


def sample_rows(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 10) -> DataFrame:
    return posts(spark, root).select("status_id").filter(md5_keep("status_id", fraction, seed))


SAMPLE_ROWS_SQL = """
SELECT DISTINCT status_id FROM statuses
WHERE ('0x' || substr(md5('10:' || status_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.1"""


def opinion_report(spark: SparkSession, root: str) -> DataFrame:
    """English posts per brand and sentiment, with each sentiment's share of the brand."""
    return reports.opinion_counts(english_brand_posts(spark, root)) \
        .select("brand", "sentiment", "n_posts", "share")


OPINION_REPORT_SQL = "WITH " + Q.SCORED_BRAND_POSTS + """,
counts AS (SELECT brand, sentiment, count(*) AS n_posts FROM scored
           WHERE sentiment IS NOT NULL GROUP BY brand, sentiment)
SELECT brand, sentiment, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY brand) AS share
FROM counts"""


def tagged_posts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current posts (any language) naming at least one brand, with ``brands``."""
    cur = posts(spark, root, "text", *columns)
    return naming_a_brand(with_brands(cur, read_table(spark, root, "watch_terms")))


def brand_daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    return reports.brand_daily_mentions(
        tagged_posts(spark, root, "created_at", "user_id", "retweet_of_status_id"))


BRAND_DAILY_MENTIONS_SQL = "WITH " + Q.CURRENT + ",\n" + Q.TAGGED + """
SELECT t.brand, to_timestamp(floor(epoch(c.created_at) / 86400) * 86400)::DATE AS day,
       count(DISTINCT c.status_id) AS n_posts, count(DISTINCT c.user_id) AS n_users,
       count(c.retweet_of_status_id) AS n_reposts
FROM tagged t JOIN cur c USING (status_id)
GROUP BY 1, 2"""


def top_hashtags_per_brand(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_hashtags(tagged_posts(spark, root, "hashtags"), k)


TOP_HASHTAGS_PER_BRAND_SQL = "WITH " + Q.CURRENT + ",\n" + Q.TAGGED + """,
tags AS (SELECT DISTINCT t.brand, c.status_id, lower(unnest(c.hashtags)) AS hashtag
         FROM tagged t JOIN cur c USING (status_id)),
counts AS (SELECT brand, hashtag, count(*) AS n_posts FROM tags GROUP BY 1, 2)
SELECT brand, rank::INTEGER AS rank, hashtag, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY n_posts DESC, hashtag) AS rank FROM counts)
WHERE rank <= 10"""


def top_posters(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return reports.top_posters(posts(spark, root, "user_id", "retweet_of_status_id"), n)


TOP_POSTERS_SQL = "WITH " + Q.CURRENT + """,
per_user AS (SELECT user_id, count(*) AS n_posts, count(retweet_of_status_id) AS n_reposts
             FROM cur GROUP BY user_id)
SELECT rank::INTEGER AS rank, user_id, n_posts, n_reposts, share FROM (
  SELECT *, row_number() OVER (ORDER BY n_posts DESC, user_id) AS rank,
         n_posts / (SELECT count(*) FROM cur) AS share FROM per_user)
WHERE rank <= 20"""


def language_mix_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return reports.language_mix(tagged_posts(spark, root, "lang")) \
        .select("brand", "lang", "n_posts", "share")


LANGUAGE_MIX_BY_BRAND_SQL = "WITH " + Q.CURRENT + ",\n" + Q.TAGGED + """,
counts AS (SELECT t.brand, c.lang, count(*) AS n_posts FROM tagged t JOIN cur c USING (status_id)
           GROUP BY 1, 2)
SELECT brand, lang, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY brand) AS share FROM counts"""


def sentiment_by_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_by_location(english_brand_posts(spark, root, "location"))


SENTIMENT_BY_LOCATION_SQL = "WITH " + Q.SCORED_BRAND_POSTS + """
SELECT regexp_replace(c.location, '^\\s+|\\s+$', '', 'g') AS place, s.sentiment, count(*) AS n_posts
FROM (SELECT DISTINCT status_id, sentiment FROM scored WHERE sentiment IS NOT NULL) s
JOIN cur c USING (status_id)
WHERE c.location IS NOT NULL AND c.location <> '?' AND contains(c.location, ',')
GROUP BY 1, 2"""


def brand_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return reports.brand_pairs(tagged_posts(spark, root))


BRAND_COOCCURRENCE_SQL = "WITH " + Q.CURRENT + ",\n" + Q.TAGGED + """
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS n_posts
FROM tagged a JOIN tagged b ON a.status_id = b.status_id AND a.brand < b.brand
GROUP BY 1, 2"""


def negative_terms_by_brand(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    stop = load_stopwords(read_table(spark, root, "stop_words"))
    return reports.negative_terms(english_brand_posts(spark, root), stop, k)


NEGATIVE_TERMS_BY_BRAND_SQL = "WITH " + Q.SCORED_BRAND_POSTS + """,
stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word FROM stop_words),
neg AS (SELECT DISTINCT s.brand, s.status_id, unnest(list_filter(
          string_split_regex(lower(""" + Q.STRIP.format(t="c.text") + """), '\\s+'),
          lambda w: regexp_full_match(w, '\\p{L}{4,}'))) AS word
        FROM scored s JOIN cur c USING (status_id) WHERE s.sentiment = 'NEGATIVE'),
counts AS (SELECT brand, word, count(*) AS n_posts FROM neg WHERE word NOT IN (SELECT word FROM stop)
           GROUP BY 1, 2)
SELECT brand, rank::INTEGER AS rank, word, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY n_posts DESC, word) AS rank FROM counts)
WHERE rank <= 20"""


def posting_bursts(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    return reports.posting_bursts(posts(spark, root, "user_id", "created_at"), threshold)


POSTING_BURSTS_SQL = "WITH " + Q.CURRENT + """
SELECT user_id, to_timestamp(floor(epoch(created_at) / 600) * 600) AS window_start, count(*) AS n_posts
FROM cur GROUP BY 1, 2 HAVING count(*) >= 30"""


def lexicon_coverage_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Posts, words and known words per language. Words are counted first, then looked up once each."""
    opinions = clean_lexicon(read_table(spark, root, "lexicon")).filter("kind = 'opinion'") \
        .select(F.col("term").alias("word"), F.lit(True).alias("known")).distinct()
    cur = posts(spark, root, "lang", "text").filter(F.col("text").isNotNull())
    words = cur.select("lang", F.posexplode_outer(T.letter_words(T.strip_repost_prefix("text"))).alias("at", "word"))
    counts = words.groupBy("lang", "word").agg(F.count("word").alias("n"), F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("posts"))
    agg = counts.join(opinions, "word", "left").groupBy("lang").agg(
        F.sum("posts").alias("n_posts"), F.sum("n").alias("n_words"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"))
    return agg.withColumn("coverage", F.when(F.col("n_words") > 0,
                                             F.col("n_known") / F.col("n_words")))


LEXICON_COVERAGE_BY_LANG_SQL = "WITH " + Q.CURRENT + """,
lex AS (SELECT lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS term FROM lexicon WHERE kind = 'opinion'),
p AS (SELECT status_id, lang, list_transform(regexp_extract_all(""" + Q.STRIP.format(t="text") + """,
             '\\p{L}+'), lambda w: lower(w)) AS ws FROM cur WHERE text IS NOT NULL),
k AS (SELECT status_id, count(*) AS nk FROM (SELECT status_id, unnest(ws) AS w FROM p)
      WHERE w IN (SELECT term FROM lex) GROUP BY 1)
SELECT lang, count(*) AS n_posts, sum(len(ws))::BIGINT AS n_words, coalesce(sum(nk), 0)::BIGINT AS n_known,
       CASE WHEN sum(len(ws)) > 0 THEN coalesce(sum(nk), 0) / sum(len(ws)) END AS coverage
FROM p LEFT JOIN k USING (status_id) GROUP BY lang"""


def approx_distinct_users_by_brand(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per brand (relative standard deviation ``rsd``).

    The sketch is mergeable, so the hot brand is pre-aggregated per partition.
    """
    tagged = tagged_posts(spark, root, "user_id")
    rows = tagged.select(F.explode_outer("brands").alias("brand"), "user_id")
    return rows.groupBy("brand").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"))


def approx_text_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of post length per brand from a mergeable quantile sketch."""
    tagged = tagged_posts(spark, root).filter(F.col("text").isNotNull())
    rows = tagged.select(F.explode_outer("brands").alias("brand"), F.length("text").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("brand").agg(q.alias("q")).select(
        "brand", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def approx_top_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` heaviest words of all current post text.

    Counts are exact: hash aggregation with map-side combining bounds the
    shuffle by the distinct words per partition, not by the number of words,
    and a top-k (no global sort) picks the result.  Exact counts satisfy any
    stated error bound.
    """
    rows = posts(spark, root, "text").select(F.explode(T.letter_tokens("text")).alias("word"))
    counts = rows.groupBy("word").agg(F.count(F.lit(1)).alias("n_est")) \
        .join(load_stopwords(read_table(spark, root, "stop_words")), "word", "left_anti")
    return counts.orderBy(F.desc("n_est"), F.asc("word")).limit(k)
