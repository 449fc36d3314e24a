"""Jobs over the hand-rated corpus ``rated_posts``: corpus preparation, tokenisers,
stop words, vocabularies, category names and label agreement.

The corpus arrives as a CSV with a header, so every column is a string.
Repeated rows are exact copies, so each job keeps one row per ``post_ref``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.functions import text as T
from aeropinion.operators import vocabulary as V
from aeropinion.operators.lookups import extra_stop_words_from_watch_terms, with_category, without_stop_words
from aeropinion.operators.lookups import load_stopwords as _load_stopwords
from aeropinion.operators.sentiment import with_sentiment
from aeropinion.plans import sql as Q
from aeropinion.session import new_run_dir
from aeropinion.sources.tables import read_table

# Extra stop words of the topic jobs: common words of airline posts.
TOPIC_EXTRA_STOP_WORDS = ["http", "flight", "thanks", "thank", "today", "please"]
# Extra stop words of the smaller, letter-only topic job.
WORD_COUNT_EXTRA_STOP_WORDS = ["flight", "thanks", "thank", "still", "flights", "plane"]


def rated_docs(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per ``post_ref`` of the rated corpus (repeats are exact copies)."""
    cols = ["post_ref", *columns]
    return read_table(spark, root, "rated_posts").select(*cols).dropDuplicates(["post_ref"])


def prepare_corpus(spark: SparkSession, root: str) -> DataFrame:
    return rated_docs(spark, root, "text").select(
        "post_ref", F.lower(F.coalesce("text", F.lit(""))).alias("corpus"))


PREPARE_CORPUS_SQL = "SELECT DISTINCT post_ref, lower(coalesce(text, '')) AS corpus FROM rated_posts"


def name_categories(spark: SparkSession, root: str) -> DataFrame:
    docs = rated_docs(spark, root, "classify").select("post_ref", F.expr("try_cast(classify AS double)").alias("code"))
    return with_category(docs, read_table(spark, root, "category_codes"), "code").select("post_ref", "code", "category")


NAME_CATEGORIES_SQL = """
SELECT DISTINCT r.post_ref, TRY_CAST(r.classify AS DOUBLE) AS code, c.name AS category
FROM rated_posts r LEFT JOIN category_codes c ON c.code = TRY_CAST(r.classify AS DOUBLE)"""


def filter_category(spark: SparkSession, root: str, pattern: str = "%Service%") -> DataFrame:
    named = name_categories(spark, root)
    return named.filter(F.col("category").isNotNull() & F.col("category").like(pattern)) \
        .select("post_ref", "category")


FILTER_CATEGORY_SQL = """
SELECT DISTINCT r.post_ref, c.name AS category
FROM rated_posts r JOIN category_codes c ON c.code = TRY_CAST(r.classify AS DOUBLE)
WHERE c.name LIKE '%Service%'"""


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return rated_docs(spark, root, "text").select("post_ref", T.whitespace_tokens("text").alias("tokens"))


TOKENIZE_WHITESPACE_SQL = """
SELECT DISTINCT post_ref,
       list_filter(string_split_regex(lower(coalesce(text, '')), '\\s+'), lambda t: t <> '') AS tokens
FROM rated_posts"""


def tokenize_regex(spark: SparkSession, root: str) -> DataFrame:
    corpus = prepare_corpus(spark, root)
    return corpus.select("post_ref", T.regex_tokens("corpus").alias("tokens"))


TOKENIZE_REGEX_SQL = """
SELECT DISTINCT post_ref,
       list_filter(string_split_regex(lower(coalesce(text, '')), '[^a-z0-9]+'),
                   lambda t: length(t) >= 4) AS tokens
FROM rated_posts"""


def tokenize_letters(spark: SparkSession, root: str) -> DataFrame:
    return rated_docs(spark, root, "text").select("post_ref", T.letter_tokens("text").alias("tokens"))


TOKENIZE_LETTERS_SQL = """
SELECT DISTINCT post_ref,
       list_filter(string_split_regex(lower(coalesce(text, '')), '\\s+'),
                   lambda t: regexp_full_match(t, '\\p{L}{4,}')) AS tokens
FROM rated_posts"""


def load_stopwords(spark: SparkSession, root: str, extras: tuple[str, ...] = ()) -> DataFrame:
    return _load_stopwords(read_table(spark, root, "stop_words"), extras)


LOAD_STOPWORDS_SQL = """
SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word FROM stop_words
WHERE lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) <> ''"""


def topic_stop_set(spark: SparkSession, root: str) -> DataFrame:
    """Stop set of the topic jobs: the stop file, common airline words and brand-name words."""
    brand_words = extra_stop_words_from_watch_terms(spark, read_table(spark, root, "watch_terms"))
    return _load_stopwords(read_table(spark, root, "stop_words").select("word").union(brand_words), TOPIC_EXTRA_STOP_WORDS)


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    tokens = tokenize_regex(spark, root).select("post_ref", F.col("tokens").alias("filtered"))
    return without_stop_words(tokens, "filtered", topic_stop_set(spark, root), "post_ref")


_STOP_CLEAN = "lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g'))"
_TOPIC_STOP_SQL = """topic_stop AS (
  SELECT """ + _STOP_CLEAN + """ AS word FROM stop_words
  UNION SELECT unnest(['http', 'flight', 'thanks', 'thank', 'today', 'please'])
  UNION SELECT unnest(list_transform(regexp_extract_all(term, '[A-Za-z0-9_]+'), lambda w: lower(w)))
        FROM watch_terms),
filtered AS (
  SELECT post_ref, list_filter(string_split_regex(lower(coalesce(text, '')), '[^a-z0-9]+'),
                               lambda t: length(t) >= 4 AND NOT list_contains(sw, t)) AS filtered
  FROM (SELECT DISTINCT post_ref, text FROM rated_posts), (SELECT list(word) AS sw FROM topic_stop))"""

REMOVE_STOPWORDS_SQL = "WITH " + _TOPIC_STOP_SQL + "\nSELECT post_ref, filtered FROM filtered"


def strip_stopwords_text(spark: SparkSession, root: str) -> DataFrame:
    words = rated_docs(spark, root, "text").select("post_ref", T.word_tokens("text").alias("words"))
    kept = without_stop_words(words, "words", load_stopwords(spark, root), "post_ref")
    return kept.select("post_ref", F.array_join("words", " ").alias("text"))


STRIP_STOPWORDS_TEXT_SQL = """
WITH stop AS (SELECT list(DISTINCT """ + _STOP_CLEAN + """) AS ws FROM stop_words)
SELECT post_ref, array_to_string(list_filter(string_split_regex(lower(coalesce(text, '')), '[^a-z0-9_]+'),
                                 lambda t: t <> '' AND NOT list_contains(ws, t)), ' ') AS text
FROM (SELECT DISTINCT post_ref, text FROM rated_posts), stop"""


def word_count_documents(spark: SparkSession, root: str) -> DataFrame:
    words = rated_docs(spark, root, "text").select("post_ref", T.letter_tokens("text").alias("tokens"))
    return without_stop_words(words, "tokens", load_stopwords(spark, root, WORD_COUNT_EXTRA_STOP_WORDS), "post_ref")


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = V.doc_term_pairs(word_count_documents(spark, root), "post_ref", "tokens")
    return V.term_stats(pairs)


_WORD_COUNT_DOCS_SQL = """wc_stop AS (
  SELECT """ + _STOP_CLEAN + """ AS word FROM stop_words
  UNION SELECT unnest(['flight', 'thanks', 'thank', 'still', 'flights', 'plane'])),
wc_tokens AS (
  SELECT post_ref, unnest(list_filter(string_split_regex(lower(coalesce(text, '')), '\\s+'),
                                      lambda t: regexp_full_match(t, '\\p{L}{4,}'))) AS term
  FROM (SELECT DISTINCT post_ref, text FROM rated_posts)),
wc_pairs AS (
  SELECT post_ref, term, count(*) AS cnt FROM wc_tokens
  WHERE term NOT IN (SELECT word FROM wc_stop) GROUP BY 1, 2),
wc AS (SELECT term, sum(cnt)::BIGINT AS n, count(*) AS n_docs FROM wc_pairs GROUP BY term)"""

WORD_COUNTS_SQL = "WITH " + _WORD_COUNT_DOCS_SQL + "\nSELECT term, n, n_docs FROM wc"


def doc_term_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = V.doc_term_pairs(word_count_documents(spark, root), "post_ref", "tokens")
    vocab = V.full_vocabulary(pairs)
    return V.term_counts_in_vocabulary(pairs, vocab, "post_ref")


DOC_TERM_COUNTS_SQL = "WITH " + _WORD_COUNT_DOCS_SQL + """,
vocab AS (SELECT term, (row_number() OVER (ORDER BY n DESC, term) - 1)::INTEGER AS term_id FROM wc)
SELECT p.post_ref, v.term_id, p.cnt::BIGINT AS count FROM wc_pairs p JOIN vocab v USING (term)"""


def topic_pairs(spark: SparkSession, root: str) -> DataFrame:
    return V.doc_term_pairs(remove_stopwords(spark, root), "post_ref", "filtered")


def top_vocabulary(spark: SparkSession, root: str, size: int = 10_000, min_docs: int = 5) -> DataFrame:
    return V.top_vocabulary(topic_pairs(spark, root), size, min_docs)


_TOP_VOCAB_SQL = _TOPIC_STOP_SQL + """,
tv_pairs AS (SELECT post_ref, term, count(*) AS cnt FROM (SELECT post_ref, unnest(filtered) AS term FROM filtered)
             GROUP BY 1, 2),
tv AS (SELECT term, (row_number() OVER (ORDER BY sum(cnt) DESC, term) - 1)::INTEGER AS term_id,
              sum(cnt)::BIGINT AS term_count, count(*) AS doc_freq
       FROM tv_pairs GROUP BY term HAVING count(*) >= 5 ORDER BY term_count DESC, term LIMIT 10000)"""

TOP_VOCABULARY_SQL = "WITH " + _TOP_VOCAB_SQL + "\nSELECT term, term_id, term_count, doc_freq FROM tv"


def topic_features(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Term counts per document; the vocabulary is saved (``vocabulary`` names a new folder) for later inference."""
    pairs = topic_pairs(spark, root)
    vocabulary = vocabulary or new_run_dir(spark, "topic-vocabulary")
    V.top_vocabulary(pairs, 10_000, 5).write.parquet(vocabulary)
    vocab = spark.read.parquet(vocabulary)
    return V.term_counts_in_vocabulary(pairs, vocab, "post_ref")


TOPIC_FEATURES_SQL = "WITH " + _TOP_VOCAB_SQL + """
SELECT p.post_ref, v.term_id, p.cnt::BIGINT AS count FROM tv_pairs p JOIN tv v USING (term)"""


def sentiment_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    docs = rated_docs(spark, root, "sentiment", "text")
    rated = F.lower(T.trim_space("sentiment"))
    kept = docs.withColumn("rated", rated).filter(F.col("rated").isin("negative", "neutral", "positive"))
    scored = with_sentiment(kept, read_table(spark, root, "lexicon"), "text",
                            id_cols=("post_ref",), sentiment_col="lexicon_sentiment")
    return (scored.select("rated", F.coalesce(F.lower("lexicon_sentiment"), F.lit("none")).alias("scored"))
            .groupBy("rated", "scored").agg(F.count(F.lit(1)).alias("n")))


SENTIMENT_LABEL_AGREEMENT_SQL = """WITH docs AS (
  SELECT DISTINCT post_ref, lower(regexp_replace(sentiment, '^\\s+|\\s+$', '', 'g')) AS rated, text
  FROM rated_posts),
kept AS (SELECT * FROM docs WHERE rated IN ('negative', 'neutral', 'positive')),
src AS (SELECT post_ref AS sid, """ + Q.STRIP.format(t="text") + """ AS txt FROM kept),
""" + Q.SENTIMENT + """
SELECT k.rated, coalesce(lower(""" + Q.BUCKET.format(c="pc.cls") + """), 'none') AS scored, count(*) AS n
FROM kept k LEFT JOIN post_cls pc ON pc.sid = k.post_ref GROUP BY 1, 2"""
