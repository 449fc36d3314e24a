"""Declared schemas of the input tables.

Jobs read with these schemas instead of inferring one, so a changed or
partial file fails loudly instead of silently shifting types.
"""

from pyspark.sql import types as T

STATUSES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("location", T.StringType()),
    T.StructField("coords", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
    T.StructField("source", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("retweet_of_status_id", T.LongType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("favorite_count", T.IntegerType()),
])

QUEUE_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TRAINING_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATED_POSTS_COLUMNS = [
    "post_ref", "sentiment", "sentiment_confidence", "complaint", "classify",
    "brand", "author", "repost_count", "text", "created", "location",
]
RATED_POSTS = T.StructType([T.StructField(c, T.StringType()) for c in RATED_POSTS_COLUMNS])

ANNOTATION_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("word", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("kind", T.StringType()),
])

WATCH_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("brand", T.StringType()),
])

CATEGORY_CODES = T.StructType([
    T.StructField("code", T.DoubleType()),
    T.StructField("name", T.StringType()),
])

# One annotated post per JSON line; ids may be written as numbers or strings.
ANNOTATION_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("emotion", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("lang", T.StringType()),
    ])),
])

BY_NAME = {
    "statuses": STATUSES,
    "queue_messages": QUEUE_MESSAGES,
    "training_lines": TRAINING_LINES,
    "rated_posts": RATED_POSTS,
    "annotation_lines": ANNOTATION_LINES,
    "stop_words": STOP_WORDS,
    "lexicon": LEXICON,
    "watch_terms": WATCH_TERMS,
    "category_codes": CATEGORY_CODES,
}
