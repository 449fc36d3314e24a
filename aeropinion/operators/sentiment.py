"""Post and sentence sentiment as DataFrame steps.

The default path inlines a small lexicon into the expressions (see
``functions.sentiment``).  A lexicon too large to inline is applied by
exploding the words of each post's longest sentence and joining them to the
lexicon; only that one sentence per post is exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeropinion.functions import sentiment as S
from aeropinion.functions.text import letter_words, strip_repost_prefix
from aeropinion.operators.lookups import clean_lexicon, inline_lexicon
from aeropinion.sources.tables import LookupTooLarge


def with_sentiment(df: DataFrame, lexicon: DataFrame | S.InlineLexicon, text_col: str = "text",
                   strip_prefix: bool = True, id_cols: Sequence[str] = ("status_id",),
                   class_col: str = "class", sentiment_col: str = "sentiment",
                   inline: bool | None = None) -> DataFrame:
    """Add the post class (0..4) and sentiment of ``text_col``.

    With ``strip_prefix`` the text is scored after removing one leading
    repost marker.  Null text or text with no sentence gives nulls.  A large
    lexicon is looked up by ``id_cols``, where rows of equal ids must have equal
    texts; a streaming DataFrame needs a small one, its micro-batches don't.
    """
    inline = True if df.isStreaming else inline
    scored_text = strip_repost_prefix(text_col) if strip_prefix else F.col(text_col)
    if inline is not False:
        try:
            lex = lexicon if isinstance(lexicon, S.InlineLexicon) else inline_lexicon(lexicon)
            # Stage the longest sentence and its words as columns so each is
            # computed once per row before the word-level functions read them.
            staged = (df.withColumn("_best", S.longest_sentence(scored_text))
                      .withColumn("_words", letter_words("_best")))
            cls = F.when(F.col("_best").isNotNull(), S.score_to_class(S.words_score("_words", lex)))
            return (staged.withColumn(class_col, cls.cast("int")).drop("_best", "_words")
                    .withColumn(sentiment_col, S.class_to_sentiment(F.col(class_col))))
        except LookupTooLarge:
            if inline:
                raise
    return _with_sentiment_by_join(df, lexicon, scored_text, list(id_cols), class_col, sentiment_col)


def _scores_by_join(rows: DataFrame, lexicon: DataFrame, id_cols: list[str]) -> DataFrame:
    """``_score`` per row of ``_words``; rows without a known word have none."""
    lex = clean_lexicon(lexicon)
    weights = lex.filter(F.col("kind") == "opinion").select(F.col("term").alias("word"), "weight")
    negators = lex.filter(F.col("kind") == "negator").select(F.col("term").alias("previous"),
                                                            F.lit(True).alias("negated"))
    words = rows.select(*id_cols, F.explode(F.zip_with("_words", S.previous_items("_words"), lambda word, previous: F.struct(
        word.alias("word"), previous.alias("previous")))).alias("w"))
    valued = words.select(*id_cols, "w.word", "w.previous").join(weights, "word").join(negators, "previous", "left")
    value = F.when(F.col("negated"), -F.col("weight")).otherwise(F.col("weight"))
    return valued.groupBy(*id_cols).agg(F.sum(value).cast("int").alias("_score"))


def _with_sentiment_by_join(df, lexicon, scored_text, id_cols, class_col, sentiment_col):
    best = df.select(*id_cols, S.longest_sentence(scored_text).alias("_sentence")).dropDuplicates(id_cols)
    sums = _scores_by_join(best.select(*id_cols, letter_words("_sentence").alias("_words")), lexicon, id_cols)
    classes = (best.join(sums, id_cols, "left")
               .select(*id_cols, F.when(F.col("_sentence").isNotNull(),
                                        S.score_to_class(F.coalesce("_score", F.lit(0))))
                       .cast("int").alias(class_col)))
    out = df.join(classes, id_cols, "left")
    return out.withColumn(sentiment_col, S.class_to_sentiment(F.col(class_col)))


def sentence_rows(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                  id_cols: Sequence[str] = ("status_id",), strip_prefix: bool = True) -> DataFrame:
    """One row per sentence: 1-based position, text, length, raw score, class, sentiment."""
    scored_text = strip_repost_prefix(text_col) if strip_prefix else F.col(text_col)
    exploded = df.select(*id_cols, F.posexplode(S.sentences(scored_text)).alias("pos0", "sentence"))
    staged = exploded.withColumn("_words", letter_words("sentence"))
    try:
        staged = staged.withColumn("_score", S.words_score("_words", inline_lexicon(lexicon)))
    except LookupTooLarge:
        keys = [*id_cols, "pos0"]
        staged = staged.join(_scores_by_join(staged, lexicon, keys), keys, "left").fillna(0, ["_score"])
    return (staged.select(*id_cols, (F.col("pos0") + 1).cast("int").alias("pos"), "sentence",
                          F.length("sentence").cast("int").alias("n_chars"),
                          F.col("_score").cast("int").alias("score"))
            .withColumn("class", S.score_to_class(F.col("score")).cast("int"))
            .withColumn("sentiment", S.class_to_sentiment(F.col("class"))))
