"""Small lookup tables: stop words, the sentiment lexicon, the watch list, category names.

Lookup tables are read as DataFrames and cleaned with Spark.  When they are
used inside per-row expressions they are inlined as literals, but only after
``collect_bounded`` proves they are small; each consumer has a join-based
path for larger tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.functions.sentiment import InlineLexicon
from aeropinion.functions.text import ascii_words, remove_words, trim_space
from aeropinion.sources.tables import LookupTooLarge, collect_bounded

MAX_INLINE_STOP_WORDS = 100_000
MAX_INLINE_LEXICON = 2_000
MAX_INLINE_WATCH_TERMS = 1_000


def load_stopwords(stop_words: DataFrame, extras: Iterable[str] = ()) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased, plus ``extras``; empties dropped."""
    spark = stop_words.sparkSession
    words = stop_words.select(F.col("word"))
    extra = list(extras)
    if extra:
        words = words.unionByName(spark.createDataFrame([(w,) for w in extra], "word string"))
    cleaned = words.select(F.lower(trim_space("word")).alias("word"))
    return cleaned.filter(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def stop_word_list(stop_words: DataFrame, extras: Iterable[str] = ()) -> list[str]:
    """The cleaned stop set as a sorted Python list, for ML stages and inlining."""
    rows = collect_bounded(load_stopwords(stop_words, extras), MAX_INLINE_STOP_WORDS, "stop set")
    return sorted(r.word for r in rows)


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Lexicon terms trimmed and lower-cased, with their weight and kind."""
    return lexicon.select(F.lower(trim_space("term")).alias("term"),
                          F.col("weight").cast("int").alias("weight"), "kind")


def inline_lexicon(lexicon: DataFrame) -> InlineLexicon:
    rows = collect_bounded(clean_lexicon(lexicon), MAX_INLINE_LEXICON, "lexicon")
    weights = {r.term: r.weight for r in rows if r.kind == "opinion"}
    negators = frozenset(r.term for r in rows if r.kind == "negator")
    return InlineLexicon(weights=weights, negators=negators)


def lexicon_if_small(lexicon: DataFrame) -> DataFrame | InlineLexicon:
    """The lexicon ready to inline, read once for all micro-batches of a stream; a large one as it is."""
    try:
        return inline_lexicon(lexicon)
    except LookupTooLarge:
        return lexicon


def watch_term_words(watch_terms: DataFrame) -> DataFrame:
    """Each watched term as its distinct lower-case ASCII words; wordless terms are dropped."""
    terms = watch_terms.select("brand", "term", F.array_distinct(ascii_words("term")).alias("words"))
    return terms.filter(F.size("words") > 0)


def with_category(df: DataFrame, category_codes: DataFrame, code_col: str, out: str = "category") -> DataFrame:
    """Add the name of a numeric category code; null when the code is unknown or null."""
    names = category_codes.groupBy(F.col("code").cast("double").alias(code_col)).agg(F.min("name").alias(out))
    return df.join(names, code_col, "left")


def without_stop_words(df: DataFrame, tokens_col: str, stop_words: DataFrame, id_col: str) -> DataFrame:
    """Drop the words of ``stop_words(word)`` from an array column; order and repeats are kept.

    A stop set too large to inline is joined to the tokens; ``id_col`` must name a unique column.
    """
    try:
        words = collect_bounded(stop_words, MAX_INLINE_STOP_WORDS, "stop set")
        return df.withColumn(tokens_col, remove_words(tokens_col, [r.word for r in words]))
    except LookupTooLarge:
        tokens = df.select(id_col, F.posexplode(tokens_col).alias("_at", "_token")).withColumn("word", F.lower("_token"))
        kept = tokens.join(stop_words, "word", "left_anti").groupBy(id_col).agg(
            F.array_sort(F.collect_list(F.struct("_at", "_token")))["_token"].alias("_kept"))
        none = F.array().cast("array<string>")
        return df.join(kept, id_col, "left").withColumn(tokens_col, F.coalesce("_kept", none)).drop("_kept")


def extra_stop_words_from_watch_terms(spark: SparkSession, watch_terms: DataFrame) -> DataFrame:
    """Every word of every watched term, standing for the brand names."""
    return watch_term_words(watch_terms).select(F.explode("words").alias("word"))
