"""Tagging posts with the watched brands their text names.

A watched term matches a text when every word of the term occurs among the
words of the text, in any order (words: ASCII letter/digit/underscore runs,
lower-cased).  A small watch list is inlined as an array literal, so tagging
is a projection with no shuffle that also runs on streams.  A large watch
list is an index of each term by its rarest word: the words of a post look up
the few terms it may name, which are then tested in full.  Streams use the
index within their micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeropinion.functions.text import ascii_words, col_
from aeropinion.operators.guards import filter_computed
from aeropinion.operators.lookups import MAX_INLINE_WATCH_TERMS, watch_term_words
from aeropinion.sources.tables import LookupTooLarge, collect_bounded


Terms = list[tuple[str, Sequence[str]]]


def inline_terms(watch_terms: DataFrame) -> Terms:
    rows = collect_bounded(watch_term_words(watch_terms), MAX_INLINE_WATCH_TERMS, "watch list")
    return sorted({(r.brand, tuple(sorted(r.words))) for r in rows})


def terms_if_small(watch_terms: DataFrame) -> DataFrame | Terms:
    """The watch list ready to inline, read once for all micro-batches of a stream; a large one as it is."""
    try:
        return inline_terms(watch_terms)
    except LookupTooLarge:
        return watch_terms


def brands_in_words(words, terms: Terms) -> Column:
    """Sorted distinct brands whose terms all occur in ``words`` (a distinct word array).

    The watch list is unrolled into one test per term, so ``words`` (best a
    column reference) is read directly and not re-evaluated per term.
    """
    if not terms:
        return F.array().cast("array<string>")
    w = col_(words)
    tests = []
    for brand, term_words in terms:
        if len(term_words) == 1:
            hit = F.array_contains(w, F.lit(term_words[0]))
        else:
            needed = F.array(*[F.lit(x) for x in term_words])
            hit = F.size(F.array_intersect(w, needed)) == len(term_words)
        tests.append(F.when(hit, F.lit(brand)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*tests))))


def brands_named(text, terms: Terms) -> Column:
    """Sorted distinct brands named by a text; [] for null text."""
    return brands_in_words(F.array_distinct(ascii_words(text)), terms)


def with_brands(df: DataFrame, watch_terms: DataFrame | Terms, text_col: str = "text",
                id_cols: Sequence[str] = ("status_id",), out: str = "brands",
                inline: bool | None = None) -> DataFrame:
    """Add ``out``: the sorted array of brands named by ``text_col``.

    ``inline=None`` inlines the watch list when it is small and otherwise looks
    terms up by ``id_cols``, where rows of equal ids must have equal texts. A
    streaming DataFrame needs the inline form, its micro-batches don't.
    """
    inline = True if df.isStreaming else inline
    if inline is not False:
        try:
            terms = inline_terms(watch_terms) if isinstance(watch_terms, DataFrame) else watch_terms
            staged = df.withColumn("_words", F.array_distinct(ascii_words(text_col)))
            return staged.withColumn(out, brands_in_words("_words", terms)).drop("_words")
        except LookupTooLarge:
            if inline:
                raise
    return _with_brands_by_join(df, watch_terms, text_col, list(id_cols), out)


def terms_by_rarest_word(watch_terms: DataFrame) -> DataFrame:
    """Each term once, under the word that the fewest terms have: word, and entries of brand and words."""
    terms = watch_term_words(watch_terms).select("brand", F.array_sort("words").alias("words")).distinct()
    words = terms.select("brand", "words", F.explode("words").alias("word"))
    rare = words.join(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word")
    keyed = rare.groupBy("brand", "words").agg(F.min(F.struct("n", "word"))["word"].alias("word"))
    return keyed.select("word", F.struct("brand", "words").alias("entry"))


def _with_brands_by_join(df, watch_terms, text_col, id_cols, out):
    staged = df.withColumn("_words", F.array_distinct(ascii_words(text_col)))
    looked_up = staged.select(*id_cols, F.explode("_words").alias("word")).join(terms_by_rarest_word(watch_terms), "word")
    possible = looked_up.groupBy(*id_cols).agg(F.collect_set("entry").alias("_possible"))
    named = F.transform(F.filter("_possible", lambda x: F.size(F.array_except(x["words"], F.col("_words"))) == 0), lambda x: x["brand"])
    none = F.array().cast("array<string>")
    return staged.join(possible, id_cols, "left").withColumn(out, F.coalesce(F.array_sort(F.array_distinct(named)), none)).drop("_words", "_possible")


def naming_a_brand(df: DataFrame, brands_col: str = "brands") -> DataFrame:
    """Rows whose ``brands`` array is non-empty.

    The brand array is computed once; see ``operators.guards``.
    """
    return filter_computed(df, F.size(F.col(brands_col)) > 0)


def explode_brands(df: DataFrame, brands_col: str = "brands", out: str = "brand") -> DataFrame:
    """One row per (row, brand); rows naming no brand disappear."""
    exploded = df.withColumn(out, F.explode_outer(col_(brands_col))).drop(brands_col)
    return exploded.filter(F.col(out).isNotNull())


def tag_brand_mentions(posts: DataFrame, watch_terms: DataFrame, text_col: str = "text",
                       id_cols: Sequence[str] = ("status_id",)) -> DataFrame:
    """One row per (post, brand) for every watched brand the post's text names."""
    tagged = with_brands(posts.select(*id_cols, text_col), watch_terms, text_col, id_cols)
    return explode_brands(tagged).select(*id_cols, "brand")
