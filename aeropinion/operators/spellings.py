"""Spellings of brand names that the watch list misses.

Texts and terms are folded first: compatibility forms, accents and case no longer
matter. A word is compared only with the keys whose first or last three letters it
holds, as any word that contains a key or is one edit away from it does.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aeropinion.operators.brands import with_brands
from aeropinion.operators.lookups import MAX_INLINE_WATCH_TERMS
from aeropinion.session import shared_dir
from aeropinion.sources.tables import LookupTooLarge, collect_bounded

MIN_KEY_LENGTH = 6


def _without_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M")).lower()


@F.pandas_udf(StringType())
def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(_without_marks, na_action="ignore")


def folded(text: str) -> Column:
    """Lower-case text without accents and compatibility forms; only texts beyond ASCII leave the JVM."""
    return F.coalesce(_fold(F.when(F.col(text).rlike(r"[^\x00-\x7F]"), F.col(text))), F.lower(text))


def folded_words(text: str) -> Column:
    """Runs of letters and decimal digits of a folded text; none for null."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def brand_keys(watch_terms: DataFrame) -> DataFrame:
    """``brand, key``: each term's words in one, if long enough to tell misspellings from other words."""
    terms = watch_terms.select("brand", folded("term").alias("term"))
    return terms.select("brand", F.array_join(folded_words("term"), "").alias("key")) \
        .filter(F.length("key") >= MIN_KEY_LENGTH).distinct()


def similar_words(words: DataFrame, keys: DataFrame) -> DataFrame:
    """``form, brand`` for each distinct ``form`` of ``words`` that contains a key or is one edit away from it."""
    starts = F.sequence(F.lit(1), F.length("form") - 2)
    parts = F.array_distinct(F.transform(starts, lambda i: F.col("form").substr(i, F.lit(3))))
    ends = F.array(F.substring("key", 1, 3), F.substring("key", -3, 3))
    possible = words.filter(F.length("form") >= MIN_KEY_LENGTH - 1).select("form", F.explode(parts).alias("part")) \
        .join(keys.select("brand", "key", F.explode(F.array_distinct(ends)).alias("part")), "part")
    near = F.col("form").contains(F.col("key")) | (F.levenshtein("form", "key", 1) >= 0)
    return possible.filter(near).select("form", "brand").distinct()


def possible_forms(keys: DataFrame) -> tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]:
    """Cheap tests that a word may be like a key, and that two words in a row make one; keys too many to inline let all pass.

    Words are joined only if the first one starts as a key does, which few do.
    """
    try:
        known = sorted({r.key for r in collect_bounded(keys, MAX_INLINE_WATCH_TERMS, "brand keys")})
    except LookupTooLarge:
        return lambda word: F.lit(True), lambda first, second: second.isNotNull()
    if not known:
        return lambda word: F.lit(False), lambda first, second: F.lit(False)
    ends = "|".join(sorted({end for key in known for end in (key[:3], key[-3:])}))
    starts = sorted({key[:n] for key in known for n in (1, 2, 3)})
    return (lambda word: (F.length(word) >= MIN_KEY_LENGTH - 1) & word.rlike(ends),
            lambda first, second: F.substring(first, 1, 3).isin(starts) & F.concat(first, second).isin(known))


def missed_spellings(posts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Per brand and spelling, the posts that hold it but are not tagged with the brand.

    ``posts`` has one row per post with ``status_id`` and ``text``. A spelling is a word
    like one of the brand's keys, or two neighbouring words that make up a key.
    Posts are read once, and only words that may be such a spelling leave them.
    """
    shared_dir(posts.sparkSession)
    keys = brand_keys(watch_terms)
    like_a_key, make_a_key = possible_forms(keys)
    texts = with_brands(posts, watch_terms).select("brands", folded("text").alias("text"))
    words = texts.select("brands", folded_words("text").alias("words"))
    single = F.transform(F.filter("words", like_a_key), lambda w: F.struct(w.alias("form"), w.alias("spelling"), F.lit(False).alias("pair")))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    double = F.array_compact(F.zip_with("words", following, lambda a, b: F.when(make_a_key(a, b), F.struct(
        F.concat(a, b).alias("form"), F.concat(a, F.lit(" "), b).alias("spelling"), F.lit(True).alias("pair")))))
    found = words.select("brands", F.explode(F.array_distinct(F.concat(single, double))).alias("w")).select("brands", "w.*")
    counts = found.groupBy("brands", "form", "spelling", "pair").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    known = similar_words(counts.filter("NOT pair").select("form").distinct(), keys).withColumn("pair", F.lit(False)) \
        .union(keys.select(F.col("key").alias("form"), "brand", F.lit(True)))
    return counts.join(known, ["form", "pair"]).filter(~F.array_contains("brands", F.col("brand"))) \
        .groupBy("brand", "spelling").agg(F.sum("n").alias("n_posts"))
