"""Fingerprints of texts by winnowing: few hashes, yet long enough shared passages always share one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS, WINDOW = 5, 8
PLACES = (1 << 26) - 1  # words in a text, at most
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def _rolled(df: DataFrame, name: str, width: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Joins every `width` neighbours of an array column, each from two shorter joins that its neighbours share.

    An array of fewer items ends as the joins of as many as there are. Every step
    is a column of its own, as Spark would otherwise work it out for each use.
    """
    size = 1
    while size < width:
        step = min(size, width - size)
        n = F.size(name) - step
        joined = F.zip_with(F.slice(name, 1, F.greatest(n, F.lit(0))), F.slice(name, 1 + step, F.greatest(n, F.lit(0))), join)
        df = df.withColumn(name, F.when(n > 0, joined).otherwise(F.col(name)))
        size += step
    return df


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", run_words: int = RUN_WORDS, window: int = WINDOW) -> DataFrame:
    """`docs` with the fingerprint of a text column: an array of hash and position, by position.

    Every run of `run_words` words has a hash. Of each `window` runs in a row the
    one whose hash has the least first 38 bits is kept, the rightmost of equals. So
    two texts that share run_words + window - 1 words in a row (12 by default)
    share a hash. Case and white space don't count; a position is the number of
    the run's first word. Shorter texts have at least one hash if they have a word. Null and
    blank texts have an empty fingerprint, equal texts equal ones. A column called
    `name` is replaced.
    """
    words = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(SPACE))
    codes = F.when(words != "", F.transform(F.split(words, f"[{SPACE}]+"), lambda word: F.xxhash64(word)))
    docs = _rolled(docs.withColumn(name, F.coalesce(codes, F.array().cast("array<bigint>"))), name, run_words, lambda a, b: F.xxhash64(a, b))
    # One number orders runs by hash, then from the right, and tells the place.
    marked = docs.withColumn("_least", F.transform(name, lambda code, at: code.bitwiseOR(F.lit(PLACES)).bitwiseXOR(at.cast("bigint"))))
    place = lambda x: F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES))
    kept = _rolled(marked, "_least", window, lambda a, b: F.least(a, b)).withColumn("_least", F.array_distinct("_least"))
    return kept.withColumn(name, F.transform("_least", lambda x: F.struct(F.get(name, place(x).cast("int")).alias("hash"), place(x).alias("position")))).drop("_least")


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all hashes of two fingerprints, from 0 to 1; two empty ones are alike."""
    shared, every = (F.size(join(F.col(f"{a}.hash"), F.col(f"{b}.hash"))) for join in (F.array_intersect, F.array_union))
    return F.when(every == 0, 1.0).otherwise(shared / every)


def as_text(fingerprint: str) -> Column:
    """The fingerprint as hash@position pairs, hashes in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.lower(F.hex(x["hash"])), F.lit("@"), x["position"])), " ")
