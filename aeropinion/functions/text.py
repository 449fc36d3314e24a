"""Text rules as Column expressions.

Everything here is built from Spark SQL functions, so it runs inside the JVM,
needs no shuffle and works the same on batch and streaming DataFrames.
Regular expressions use ``\\A`` and ``\\z`` for whole-token tests because
``$`` also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A repost marker at the very start: 'RT @', a handle, then ': '.
REPOST_PREFIX = r"^RT @[A-Za-z0-9_]+: "
# A token made only of ASCII letters, digits and dots.
PLAIN_TOKEN = r"\A[A-Za-z0-9.]+\z"
# A token made only of Unicode letters, at least four of them.
LETTER_TOKEN = r"\A\p{L}{4,}\z"
WHITESPACE_RUN = r"\s+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_repost_prefix(text) -> Column:
    """Remove one leading ``RT @handle: `` marker; other text is unchanged."""
    return F.regexp_replace(col_(text), REPOST_PREFIX, "")


def strip_repost_prefix_legacy(text) -> Column:
    """Older behaviour: cut through the first ': ' anywhere in the text."""
    t = col_(text)
    return t.substr(F.instr(t, ": ") + 2, F.lit(2 ** 31 - 1))


def keep_plain_words(text, commas_to_spaces: bool = True, legacy_space: bool = False) -> Column:
    """Keep the space-separated tokens made wholly of ASCII letters, digits and dots.

    Mentions, tags, links and punctuated words vanish whole; kept tokens are
    joined by single spaces.  Null stays null.  ``legacy_space`` restores a
    leading space before a non-empty result.
    """
    t = col_(text)
    if commas_to_spaces:
        t = F.translate(t, ",", " ")
    kept = F.filter(F.split(t, " "), lambda tok: tok.rlike(PLAIN_TOKEN))
    out = F.array_join(kept, " ")
    if legacy_space:
        out = F.when(out != "", F.concat(F.lit(" "), out)).otherwise(out)
    return out


def trim_space(text) -> Column:
    """Trim surrounding white space of any kind (tabs and line ends included)."""
    return F.regexp_replace(col_(text), r"\A\s+|\s+\z", "")


def ascii_words(text) -> Column:
    """Maximal runs of ASCII letters, digits and underscores, lower-cased.

    Every other character, accented and full-width letters included,
    separates words.  Runs are found first and lower-cased after.
    """
    return F.transform(F.regexp_extract_all(F.coalesce(col_(text), F.lit("")),
                                            F.lit(r"[A-Za-z0-9_]+"), 0), F.lower)


def letter_words(text) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(F.coalesce(col_(text), F.lit("")),
                                            F.lit(r"\p{L}+"), 0), F.lower)


def whitespace_tokens(text) -> Column:
    """Lower-case and split at white space, dropping empty pieces.  Null gives []."""
    parts = F.split(F.lower(F.coalesce(col_(text), F.lit(""))), WHITESPACE_RUN)
    return F.filter(parts, lambda tok: tok != "")


def letter_tokens(text, min_len: int = 4) -> Column:
    """Whitespace tokens (lower-cased) made wholly of Unicode letters, at least ``min_len`` long."""
    pattern = r"\A\p{L}{%d,}\z" % min_len
    return F.filter(whitespace_tokens(text), lambda tok: tok.rlike(pattern))


def regex_tokens(corpus, min_len: int = 4) -> Column:
    """Split lower-cased text at runs of characters other than ASCII letters and digits.

    Tokens shorter than ``min_len`` are dropped; order and repeats are kept.
    """
    parts = F.split(F.lower(F.coalesce(col_(corpus), F.lit(""))), r"[^a-z0-9]+")
    return F.filter(parts, lambda tok: F.length(tok) >= min_len)


def word_tokens(text) -> Column:
    """Lower-case and split at runs of characters other than ASCII letters, digits and underscore."""
    parts = F.split(F.lower(F.coalesce(col_(text), F.lit(""))), r"[^a-z0-9_]+")
    return F.filter(parts, lambda tok: tok != "")


def remove_words(tokens, stop_words: list[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats are kept."""
    stop = sorted({w.lower() for w in stop_words})
    return F.filter(col_(tokens), lambda tok: ~F.lower(tok).isin(stop)) if stop else col_(tokens)


def char_trigrams(text) -> Column:
    """Sliding three-code-point grams; a 1- or 2-character text is one gram; '' and null give []."""
    t = F.coalesce(col_(text), F.lit(""))
    n = F.length(t)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
                        lambda i: F.substring(t, i, 3))
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(grams)
