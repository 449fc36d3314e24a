"""Lexicon sentiment as Column expressions.

A post is split into sentences; each sentence's words add the weights of the
opinion terms they match, with the sign flipped when the word directly before
is a negator.  The class is ``2 + clamp(sum, -2, 2)``, bucketed into
NEGATIVE (0, 1), NEUTRAL (2) and POSITIVE (3, 4).  A post takes the class of
its longest sentence in code points; the earliest wins a tie.

The lexicon is inlined as a map literal, so scoring is a pure projection:
no shuffle, no Python, and usable on a stream.  ``operators.sentiment``
switches to a join when a lexicon is too large to inline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeropinion.functions.text import col_, letter_words

# A sentence: one character that is not '.', '!', '?' or white space, then any
# characters other than the three marks, then any run of the marks.
SENTENCE = r"[^.!?\s][^.!?]*[.!?]*"

NEGATIVE, NEUTRAL, POSITIVE = "NEGATIVE", "NEUTRAL", "POSITIVE"


@dataclass(frozen=True)
class InlineLexicon:
    """Opinion weights and negators, small enough to inline into expressions."""

    weights: dict[str, int]
    negators: frozenset[str]

    def weight_map(self) -> Column:
        if not self.weights:
            return F.create_map().cast("map<string,int>")
        kv = []
        for term in sorted(self.weights):
            kv += [F.lit(term), F.lit(int(self.weights[term]))]
        return F.create_map(*kv)

    def negator_array(self) -> Column:
        if not self.negators:
            return F.array().cast("array<string>")
        return F.array(*[F.lit(t) for t in sorted(self.negators)])


def sentences(text) -> Column:
    """Sentences of a text in order; null text gives null."""
    return F.regexp_extract_all(col_(text), F.lit(SENTENCE), 0)


def previous_items(arr) -> Column:
    """The array shifted right by one: null, then every element but the last."""
    a = col_(arr)
    return F.concat(F.array(F.lit(None).cast("string")), F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0))))


def words_score(words, lexicon: InlineLexicon) -> Column:
    """Unclamped sum of word weights of a sentence's lower-cased words, negator-flipped.

    ``words`` should be a column reference: it is read twice (the words and
    their predecessors) and passed to ``zip_with`` as an argument, so it is
    computed once per row and not once per word.
    """
    weights = lexicon.weight_map()
    negators = lexicon.negator_array()

    def value(word, previous):
        weight = F.coalesce(F.try_element_at(weights, word), F.lit(0))
        negated = F.coalesce(F.array_contains(negators, previous), F.lit(False))
        return F.when(negated, -weight).otherwise(weight)

    values = F.zip_with(col_(words), previous_items(words), value)
    return F.aggregate(values, F.lit(0), lambda acc, v: acc + v)


def sentence_score(sentence, lexicon: InlineLexicon) -> Column:
    """Unclamped score of one sentence (convenience form of ``words_score``)."""
    return words_score(letter_words(sentence), lexicon)


def score_to_class(score) -> Column:
    return F.lit(2) + F.least(F.greatest(col_(score), F.lit(-2)), F.lit(2))


def class_to_sentiment(cls) -> Column:
    c = col_(cls)
    return (F.when(c.isin(0, 1), F.lit(NEGATIVE))
            .when(c == 2, F.lit(NEUTRAL))
            .when(c.isin(3, 4), F.lit(POSITIVE)))


def longest_sentence(text) -> Column:
    """The longest sentence in code points, the earliest on a tie; null when none."""
    ranked = F.transform(sentences(text), lambda s, i: F.struct(
        F.length(s).alias("n_chars"), (-i).alias("neg_pos"), s.alias("sentence")))
    return F.array_max(ranked).getField("sentence")


def post_class(text, lexicon: InlineLexicon) -> Column:
    """Class 0..4 of a post: that of its longest sentence; null for null text or no sentence.

    Only the longest sentence is scored.  DataFrame callers should prefer
    ``operators.sentiment.with_sentiment``, which materialises the
    intermediate arrays as columns so each is computed once per row.
    """
    best = longest_sentence(text)
    return F.when(best.isNotNull(), score_to_class(sentence_score(best, lexicon)))
