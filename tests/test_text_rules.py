"""Text, tagging and sentiment rules on small rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeropinion.functions import text as T
from aeropinion.functions.sentiment import InlineLexicon
from aeropinion.operators.brands import tag_brand_mentions
from aeropinion.operators.sentiment import sentence_rows, with_sentiment
from aeropinion.sources.training_lines import parse_training_lines


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_strip_repost_prefix(spark):
    got = one_col(spark, ["RT @u: hi: x", "hello", "gate: closed", "RT @a_1: RT @b: x", " RT @u: x",
                          "rt @u: x", "", None], T.strip_repost_prefix("t"))
    assert got == ["hi: x", "hello", "gate: closed", "RT @b: x", " RT @u: x", "rt @u: x", "", None]


def test_strip_repost_prefix_legacy(spark):
    got = one_col(spark, ["RT @u: hi: x", "hello", "gate: closed"], T.strip_repost_prefix_legacy("t"))
    assert got == ["hi: x", "ello", "closed"]


def test_keep_plain_words(spark):
    got = one_col(spark, ["blue skyroute delayed g8te v.4x six ,, b oard,, b", "late! @a #b", "ok\n go",
                          "a,b", None], T.keep_plain_words("t"))
    assert got == ["blue skyroute delayed g8te v.4x six b oard b", "", "go", "a b", None]
    legacy = one_col(spark, ["blue skyroute delayed g8te v.4x six ,, b oard,, b"],
                     T.keep_plain_words("t", commas_to_spaces=False, legacy_space=True))
    assert legacy == [" blue skyroute delayed g8te v.4x six b b"]


def test_char_trigrams(spark):
    got = one_col(spark, ["abcd", "ab", "", None, "aaaa"], T.char_trigrams("t"))
    assert got == [["abc", "bcd"], ["ab"], [], [], ["aaa", "aaa"]]


def test_tokenizers(spark):
    assert one_col(spark, ["A  b\tc\n", None], T.whitespace_tokens("t")) == [["a", "b", "c"], []]
    assert one_col(spark, ["Aérolume flight_delays"], T.regex_tokens("t")) == [["rolume", "flight", "delays"]]
    assert one_col(spark, ["Great! ÉCOLE café fine"], T.letter_tokens("t")) == [["école", "café", "fine"]]


LEXICON = [("terrible", -2, "opinion"), ("bad", -1, "opinion"), ("good", 1, "opinion"),
           ("great", 2, "opinion"), (" Poor", -1, "opinion"), ("not", 0, "negator")]


def test_post_sentiment(spark):
    lexicon = spark.createDataFrame(LEXICON, "term string, weight int, kind string")
    posts = spark.createDataFrame(
        [(1, "good one. poor one."), (2, ""), (3, None), (4, "not good at all"),
         (5, "RT @x: terrible day. ok"), (6, "a great and good trip!! fine"), (7, "...")],
        "status_id long, text string")
    got = {r.status_id: (r["class"], r.sentiment)
           for r in with_sentiment(posts, lexicon).collect()}
    assert got[1] == (3, "POSITIVE")
    assert got[2] == (None, None) and got[3] == (None, None) and got[7] == (None, None)
    assert got[4] == (1, "NEGATIVE")
    assert got[5] == (0, "NEGATIVE")
    assert got[6] == (4, "POSITIVE")


def test_sentence_rows_and_join_path_agree(spark):
    lexicon = spark.createDataFrame(LEXICON, "term string, weight int, kind string")
    posts = spark.createDataFrame([(1, "Good. Not bad at all, not terrible!"), (2, "great great great")],
                                  "status_id long, text string")
    rows = sentence_rows(posts, lexicon).orderBy("status_id", "pos").collect()
    assert [(r.status_id, r.pos, r.score) for r in rows] == [(1, 1, 1), (1, 2, 3), (2, 1, 6)]
    inline = {r.status_id: r["class"] for r in with_sentiment(posts, lexicon).collect()}
    joined = {r.status_id: r["class"] for r in with_sentiment(posts, lexicon, inline=False).collect()}
    assert inline == joined == {1: 4, 2: 4}


def test_brand_tagging_inline_and_join_agree(spark):
    terms = spark.createDataFrame([("SkylarkAir", "Skylark Air"), ("skylark", "Skylark Air"),
                                   ("blue crest", "Bluecrest"), (" Harbour Jet ", "Harbourjet"), ("!!", "Noise")],
                                  "term string, brand string")
    # Made-up posts for the test.
    posts = spark.createDataFrame(
        [(1, "@SkylarkAir late again"), (2, "skylark's crew"), (3, "Ｓｋｙｌａｒｋ"), (4, "crest of the blue wave"),
         (5, "harbourjet"), (6, "jet to harbour, skylark too"), (7, None), (8, "")],
        "status_id long, text string")
    inline = sorted(tuple(r) for r in tag_brand_mentions(posts, terms).collect())
    assert inline == [(1, "Skylark Air"), (2, "Skylark Air"), (4, "Bluecrest"), (6, "Harbourjet"),
                      (6, "Skylark Air")]
    from aeropinion.operators.brands import explode_brands, with_brands
    joined = explode_brands(with_brands(posts, terms, inline=False)).select("status_id", "brand")
    assert sorted(tuple(r) for r in joined.collect()) == inline


def test_parse_training_lines(spark):
    # Made-up training lines for the test, including broken ones.
    lines = spark.createDataFrame(
        [(0, '4,1,d,q,u,we love, the flight'), (1, '"2","1","d","q","u","late ""again"""'), (2, "6,1,d,q,u,ok\r"),
         (3, "7,1,d,q,u,x"), (4, "four,1,d,q,u,x"), (5, "0,1,d"), (6, ""), (7, " 0 ,1,d,q,u,@a fine!")],
        "line_no long, line string")
    parsed = parse_training_lines(lines)
    good = {r.line_no: (r.label, r.text) for r in parsed.good.collect()}
    assert good == {0: (4.0, "we love the flight"), 1: (2.0, ""), 2: (6.0, "ok"), 7: (0.0, "")}
    bad = {r.line_no: r.reason for r in parsed.bad.collect()}
    assert bad == {3: "unknown label", 4: "unreadable label", 5: "too few fields", 6: "too few fields"}


def test_location_flags(spark, sf0001):
    from aeropinion.plans.posts import filter_location
    rows = filter_location(spark, sf0001).collect()
    for r in rows:
        assert r.sanitised == (r.known and r.organised)
        if r.location is None:
            assert not (r.known or r.organised)
