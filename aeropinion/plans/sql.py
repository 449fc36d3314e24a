"""Checking SQL fragments shared by the plans' SQL statements.

The statements run on DuckDB over the same tables registered as views under
their table names; tests compare each Spark job with its statement.  They are
written independently of the Spark code, from the rules the jobs implement.
"""

# The current delivery of each post: the row with the greatest received_at.
CURRENT = """cur AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at DESC) = 1)"""

# The first delivery of each post: the row with the smallest received_at.
FIRST = """fst AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at) = 1)"""

# Watched terms as word lists, and the (status_id, brand) pairs of current posts.
TAGGED = """terms AS (
  SELECT brand, list_distinct(list_transform(regexp_extract_all(term, '[A-Za-z0-9_]+'),
                                             lambda w: lower(w))) AS words
  FROM watch_terms),
tagged AS (
  SELECT DISTINCT p.status_id, t.brand
  FROM cur p JOIN terms t
    ON len(t.words) > 0
   AND list_has_all(list_transform(regexp_extract_all(coalesce(p.text, ''), '[A-Za-z0-9_]+'),
                                   lambda w: lower(w)), t.words))"""

STRIP = "regexp_replace({t}, '^RT @[A-Za-z0-9_]+: ', '')"

# Lexicon sentiment of relation src(sid, txt): one row per sentence (sent) and
# the post class of each sid with a sentence (post_cls).
SENTIMENT = """lex AS (
  SELECT lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS term, weight, kind FROM lexicon),
sents AS (
  SELECT sid, unnest(ss) AS sentence, generate_subscripts(ss, 1) AS pos
  FROM (SELECT sid, regexp_extract_all(txt, '[^.!?\\s][^.!?]*[.!?]*') AS ss FROM src WHERE txt IS NOT NULL)),
words AS (
  SELECT sid, pos, ws, unnest(ws) AS word, generate_subscripts(ws, 1) AS wpos
  FROM (SELECT sid, pos, list_transform(regexp_extract_all(sentence, '\\p{L}+'), lambda w: lower(w)) AS ws
        FROM sents)),
valued AS (
  SELECT w.sid, w.pos,
         sum(CASE WHEN w.wpos > 1 AND ws[w.wpos - 1] IN (SELECT term FROM lex WHERE kind = 'negator')
                  THEN -l.weight ELSE l.weight END) AS score
  FROM words w JOIN lex l ON l.term = w.word AND l.kind = 'opinion'
  GROUP BY w.sid, w.pos),
sent AS (
  SELECT s.sid, s.pos, s.sentence, length(s.sentence) AS n_chars,
         coalesce(v.score, 0)::INTEGER AS score,
         (2 + greatest(-2, least(2, coalesce(v.score, 0))))::INTEGER AS cls
  FROM sents s LEFT JOIN valued v ON v.sid = s.sid AND v.pos = s.pos),
post_cls AS (
  SELECT sid, cls FROM sent
  QUALIFY row_number() OVER (PARTITION BY sid ORDER BY n_chars DESC, pos) = 1)"""

BUCKET = ("CASE WHEN {c} IN (0, 1) THEN 'NEGATIVE' WHEN {c} = 2 THEN 'NEUTRAL' "
          "WHEN {c} IN (3, 4) THEN 'POSITIVE' END")

# English, non-empty, brand-naming current posts with their sentiment (one row per post and brand).
SCORED_BRAND_POSTS = (CURRENT + ",\n" + TAGGED + """,
src AS (SELECT status_id AS sid, """ + STRIP.format(t="text") + """ AS txt FROM cur
        WHERE lang = 'en' AND text IS NOT NULL AND text <> ''
          AND status_id IN (SELECT status_id FROM tagged)),
""" + SENTIMENT + """,
scored AS (
  SELECT t.status_id, t.brand, """ + BUCKET.format(c="pc.cls") + """ AS sentiment
  FROM src JOIN tagged t ON t.status_id = src.sid LEFT JOIN post_cls pc ON pc.sid = src.sid)""")
