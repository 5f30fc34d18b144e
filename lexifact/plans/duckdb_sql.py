"""Reference SQL (DuckDB dialect) stating what several jobs return, over the same tables as views.

Tests run each statement in DuckDB and compare it with the Spark job. DuckDB's regex engine has no
look-ahead and its ``\\s`` lacks the vertical tab, so the classes are spelled out.
"""

# Newswire lines, one per line_id, split at the first tab.
_NEWSWIRE_DOCS = """
lines AS (SELECT DISTINCT line_id, line FROM newswire_lines),
docs AS (
  SELECT line_id AS doc_id,
         substr(line, 1, strpos(line, chr(9)) - 1) AS label_field,
         substr(line, strpos(line, chr(9)) + 1) AS text
  FROM lines WHERE strpos(line, chr(9)) > 0),
feats AS (
  SELECT doc_id,
         regexp_extract_all(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9_ \\t\\n\\r\\x0B\\f]', '', 'g'), '[A-Za-z0-9_]+') AS tokens,
         regexp_extract_all(label_field, '([A-Za-z0-9_]*CAT)(?:[^A-Za-z0-9_]|$)', 1) AS labels
  FROM docs)
"""

LABELED_TEXT_SQL = "WITH " + _NEWSWIRE_DOCS + "SELECT doc_id, label_field, text FROM docs"

CAT_LABELS_SQL = "WITH " + _NEWSWIRE_DOCS + "SELECT doc_id, labels FROM feats"

LABEL_DOC_COUNTS_SQL = "WITH " + _NEWSWIRE_DOCS + """
SELECT label, count(*)::BIGINT AS n FROM (SELECT unnest(labels) AS label FROM feats) GROUP BY label
"""

CORPUS_DOC_COUNT_SQL = "WITH " + _NEWSWIRE_DOCS + "SELECT count(*)::BIGINT AS n FROM feats"

LABEL_TOKEN_TOTALS_SQL = "WITH " + _NEWSWIRE_DOCS + """
SELECT label, sum(k)::BIGINT AS n FROM (SELECT unnest(labels) AS label, len(tokens) AS k FROM feats) GROUP BY label
"""

LABEL_WORD_COUNTS_SQL = "WITH " + _NEWSWIRE_DOCS + """,
per_label AS (SELECT unnest(labels) AS label, tokens FROM feats)
SELECT label, word, count(*)::BIGINT AS n FROM (SELECT label, unnest(tokens) AS word FROM per_label) GROUP BY label, word
"""

TRAIN_COUNTS_SQL = "WITH " + _NEWSWIRE_DOCS + """,
per_label AS (SELECT unnest(labels) AS label, tokens FROM feats)
SELECT label, word, count(*)::BIGINT AS n FROM (SELECT label, unnest(tokens) AS word FROM per_label) GROUP BY label, word
UNION ALL
SELECT label, '*' AS word, sum(len(tokens))::BIGINT AS n FROM per_label GROUP BY label
UNION ALL
SELECT label, NULL AS word, count(*)::BIGINT AS n FROM per_label GROUP BY label
UNION ALL
SELECT '*' AS label, NULL AS word, count(*)::BIGINT AS n FROM feats
"""

# Count-table lines: key, tab, plain decimal count.
_COUNT_LINES = """
valid AS (
  SELECT line_id, file_name,
         substr(line, 1, strpos(line, chr(9)) - 1) AS key,
         CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) AS n
  FROM count_lines
  WHERE strpos(line, chr(9)) > 0 AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[0-9]+')
    AND starts_with(line, 'Y=')),
parsed AS (
  SELECT line_id, file_name,
         CASE WHEN strpos(key, ',W=') > 0 THEN substr(key, 3, strpos(key, ',W=') - 3) ELSE substr(key, 3) END AS label,
         CASE WHEN strpos(key, ',W=') > 0 THEN substr(key, strpos(key, ',W=') + 3) END AS word,
         n
  FROM valid)
"""

COUNT_TABLE_SQL = "WITH " + _COUNT_LINES + "SELECT line_id, file_name, label, word, n FROM parsed"

MERGED_COUNTS_SQL = "WITH " + _COUNT_LINES + "SELECT label, word, sum(n)::BIGINT AS n FROM parsed GROUP BY label, word"

# Valid CSV rating lines.
_RATINGS = """
m AS (
  SELECT line_id, file_name, line,
         regexp_extract(line, '(?s)^[ \\t\\n\\x0B\\f\\r]*([0-9]+)[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r]*([0-9]+)[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+(?:\\.[0-9]+)?)[ \\t\\n\\x0B\\f\\r]*(?:,.*)?$', ['u', 'i', 'r']) AS g,
         regexp_matches(line, '(?s)^[ \\t\\n\\x0B\\f\\r]*([0-9]+)[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r]*([0-9]+)[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+(?:\\.[0-9]+)?)[ \\t\\n\\x0B\\f\\r]*(?:,.*)?$') AS ok
  FROM rating_lines),
typed AS (
  SELECT line_id, file_name, line,
         CASE WHEN ok THEN TRY_CAST(g.u AS BIGINT) END AS user_id,
         CASE WHEN ok THEN TRY_CAST(g.i AS BIGINT) END AS item_id,
         CASE WHEN ok THEN TRY_CAST(g.r AS DOUBLE) END AS rating
  FROM m),
ratings AS (SELECT * FROM typed WHERE user_id >= 1 AND item_id >= 1 AND rating IS NOT NULL)
"""

RATINGS_SQL = "WITH " + _RATINGS + "SELECT line_id, user_id, item_id, rating FROM ratings"

BAD_RATING_LINES_SQL = "WITH " + _RATINGS + """
SELECT line_id, file_name, line FROM rating_lines WHERE line_id NOT IN (SELECT line_id FROM ratings)
"""

MATRIX_SHAPE_SQL = "WITH " + _RATINGS + """
SELECT count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT item_id)::BIGINT AS n_items,
       max(user_id) AS max_user_id, max(item_id) AS max_item_id, count(*)::BIGINT AS n_ratings
FROM ratings
"""

RATING_COUNTS_SQL = "WITH " + _RATINGS + """
SELECT 'user' AS side, user_id AS id, count(*)::BIGINT AS n FROM ratings GROUP BY user_id
UNION ALL
SELECT 'item' AS side, item_id AS id, count(*)::BIGINT AS n FROM ratings GROUP BY item_id
"""

DENSE_IDS_SQL = "WITH " + _RATINGS + """
SELECT 'user' AS side, id, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS idx FROM (SELECT DISTINCT user_id AS id FROM ratings)
UNION ALL
SELECT 'item' AS side, id, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS idx FROM (SELECT DISTINCT item_id AS id FROM ratings)
"""

FIRST_ARRIVALS_SQL = """
SELECT event_id, user_id, item_id, rating, op, event_time, ingest_time, device
FROM rating_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, user_id, item_id, rating NULLS FIRST, op, event_time, device NULLS FIRST) = 1
"""

_WINNERS = """
first AS (SELECT * FROM rating_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, user_id, item_id, rating NULLS FIRST, op, event_time, device NULLS FIRST) = 1),
e AS (SELECT event_id, user_id, item_id, rating, op, event_time FROM first
      WHERE NOT (op = 'upsert' AND rating IS NULL) {cutoff}),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) AS rn FROM e)
"""

CURRENT_RATINGS_SQL = "WITH " + _WINNERS.format(cutoff="") + """
SELECT user_id, item_id, rating, event_time AS updated_at FROM w WHERE rn = 1 AND op <> 'delete'
"""

RATINGS_AS_OF_SQL = "WITH " + _WINNERS.format(cutoff="AND event_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'") + """
SELECT user_id, item_id, rating, event_time AS updated_at FROM w WHERE rn = 1 AND op <> 'delete'
"""

# Abstract lines with a tab, tokens and their Java string hash.
_ABSTRACT_TOKENS = """
docs AS (
  SELECT line_id, substr(line, strpos(line, chr(9)) + 1) AS text
  FROM abstract_lines WHERE strpos(line, chr(9)) > 0),
toks AS (
  SELECT line_id, unnest(regexp_extract_all(regexp_replace(text, '[^A-Za-z0-9_ \\t\\n\\r\\x0B\\f]', '', 'g'), '[A-Za-z0-9_]+')) AS tok
  FROM docs),
hashed AS (
  SELECT line_id, tok,
         list_reduce(list_transform(str_split(tok, ''), lambda c: ascii(c)::BIGINT),
                     lambda u, x: (u * 31 + x) % 4294967296, 0::BIGINT) AS u
  FROM toks),
signed AS (SELECT line_id, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS h FROM hashed)
"""

HASH_FEATURES_SQL = "WITH " + _ABSTRACT_TOKENS + """
SELECT line_id, abs(h % 10000)::INTEGER AS bucket, count(*)::BIGINT AS tf FROM signed GROUP BY ALL
"""

PUBLISHED_SCORES_SQL = "WITH " + _ABSTRACT_TOKENS + """,
b AS (SELECT line_id, abs(h % 1024)::INTEGER AS bucket FROM signed),
w AS (SELECT label, bucket, weight FROM published_weights WHERE model_id = 'lr-2026-12'),
z AS (SELECT line_id, label, sum(weight) AS z FROM b JOIN w USING (bucket) GROUP BY ALL),
grid AS (SELECT line_id, code AS label FROM docs CROSS JOIN language_codes)
SELECT g.line_id, g.label, 1.0 / (1.0 + exp(-greatest(-20.0, least(20.0, coalesce(z.z, 0.0))))) AS p
FROM grid g LEFT JOIN z USING (line_id, label)
"""

TOKENS_SQL = "WITH " + _NEWSWIRE_DOCS + "SELECT doc_id, tokens FROM feats"

TOP_WORDS_SQL = "WITH " + _NEWSWIRE_DOCS + """,
per_label AS (SELECT unnest(labels) AS label, tokens FROM feats),
wc AS (SELECT label, word, count(*)::BIGINT AS n FROM (SELECT label, unnest(tokens) AS word FROM per_label) GROUP BY label, word),
ranked AS (SELECT label, word, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, word::BLOB ASC) AS rank FROM wc)
SELECT label, rank::INTEGER AS rank, word, n FROM ranked WHERE rank <= 10
"""

_KEY_COUNTS = """
per_label AS (SELECT unnest(labels) AS label, tokens FROM feats),
model AS (
  SELECT label, word, count(*)::BIGINT AS n FROM (SELECT label, unnest(tokens) AS word FROM per_label) GROUP BY label, word
  UNION ALL SELECT label, '*', sum(len(tokens))::BIGINT FROM per_label GROUP BY label
  UNION ALL SELECT label, NULL, count(*)::BIGINT FROM per_label GROUP BY label
  UNION ALL SELECT '*', NULL, count(*)::BIGINT FROM feats),
keyed AS (SELECT 'Y=' || label || coalesce(',W=' || word, '') AS key, n FROM model)
"""

TRAIN_KEYS_SQL = "WITH " + _NEWSWIRE_DOCS + "," + _KEY_COUNTS + "SELECT key, n FROM keyed"

COUNT_LINES_SQL = "WITH " + _NEWSWIRE_DOCS + "," + _KEY_COUNTS + "SELECT key || chr(9) || n::VARCHAR AS line FROM keyed"

MERGED_KEYS_SQL = "WITH " + _NEWSWIRE_DOCS + "," + _KEY_COUNTS + "," + _COUNT_LINES + """
SELECT key, sum(n)::BIGINT AS n FROM (SELECT key, n FROM keyed UNION ALL SELECT key, n FROM valid) GROUP BY key
"""

QUARANTINED_LINES_SQL = """
WITH news AS (SELECT DISTINCT line_id, line FROM newswire_lines),
codes AS (SELECT list(code) AS known FROM language_codes),
abs AS (
  SELECT line_id, split, line, strpos(line, chr(9)) > 0 AS has_tab,
         list_distinct(list_filter(string_split(substr(line, 1, strpos(line, chr(9)) - 1), ','), lambda p: p <> '')) AS pieces
  FROM abstract_lines)
SELECT 'newswire' AS source, line_id, 'no_tab' AS reason FROM news WHERE strpos(line, chr(9)) = 0
UNION ALL
SELECT 'abstract', line_id,
       CASE WHEN NOT has_tab THEN 'no_tab'
            WHEN len(list_filter(pieces, lambda p: NOT list_contains(known, p))) > 0 THEN 'unknown_label'
            ELSE 'no_label' END
FROM abs, codes
WHERE NOT has_tab OR (split = 'train' AND (len(list_filter(pieces, lambda p: NOT list_contains(known, p))) > 0 OR len(pieces) = 0))
"""

LANGUAGE_LABELS_SQL = """
WITH codes AS (SELECT list(code ORDER BY class_index) AS known FROM language_codes),
abs AS (
  SELECT line_id,
         list_distinct(list_filter(string_split(substr(line, 1, strpos(line, chr(9)) - 1), ','), lambda p: p <> '')) AS pieces
  FROM abstract_lines WHERE split = 'train' AND strpos(line, chr(9)) > 0)
SELECT line_id, list_transform(known, lambda c: list_contains(pieces, c)::INTEGER) AS y
FROM abs, codes
WHERE len(pieces) > 0 AND len(list_filter(pieces, lambda p: NOT list_contains(known, p))) = 0
"""

BUCKET_COLLISIONS_SQL = """
WITH docs AS (
  SELECT substr(line, strpos(line, chr(9)) + 1) AS text FROM abstract_lines WHERE strpos(line, chr(9)) > 0),
words AS (
  SELECT tok, count(*)::BIGINT AS occ
  FROM (SELECT unnest(regexp_extract_all(regexp_replace(text, '[^A-Za-z0-9_ \\t\\n\\r\\x0B\\f]', '', 'g'), '[A-Za-z0-9_]+')) AS tok FROM docs)
  GROUP BY tok),
hashed AS (
  SELECT occ, list_reduce(list_transform(str_split(tok, ''), lambda c: ascii(c)::BIGINT),
                          lambda u, x: (u * 31 + x) % 4294967296, 0::BIGINT) AS u FROM words)
SELECT abs((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 10000)::INTEGER AS bucket,
       count(*)::BIGINT AS distinct_words, sum(occ)::BIGINT AS occurrences
FROM hashed GROUP BY ALL
"""

RECODED_RATINGS_SQL = "WITH " + _RATINGS + """,
users AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::BIGINT AS user_idx, n_user FROM
          (SELECT user_id, count(*)::BIGINT AS n_user FROM ratings GROUP BY user_id)),
items AS (SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::BIGINT AS item_idx, n_item FROM
          (SELECT item_id, count(*)::BIGINT AS n_item FROM ratings GROUP BY item_id))
SELECT line_id, user_id, item_id, rating, user_idx, item_idx, n_user, n_item
FROM ratings JOIN users USING (user_id) JOIN items USING (item_id)
"""

HEAVIEST_USERS_SQL = "WITH " + _RATINGS + """,
c AS (SELECT user_id, count(*)::BIGINT AS n FROM ratings GROUP BY user_id),
t AS (SELECT count(*) AS total FROM ratings)
SELECT (row_number() OVER (ORDER BY n DESC, user_id ASC))::INTEGER AS rank, user_id, n, n / total AS share
FROM c, t ORDER BY n DESC, user_id ASC LIMIT 20
"""

_LATEST_FACTORS = """
last AS (SELECT run_id, max(iteration) AS it FROM factor_checkpoint GROUP BY run_id),
usable AS (
  SELECT f.run_id, f.side, f.id, f.iteration, f.factors FROM factor_checkpoint f JOIN last l ON f.run_id = l.run_id AND f.iteration = l.it
  WHERE f.factors IS NOT NULL AND len(f.factors) = 8
    AND len(list_filter(f.factors, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)
"""

LATEST_FACTORS_SQL = "WITH " + _LATEST_FACTORS + "SELECT run_id, side, id, iteration, factors FROM usable"

PREDICTED_RATINGS_SQL = "WITH " + _WINNERS.format(cutoff="") + "," + _LATEST_FACTORS + """,
cur AS (SELECT user_id, item_id, rating FROM w WHERE rn = 1 AND op <> 'delete'),
wv AS (SELECT id, factors FROM usable WHERE side = 'w' AND run_id = 'dsgd-run-0417'),
hv AS (SELECT id, factors FROM usable WHERE side = 'h' AND run_id = 'dsgd-run-0417'),
j AS (SELECT cur.*, CASE WHEN wv.factors IS NOT NULL AND hv.factors IS NOT NULL THEN
             list_reduce(list_transform(list_zip(wv.factors, hv.factors), lambda p: p[1] * p[2]), lambda a, b: a + b, 0.0) END AS predicted
      FROM cur LEFT JOIN wv ON wv.id = cur.user_id LEFT JOIN hv ON hv.id = cur.item_id)
SELECT user_id, item_id, rating, predicted, predicted - rating AS error FROM j
"""

_TEST_SCORES = """
tdocs AS (
  SELECT line_id, substr(line, strpos(line, chr(9)) + 1) AS text
  FROM abstract_lines WHERE split = 'test' AND strpos(line, chr(9)) > 0),
ttoks AS (
  SELECT line_id, unnest(regexp_extract_all(regexp_replace(text, '[^A-Za-z0-9_ \\t\\n\\r\\x0B\\f]', '', 'g'), '[A-Za-z0-9_]+')) AS tok
  FROM tdocs),
th AS (
  SELECT line_id, list_reduce(list_transform(str_split(tok, ''), lambda c: ascii(c)::BIGINT),
                              lambda u, x: (u * 31 + x) % 4294967296, 0::BIGINT) AS u FROM ttoks),
ts AS (SELECT line_id, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS h FROM th),
models AS (SELECT DISTINCT model_id, num_buckets FROM published_weights),
tb AS (SELECT model_id, line_id, abs(h % num_buckets)::INTEGER AS bucket FROM ts, models),
tz AS (SELECT model_id, line_id, label, sum(weight) AS z FROM tb JOIN published_weights USING (model_id, bucket) GROUP BY ALL),
tgrid AS (SELECT model_id, line_id, code AS label FROM tdocs, language_codes, models),
tp AS (SELECT g.model_id, g.line_id, g.label, 1.0 / (1.0 + exp(-greatest(-20.0, least(20.0, coalesce(tz.z, 0.0))))) AS p
       FROM tgrid g LEFT JOIN tz USING (model_id, line_id, label))
"""

SCORE_JOB_SQL = "WITH " + _TEST_SCORES + "SELECT line_id, label, p FROM tp WHERE model_id = 'lr-2026-11'"

STREAM_SCORES_SQL = "WITH " + _TEST_SCORES + "SELECT line_id, label, p FROM tp WHERE model_id = 'lr-2026-12'"

HELDOUT_EVAL_SQL = "WITH " + _TEST_SCORES + """,
codes AS (SELECT list(code) AS known FROM language_codes),
labelled AS (
  SELECT line_id, list_distinct(list_filter(string_split(substr(line, 1, strpos(line, chr(9)) - 1), ','), lambda p: p <> '')) AS pieces
  FROM abstract_lines WHERE split = 'test' AND strpos(line, chr(9)) > 0),
ok AS (SELECT line_id, pieces FROM labelled, codes
       WHERE len(pieces) > 0 AND len(list_filter(pieces, lambda p: NOT list_contains(known, p))) = 0),
j AS (SELECT tp.model_id, tp.label, tp.p, list_contains(ok.pieces, tp.label)::INTEGER AS y FROM tp JOIN ok USING (line_id))
SELECT model_id, label, count(*)::BIGINT AS n,
       avg(((p >= 0.5)::INTEGER = y)::INTEGER::DOUBLE) AS accuracy,
       avg(CASE WHEN y = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss
FROM j GROUP BY model_id, label
"""

HOURLY_COUNTS_SQL = """
WITH e AS (SELECT * FROM rating_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, user_id, item_id, rating NULLS FIRST, op, event_time, device NULLS FIRST) = 1)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       count(*) FILTER (WHERE op = 'upsert')::BIGINT AS upserts,
       count(*) FILTER (WHERE op = 'delete')::BIGINT AS deletes,
       avg(rating) FILTER (WHERE op = 'upsert' AND rating IS NOT NULL) AS mean_rating
FROM e GROUP BY ALL
"""
