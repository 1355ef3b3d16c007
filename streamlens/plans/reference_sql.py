"""Reference SQL (DuckDB dialect) stating what some reports return.

Each statement reads the landed tables registered as views under their own
names (``raw_messages``, ``pagecount_lines``, ``tree_lines``, ``cell_store``,
``lang_profiles``) with the session time zone set to UTC. They are written
independently of the Spark jobs (DuckDB's own JSON, date and regex functions)
and the tests compare each job with its statement.
"""

# Decoded messages, one row per (topic, partition_id, msg_offset), with kind.
_MESSAGES = r"""
WITH m AS (
  SELECT topic, partition_id, msg_offset, any_value(received_at) AS received_at, any_value(value) AS value
  FROM raw_messages GROUP BY topic, partition_id, msg_offset),
j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS js
  FROM m),
f AS (
  SELECT *,
    js IS NOT NULL AS is_obj,
    coalesce(json_type(js -> 'limit') NOT IN ('NULL'), false) AS has_limit,
    CASE WHEN json_type(js -> 'created_at') = 'VARCHAR' THEN js ->> 'created_at' END AS c_text,
    CASE WHEN json_type(js -> 'user' -> 'name') = 'VARCHAR' THEN js -> 'user' ->> 'name' END AS p_user,
    CASE WHEN json_type(js -> 'text') = 'VARCHAR' THEN js ->> 'text' END AS p_text,
    CASE WHEN json_type(js -> 'lang') = 'VARCHAR' THEN js ->> 'lang' END AS p_lang,
    CASE WHEN json_type(js -> 'id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js ->> 'id' AS BIGINT) END AS p_id
  FROM j),
g AS (
  SELECT *, try_strptime(c_text, '%a %b %d %H:%M:%S %z %Y') AS p_created FROM f),
messages AS (
  SELECT *,
    CASE WHEN has_limit THEN 'control'
         WHEN is_obj AND c_text IS NOT NULL AND p_user IS NOT NULL AND p_text IS NOT NULL
              AND p_lang IS NOT NULL AND p_created IS NOT NULL THEN 'post'
         ELSE 'reject' END AS kind,
    CASE WHEN NOT is_obj THEN 'bad_json'
         WHEN c_text IS NULL OR p_user IS NULL OR p_text IS NULL OR p_lang IS NULL THEN 'missing_field'
         ELSE 'bad_date' END AS reason
  FROM g),
posts AS (
  SELECT topic, partition_id, msg_offset, received_at, p_id AS status_id, p_user AS "user", p_text AS text,
         p_created AS created_at, p_lang AS language
  FROM messages WHERE kind = 'post')
"""

ROUTE_MESSAGES = _MESSAGES + "SELECT topic, partition_id, msg_offset, kind FROM messages"

ROUTE_MESSAGES_SUBSTRING = _MESSAGES + r"""
SELECT topic, partition_id, msg_offset,
       CASE WHEN contains(value, 'limit') THEN 'control' ELSE kind END AS kind
FROM messages"""

PARSE_POSTS = _MESSAGES + "SELECT * FROM posts"

MESSAGE_REJECTS = _MESSAGES + r"""
SELECT topic, partition_id, msg_offset, value, reason FROM messages WHERE kind = 'reject'"""

MESSAGE_KIND_COUNTS = _MESSAGES + r"""
SELECT date_trunc('hour', received_at) AS hour_start, topic, kind, count(*) AS n,
       CAST(sum(CASE WHEN kind = 'post' AND received_at > p_created + INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS BIGINT)
         AS n_late
FROM messages GROUP BY ALL"""

HOURLY_DISTINCT_USERS = _MESSAGES + r"""
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n_posts, count(DISTINCT "user") AS n_users
FROM posts GROUP BY ALL"""

DEDUPE_STATUSES = _MESSAGES + r"""
SELECT status_id, arg_min(topic, (received_at, topic, partition_id, msg_offset)) AS topic,
       arg_min(partition_id, (received_at, topic, partition_id, msg_offset)) AS partition_id,
       arg_min(msg_offset, (received_at, topic, partition_id, msg_offset)) AS msg_offset,
       min(received_at) AS received_at, count(*) AS n_copies
FROM posts WHERE status_id IS NOT NULL GROUP BY status_id"""

# Documents: one per content key; the latest arrival wins the language.
POST_DOCUMENTS = _MESSAGES + r"""
, d AS (
  SELECT *, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS created_text FROM posts),
k AS (
  SELECT *, sha256("user" || chr(31) || created_text || chr(31) || text) AS doc_id FROM d)
SELECT doc_id,
       json_object('user', arg_max("user", (received_at, topic, partition_id, msg_offset)),
                   'text', arg_max(text, (received_at, topic, partition_id, msg_offset)),
                   'createdAt', arg_max(created_text, (received_at, topic, partition_id, msg_offset)),
                   'language', arg_max(language, (received_at, topic, partition_id, msg_offset)))::VARCHAR AS json
FROM k GROUP BY doc_id"""

POST_TOP_LANGUAGES = _MESSAGES + r"""
, d AS (
  SELECT sha256("user" || chr(31) || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || chr(31) || text)
           AS doc_id, language, received_at, topic, partition_id, msg_offset FROM posts),
docs AS (
  SELECT doc_id, arg_max(language, (received_at, topic, partition_id, msg_offset)) AS language FROM d GROUP BY doc_id),
c AS (SELECT language, count(*) AS n FROM docs GROUP BY language)
SELECT CAST(row_number() OVER (ORDER BY n DESC, language) AS INTEGER) AS position, language, n
FROM c ORDER BY n DESC, language LIMIT 10"""

# Hashtags: entity tags when an entities object is present, else tags in text.
# DuckDB's regex has no look-behind, so the preceding character is matched
# (and consumed) explicitly; a consumed character never starts a tag.
_TAGS = _MESSAGES + r"""
, tagged AS (
  SELECT p.*, m.js,
    CASE WHEN json_type(m.js -> 'entities') = 'OBJECT' THEN
           coalesce(list_transform(CAST(m.js -> 'entities' -> 'hashtags' AS JSON[]), lambda h: h ->> 'text'), [])
         ELSE regexp_extract_all(p.text, '(?:^|[^\p{L}\p{N}_&/#])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)', 1)
    END AS raw_tags
  FROM posts p JOIN messages m USING (topic, partition_id, msg_offset)),
occ AS (
  SELECT topic, partition_id, msg_offset, created_at, text, "user",
         CAST(generate_subscripts(raw_tags, 1) - 1 AS INTEGER) AS position, lower(unnest(raw_tags)) AS tag
  FROM tagged)
"""

EXPLODE_HASHTAGS = _TAGS + "SELECT topic, partition_id, msg_offset, position, tag FROM occ"

HASHTAG_COUNTS = _TAGS + r"""
SELECT tag, count(*) AS n FROM occ
WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])#android($|[^\p{L}\p{N}_])') AND tag <> 'android'
GROUP BY tag"""

HASHTAG_TRENDS = _TAGS + r"""
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, created_at) + INTERVAL 1 HOUR AS window_end, tag, count(*) AS n
FROM occ
WHERE regexp_matches(lower(text), '#android($|[^\p{L}\p{N}_])') AND tag <> 'android'
GROUP BY ALL"""

USER_TOP_HASHTAGS = _TAGS + r"""
, c AS (SELECT "user", tag, count(*) AS n FROM occ GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "user" ORDER BY n DESC, tag) AS INTEGER) AS rank FROM c)
SELECT "user", rank, tag, n FROM r WHERE rank <= 3"""

# Keyed cell table.
KEYED_TABLE_LATEST = r"""
SELECT row_key, family, qualifier, arg_max(cell_value, version_ts) AS cell_value, max(version_ts) AS version_ts
FROM cell_store GROUP BY ALL"""

KEYED_TABLE_ROWS = r"""
WITH latest AS (
  SELECT row_key, family, qualifier, arg_max(cell_value, version_ts) AS v FROM cell_store GROUP BY ALL)
SELECT row_key,
  max(CASE WHEN family = 'personal_details' AND qualifier = 'name' THEN v END) AS name,
  max(CASE WHEN family = 'prof_details' AND qualifier = 'text' THEN v END) AS text,
  max(CASE WHEN family = 'prof_details' AND qualifier = 'createdAt' THEN v END) AS created_at_text,
  max(CASE WHEN family = 'prof_details' AND qualifier = 'language' THEN v END) AS language
FROM latest GROUP BY row_key"""

# Tree inventories.
_TREES = r"""
WITH t AS (
  SELECT line_id, file_name, value, starts_with(value, 'geom') AS is_header,
         string_split(value, ';') AS f FROM tree_lines),
p AS (
  SELECT *, len(f) AS n_fields,
    CASE WHEN len(f) >= 4 AND regexp_matches(trim(f[4], ' ' || chr(9) || chr(10) || chr(13)),
         '^([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)$')
         THEN CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS height,
    f[2] AS species
  FROM t)
"""

TREE_ROWS = _TREES + "SELECT line_id, file_name, height FROM p WHERE NOT is_header AND height IS NOT NULL"

TREE_REJECTS = _TREES + r"""
SELECT line_id, file_name, value, CASE WHEN n_fields < 4 THEN 'short_line' ELSE 'bad_number' END AS reason
FROM p WHERE NOT is_header AND height IS NULL"""

TREE_HEIGHT_SUMMARY = _TREES + r"""
SELECT sum(height) AS total_height, count(*) AS n_positive, avg(height) AS mean_height
FROM p WHERE NOT is_header AND height > 0 AND NOT isnan(height)"""

TREE_HEIGHT_BY_FILE = _TREES + r"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE is_header) AS n_headers,
       count(*) FILTER (WHERE NOT is_header AND height IS NULL) AS n_rejects,
       count(*) FILTER (WHERE NOT is_header AND height > 0 AND NOT isnan(height)) AS n_positive,
       avg(height) FILTER (WHERE NOT is_header AND height > 0 AND NOT isnan(height)) AS mean_height
FROM p GROUP BY file_name"""

# Page-count logs of one day.
_PAGES = r"""
WITH l AS (
  SELECT line_id, file_name, value, string_split(value, ' ') AS f FROM pagecount_lines
  WHERE file_name LIKE 'pagecounts-20260305-%'),
p AS (
  SELECT *, len(f) AS n_fields, f[1] AS project,
         CASE WHEN len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS views
  FROM l)
"""

PAGECOUNT_ROWS = _PAGES + "SELECT line_id, file_name, project, views FROM p WHERE views IS NOT NULL"

PAGECOUNT_REJECTS = _PAGES + r"""
SELECT line_id, file_name, value, CASE WHEN n_fields < 3 THEN 'short_line' ELSE 'bad_number' END AS reason
FROM p WHERE views IS NULL"""

PAGEVIEW_TOTALS = _PAGES + r"""
SELECT project, CAST(sum(views) AS BIGINT) AS views FROM p WHERE views IS NOT NULL GROUP BY project"""

PAGEVIEW_SORTED = _PAGES + r"""
, t AS (SELECT project, CAST(sum(views) AS BIGINT) AS views FROM p WHERE views IS NOT NULL GROUP BY project)
SELECT CAST(row_number() OVER (ORDER BY project COLLATE "C") AS INTEGER) AS position, project, views FROM t"""

PAGEVIEW_TOP10 = _PAGES + r"""
, t AS (SELECT project, CAST(sum(views) AS BIGINT) AS views FROM p WHERE views IS NOT NULL GROUP BY project)
SELECT CAST(row_number() OVER (ORDER BY views DESC, project COLLATE "C") AS INTEGER) AS position, project, views
FROM t ORDER BY views DESC, project COLLATE "C" LIMIT 10"""

PAGEVIEW_HOURLY_TOTALS = _PAGES + r"""
SELECT CAST(substr(file_name, 21, 2) AS INTEGER) AS hour, project, CAST(sum(views) AS BIGINT) AS views,
       count(*) AS n_lines
FROM p WHERE views IS NOT NULL GROUP BY ALL"""

PAGECOUNT_FILE_SUMMARY = r"""
WITH l AS (SELECT file_name, string_split(value, ' ') AS f FROM pagecount_lines),
p AS (SELECT file_name,
        CASE WHEN len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS views
      FROM l)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE views IS NULL) AS n_rejects,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views, file_name LIKE 'pagecounts-20260305-%' AS selected
FROM p GROUP BY file_name"""

# Language profiles.
PROFILE_LOAD = r"""
WITH p AS (
  SELECT json_extract_string(value, '$.name') AS lang,
         CAST(json_extract(value, '$.n_words') AS BIGINT[]) AS n_words,
         json_extract(value, '$.freq') AS freq
  FROM lang_profiles),
k AS (SELECT lang, n_words, freq, unnest(json_keys(freq)) AS gram FROM p)
SELECT lang, gram, CAST(json_extract(freq, '$."' || replace(gram, '"', '\"') || '"') AS BIGINT) AS freq,
       n_words[length(gram)] AS total
FROM k"""

REFERENCE_SQL: dict[str, str] = {
    "route_messages": ROUTE_MESSAGES,
    "route_messages_substring": ROUTE_MESSAGES_SUBSTRING,
    "parse_posts": PARSE_POSTS,
    "message_rejects": MESSAGE_REJECTS,
    "message_kind_counts": MESSAGE_KIND_COUNTS,
    "hourly_distinct_users": HOURLY_DISTINCT_USERS,
    "dedupe_statuses": DEDUPE_STATUSES,
    "post_documents": POST_DOCUMENTS,
    "post_top_languages": POST_TOP_LANGUAGES,
    "explode_hashtags": EXPLODE_HASHTAGS,
    "hashtag_counts": HASHTAG_COUNTS,
    "hashtag_trends": HASHTAG_TRENDS,
    "user_top_hashtags": USER_TOP_HASHTAGS,
    "keyed_table_latest": KEYED_TABLE_LATEST,
    "keyed_table_rows": KEYED_TABLE_ROWS,
    "tree_rows": TREE_ROWS,
    "tree_rejects": TREE_REJECTS,
    "tree_height_summary": TREE_HEIGHT_SUMMARY,
    "tree_height_by_file": TREE_HEIGHT_BY_FILE,
    "pagecount_rows": PAGECOUNT_ROWS,
    "pagecount_rejects": PAGECOUNT_REJECTS,
    "pageview_totals": PAGEVIEW_TOTALS,
    "pageview_sorted": PAGEVIEW_SORTED,
    "pageview_top10": PAGEVIEW_TOP10,
    "pageview_hourly_totals": PAGEVIEW_HOURLY_TOTALS,
    "pagecount_file_summary": PAGECOUNT_FILE_SUMMARY,
    "profile_load": PROFILE_LOAD,
}
