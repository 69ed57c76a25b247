"""Reference SQL for the jobs in :mod:`activity_ledger.jobs`.

Each constant states, in DuckDB SQL over the tables registered as views under
their own names, exactly what one job returns with its default parameters.
The tests run both and compare the results as multisets; the SQL is a
specification to check the Spark plans against, not a second engine.
"""

from __future__ import annotations

DAY = "DATE '2024-03-15'"
SPAN = "DATE '2024-03-01' AND DATE '2024-03-30'"

# Per-email counts of the 2024-03-15 batch, NULL emails as one group.
DAY_COUNTS = f"SELECT email, count(*) AS page_view FROM page_views WHERE batch_date = {DAY} GROUP BY email"

DAY_DELTA = f"SELECT email, page_view, '2024-03-15' AS last_active FROM ({DAY_COUNTS})"

DAY_BATCH_STAMPED = f"SELECT email, pages, {DAY} AS process_date FROM page_views WHERE batch_date = {DAY}"

DAY_COUNTS_DATED_TODAY = f"SELECT email, page_view, current_date AS last_active FROM ({DAY_COUNTS})"

# The day's counts fully outer joined to the history on exact email equality.
DAY_JOIN = f"""
SELECT b.email AS b_email, b.page_view AS b_page_view, h.email AS h_email, h.page_view AS h_page_view,
       h.created_date AS h_created_date, h.last_active AS h_last_active
FROM user_pageviews h FULL JOIN ({DAY_COUNTS}) b ON h.email = b.email
"""

def _merged_columns(stamp: str) -> str:
    return f"""
coalesce(h_email, b_email) AS email,
CAST(coalesce(h_page_view, 0) + coalesce(b_page_view, 0) AS BIGINT) AS page_view,
CASE WHEN b_page_view IS NOT NULL THEN coalesce(h_created_date, {stamp}) ELSE h_created_date END AS created_date,
CASE WHEN b_page_view IS NOT NULL THEN {stamp} ELSE h_last_active END AS last_active
"""


_MERGED_COLUMNS = _merged_columns(DAY)

# The history after merging the 2024-03-15 batch.
DAY_MERGED_HISTORY = f"SELECT {_MERGED_COLUMNS} FROM ({DAY_JOIN})"

DAY_MERGED_EMAILS = f"SELECT email FROM ({DAY_MERGED_HISTORY})"
DAY_MERGED_COUNTS = f"SELECT email, page_view FROM ({DAY_MERGED_HISTORY})"
DAY_MERGED_FIRST_SEEN = f"SELECT email, created_date FROM ({DAY_MERGED_HISTORY})"
DAY_MERGED_LAST_ACTIVE = f"SELECT email, last_active FROM ({DAY_MERGED_HISTORY})"

DAY_CHANGE_SET = f"""
SELECT {_MERGED_COLUMNS}, CASE WHEN h_email IS NOT NULL THEN 'update' ELSE 'insert' END AS change
FROM ({DAY_JOIN}) WHERE b_page_view IS NOT NULL
"""

RUN_DATES = """
SELECT run_id, process_date,
       CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS as_date
FROM job_runs
"""

HISTORY_WITHOUT_DATES = "SELECT email, page_view FROM user_pageviews"
HISTORY_ROWS = "SELECT email, page_view, created_date, last_active FROM user_pageviews"
MIRROR_ROWS = "SELECT email, page_view, created_date, last_active FROM user_pageviews_mirror"

def _history_after(batch_filter: str) -> str:
    return f"""
WITH a AS (
  SELECT email, count(*) AS n, min(batch_date) AS f, max(batch_date) AS l
  FROM page_views WHERE email IS NOT NULL AND {batch_filter} GROUP BY email
)
SELECT h.email, CAST(coalesce(h.page_view, 0) + coalesce(a.n, 0) AS BIGINT) AS page_view,
       CASE WHEN a.n IS NOT NULL THEN coalesce(h.created_date, a.f) ELSE h.created_date END AS created_date,
       CASE WHEN a.n IS NOT NULL THEN a.l ELSE h.last_active END AS last_active
FROM user_pageviews h LEFT JOIN a ON h.email = a.email
UNION ALL
SELECT a.email, a.n, a.f, a.l FROM a WHERE a.email NOT IN (SELECT email FROM user_pageviews WHERE email IS NOT NULL)
UNION ALL
SELECT NULL, count(*), batch_date, batch_date FROM page_views
WHERE email IS NULL AND {batch_filter} GROUP BY batch_date
"""


# The history after every batch of the span, merged day by day.
END_OF_SPAN_HISTORY = _history_after(f"batch_date BETWEEN {SPAN}")

# The history after every batch in the feed, whatever its date.
HISTORY_AFTER_ALL_BATCHES = _history_after("true")

# Every daily state of the chain, tagged with its date.
DAILY_SNAPSHOTS = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS snapshot_date FROM generate_series(DATE '2024-03-01', DATE '2024-03-30', INTERVAL 1 DAY) t(d)
), a AS (
  SELECT s.snapshot_date, v.email, count(*) AS n, min(v.batch_date) AS f, max(v.batch_date) AS l
  FROM days s JOIN page_views v ON v.batch_date BETWEEN DATE '2024-03-01' AND s.snapshot_date
  WHERE v.email IS NOT NULL GROUP BY s.snapshot_date, v.email
)
SELECT s.snapshot_date, h.email, CAST(coalesce(h.page_view, 0) + coalesce(a.n, 0) AS BIGINT) AS page_view,
       CASE WHEN a.n IS NOT NULL THEN coalesce(h.created_date, a.f) ELSE h.created_date END AS created_date,
       CASE WHEN a.n IS NOT NULL THEN a.l ELSE h.last_active END AS last_active
FROM days s CROSS JOIN user_pageviews h LEFT JOIN a ON a.snapshot_date = s.snapshot_date AND a.email = h.email
UNION ALL
SELECT a.snapshot_date, a.email, a.n, a.f, a.l FROM a
WHERE a.email NOT IN (SELECT email FROM user_pageviews WHERE email IS NOT NULL)
UNION ALL
SELECT s.snapshot_date, NULL, count(*), v.batch_date, v.batch_date
FROM days s JOIN page_views v ON v.batch_date BETWEEN DATE '2024-03-01' AND s.snapshot_date
WHERE v.email IS NULL GROUP BY s.snapshot_date, v.batch_date
"""

NO_DIFFERENCES = """
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS BIGINT) AS page_view,
       CAST(NULL AS DATE) AS created_date, CAST(NULL AS DATE) AS last_active WHERE false
"""

DORMANT_USERS = f"""
SELECT email, page_view, created_date, last_active, CAST(DATE '2024-03-30' - last_active AS INTEGER) AS idle_days
FROM ({END_OF_SPAN_HISTORY}) WHERE last_active IS NOT NULL AND last_active < DATE '2024-03-30' - INTERVAL 30 DAY
"""

TOP_USERS = f"""
SELECT CAST(row_number() OVER (ORDER BY page_view DESC NULLS LAST, email) AS INTEGER) AS rank, email, page_view
FROM ({END_OF_SPAN_HISTORY}) WHERE email IS NOT NULL
ORDER BY page_view DESC NULLS LAST, email LIMIT 100
"""

BRANCH_COUNTS = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS process_date FROM generate_series(DATE '2024-03-01', DATE '2024-03-30', INTERVAL 1 DAY) t(d)
), active AS (
  SELECT DISTINCT email, batch_date FROM page_views WHERE email IS NOT NULL AND batch_date BETWEEN {SPAN}
), first_day AS (SELECT email, min(batch_date) AS f FROM active GROUP BY email
), stored AS (SELECT email, count(*) AS k FROM user_pageviews WHERE email IS NOT NULL GROUP BY email
), per_day AS (
  SELECT a.batch_date AS process_date,
         sum(CASE WHEN s.k IS NOT NULL THEN s.k WHEN fd.f < a.batch_date THEN 1 ELSE 0 END) AS matched,
         sum(CASE WHEN s.k IS NULL AND fd.f = a.batch_date THEN 1 ELSE 0 END) AS new_keyed
  FROM active a JOIN first_day fd USING (email) LEFT JOIN stored s USING (email) GROUP BY a.batch_date
), batch AS (
  SELECT batch_date AS process_date, count(*) AS n, max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS null_group
  FROM page_views WHERE batch_date BETWEEN {SPAN} GROUP BY batch_date
), t AS (
  SELECT d.process_date, coalesce(b.n, 0) AS batch_rows, coalesce(p.matched, 0) AS matched_rows,
         coalesce(p.new_keyed, 0) + coalesce(b.null_group, 0) AS new_rows
  FROM days d LEFT JOIN batch b USING (process_date) LEFT JOIN per_day p USING (process_date)
)
SELECT process_date, CAST(batch_rows AS BIGINT) AS batch_rows, CAST(matched_rows AS BIGINT) AS matched_rows,
       CAST((SELECT count(*) FROM user_pageviews)
            + coalesce(sum(new_rows) OVER (ORDER BY process_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            - matched_rows AS BIGINT) AS idle_rows,
       CAST(new_rows AS BIGINT) AS new_rows
FROM t
"""

ACTIVITY_TIMELINE = """
WITH d AS (SELECT email, batch_date, count(*) AS views FROM page_views WHERE email IS NOT NULL GROUP BY ALL),
b AS (SELECT email, sum(coalesce(page_view, 0)) AS base FROM user_pageviews WHERE email IS NOT NULL GROUP BY email)
SELECT d.email, d.batch_date, d.views,
       CAST(sum(d.views) OVER (PARTITION BY d.email ORDER BY d.batch_date) + coalesce(b.base, 0) AS BIGINT) AS running_views
FROM d LEFT JOIN b USING (email)
"""

DAILY_VIEWS = "SELECT batch_date, count(*) AS views, count(DISTINCT email) AS active_users FROM page_views GROUP BY batch_date"

PAGE_VIEWS_PER_DAY = """
SELECT batch_date, pages, count(*) AS views, count(DISTINCT email) AS users FROM page_views GROUP BY batch_date, pages
"""

TOP_EMAIL_SHARES = """
SELECT email, count(*) AS views, count(*) / (SELECT count(*) FROM page_views)::DOUBLE AS share
FROM page_views GROUP BY email ORDER BY views DESC, email ASC NULLS LAST LIMIT 10
"""

BATCH_PROFILE = """
SELECT batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE pages IS NULL) AS null_pages,
       count(*) FILTER (WHERE pages = '') AS empty_pages,
       count(*) FILTER (WHERE view_ts IS NULL) AS null_view_ts,
       count(*) FILTER (WHERE CAST(view_ts AS DATE) < batch_date) AS late_rows,
       count(*) FILTER (WHERE CAST(view_ts AS DATE) > batch_date) AS early_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM page_views p2 WHERE p2.batch_date = p.batch_date)) AS repeated_rows
FROM page_views p GROUP BY batch_date
"""

LATE_ARRIVALS = """
SELECT batch_date, CAST(batch_date - CAST(view_ts AS DATE) AS INTEGER) AS lag_days, count(*) AS n_rows,
       count(DISTINCT email) AS n_emails
FROM page_views WHERE view_ts IS NOT NULL GROUP BY ALL
"""

HISTORY_PROFILE = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE page_view IS NULL) AS null_page_view,
       count(*) FILTER (WHERE created_date IS NULL) AS null_created_date,
       count(*) FILTER (WHERE last_active IS NULL) AS null_last_active,
       (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM user_pageviews WHERE email IS NOT NULL
                                         GROUP BY email HAVING count(*) > 1)) AS dup_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_pageviews)) AS repeated_rows,
       count(*) FILTER (WHERE last_active < created_date) AS last_before_created,
       count(*) FILTER (WHERE created_date > DATE '2024-02-29' OR last_active > DATE '2024-02-29') AS after_snapshot
FROM user_pageviews
"""

HISTORY_DUPLICATE_KEYS = """
SELECT email, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_pageviews u2 WHERE u2.email = u.email)) AS n_distinct,
       CAST(sum(page_view) AS BIGINT) AS total_page_view
FROM user_pageviews u WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

# Unicode White_Space characters, for trimming emails.
_WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

EMAIL_VARIANTS = f"""
WITH s AS (
  SELECT email, bool_or(h) AS h FROM (
    SELECT email, false AS h FROM page_views WHERE email IS NOT NULL
    UNION ALL SELECT email, true FROM user_pageviews WHERE email IS NOT NULL) GROUP BY email
)
SELECT lower(regexp_replace(email, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')) AS norm_email,
       count(*) AS n_spellings, list_sort(list(email)) AS spellings, bool_or(h) AS in_history
FROM s GROUP BY norm_email HAVING count(*) >= 2
"""

SNAPSHOT_RETENTION = f"""
SELECT snapshot_date, snapshot_date >= DATE '2024-03-24' OR snapshot_date = DATE '2024-03-10' AS kept,
       CASE WHEN kept THEN count(*) END AS n_rows
FROM ({DAILY_SNAPSHOTS}) GROUP BY snapshot_date
"""

ERASED_ROWS = f"""
WITH named AS (
  SELECT 'views' AS t, rowid AS r, email AS field FROM (SELECT row_number() OVER () AS rowid, email FROM page_views)
  UNION ALL SELECT 'lines', rowid, unnest(string_split(replace(line, '"', ''), ','))
    FROM (SELECT row_number() OVER () AS rowid, line FROM page_view_lines)
  UNION ALL SELECT 'history', rowid, email FROM (SELECT row_number() OVER () AS rowid, email FROM user_pageviews)
  UNION ALL SELECT 'mirror', rowid, email FROM (SELECT row_number() OVER () AS rowid, email FROM user_pageviews_mirror)
), hits AS (
  SELECT DISTINCT t, r, lower(regexp_replace(field, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')) AS norm_email FROM named
), requests AS (
  SELECT DISTINCT lower(regexp_replace(email, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')) AS norm_email
  FROM user_pageviews WHERE created_date IS NULL AND email IS NOT NULL
)
SELECT norm_email, count(*) FILTER (WHERE t = 'views') AS views, count(*) FILTER (WHERE t = 'lines') AS lines,
       count(*) FILTER (WHERE t = 'history') AS history_rows, count(*) FILTER (WHERE t = 'mirror') AS mirror_rows
FROM requests LEFT JOIN hits USING (norm_email) WHERE norm_email <> '' GROUP BY norm_email
"""

CANONICAL_POSITIONS = """
SELECT row_number() OVER (ORDER BY email ASC NULLS LAST, page_view ASC NULLS LAST, created_date ASC NULLS LAST,
                                   last_active ASC NULLS LAST) AS position, email, page_view, created_date, last_active
FROM user_pageviews
"""

HISTORY_VS_MIRROR = """
(SELECT 'left_only' AS side, * FROM (SELECT * FROM user_pageviews EXCEPT ALL SELECT * FROM user_pageviews_mirror))
UNION ALL
(SELECT 'right_only' AS side, * FROM (SELECT * FROM user_pageviews_mirror EXCEPT ALL SELECT * FROM user_pageviews))
"""

HISTORY_VS_MIRROR_VERDICT = f"""
SELECT count(*) FILTER (WHERE side = 'left_only') = 0 AND count(*) FILTER (WHERE side = 'right_only') = 0 AS equal,
       count(*) FILTER (WHERE side = 'left_only') AS left_only, count(*) FILTER (WHERE side = 'right_only') AS right_only
FROM ({HISTORY_VS_MIRROR})
"""

HISTORY_VS_MIRROR_WITHOUT_LAST_ACTIVE = """
(SELECT 'left_only' AS side, * FROM (SELECT email, page_view, created_date FROM user_pageviews
                                     EXCEPT ALL SELECT email, page_view, created_date FROM user_pageviews_mirror))
UNION ALL
(SELECT 'right_only' AS side, * FROM (SELECT email, page_view, created_date FROM user_pageviews_mirror
                                      EXCEPT ALL SELECT email, page_view, created_date FROM user_pageviews))
"""

HISTORY_VS_MIRROR_BY_EMAIL = """
WITH l AS (SELECT email, count(*) AS n, min(page_view) AS pv, min(created_date) AS cd, min(last_active) AS la
           FROM user_pageviews WHERE email IS NOT NULL GROUP BY email),
     r AS (SELECT email, count(*) AS n, min(page_view) AS pv, min(created_date) AS cd, min(last_active) AS la
           FROM user_pageviews_mirror WHERE email IS NOT NULL GROUP BY email),
     j AS (SELECT coalesce(l.email, r.email) AS email, l.n AS ln, r.n AS rn,
                  list_filter([CASE WHEN l.pv IS DISTINCT FROM r.pv THEN 'page_view' END,
                               CASE WHEN l.cd IS DISTINCT FROM r.cd THEN 'created_date' END,
                               CASE WHEN l.la IS DISTINCT FROM r.la THEN 'last_active' END], lambda x: x IS NOT NULL) AS d
           FROM l FULL JOIN r ON l.email = r.email)
SELECT email,
       CASE WHEN ln > 1 OR rn > 1 THEN 'duplicate_key' WHEN rn IS NULL THEN 'left_only'
            WHEN ln IS NULL THEN 'right_only' ELSE 'changed' END AS status,
       CASE WHEN ln = 1 AND rn = 1 THEN d END AS changed_columns
FROM j WHERE NOT (ln = 1 AND rn = 1 AND len(d) = 0)
"""

HEADER_CHECK = """
WITH f AS (
  SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS header, count(*) FILTER (WHERE line_no > 1) AS data_lines
  FROM page_view_lines GROUP BY file_path
), e AS (SELECT list(field_name ORDER BY position) AS fields FROM (SELECT DISTINCT position, field_name FROM schema_fields
                                                                   WHERE schema_name = 'page_views'))
SELECT file_path, header,
       coalesce(list_transform(string_split(regexp_replace(header, '^\\x{FEFF}', ''), ','), lambda x: trim(x)) = (SELECT fields FROM e),
                false) AS valid,
       data_lines
FROM f
"""

_OVERRIDE = "list_last(list_transform(list_filter({args}, lambda x: split_part(x, '=', 1) = '{key}' AND contains(x, '=')), lambda x: x[strpos(x, '=') + 1:]))"


def _override(args: str, key: str) -> str:
    return _OVERRIDE.format(args=args, key=key)


def _overlap(a: str, b: str) -> str:
    x, y = f"regexp_replace({a}, '/+$', '')", f"regexp_replace({b}, '/+$', '')"
    return f"({x} = {y} OR starts_with({x}, {y} || '/') OR starts_with({y}, {x} || '/'))"


RESOLVED_RUNS = f"""
WITH r AS (
  SELECT run_id,
         coalesce({_override('job_args', 'process_date')}, process_date) AS process_date,
         coalesce({_override('job_args', 'page_views_path')}, page_views_path) AS page_views_path,
         coalesce({_override('job_args', 'user_pageviews_tab')}, user_pageviews_tab) AS user_pageviews_tab,
         coalesce({_override('job_args', 'output_path')}, output_path) AS output_path
  FROM job_runs
), v AS (
  SELECT *, coalesce(regexp_full_match(process_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND try_strptime(process_date, '%Y-%m-%d') IS NOT NULL, false) AS date_ok,
         NOT coalesce({_overlap('output_path', 'page_views_path')}
                      OR {_overlap('output_path', "'warehouse/user_pageviews/current'")}, true) AS path_ok
  FROM r
)
SELECT *, date_ok AND path_ok AND user_pageviews_tab IS NOT NULL AS ready FROM v
"""

MANIFEST_CHECK = f"""
SELECT dataset,
       CASE WHEN contains(dataset, '.') THEN lower(split_part(dataset, '.', 1)) END AS database,
       lower(CASE WHEN contains(dataset, '.') THEN dataset[strpos(dataset, '.') + 1:] ELSE dataset END) AS table_name,
       CASE WHEN schema_name IS NULL THEN 'inferred'
            WHEN schema_name IN (SELECT schema_name FROM schema_fields) THEN 'declared' ELSE 'unknown' END AS schema_status,
       coalesce({_override('options', 'sep')}, ',') AS sep,
       coalesce(lower({_override('options', 'header')}) = 'true', true) AS header
FROM ingest_manifest
"""

MANIFEST_DATABASES_ENSURED = """
SELECT db AS database, CAST(a AS INTEGER) AS attempt, a = 2 AS existed_before, true AS exists_after
FROM (SELECT DISTINCT lower(split_part(dataset, '.', 1)) AS db FROM ingest_manifest WHERE contains(dataset, '.'))
CROSS JOIN (VALUES (1), (2)) t(a)
"""

TABLE_DROPPED_TWICE = """
SELECT CAST(a AS INTEGER) AS attempt, b AS existed_before, false AS exists_after FROM (VALUES (1, true), (2, false)) t(a, b)
"""

DATABASE_DROPPED_AFTER_TABLE = """
SELECT CAST(a AS INTEGER) AS attempt, b AS existed_before, c AS exists_after
FROM (VALUES (1, true, true), (2, true, false), (3, false, false)) t(a, b, c)
"""

DAY_BATCH_FROM_CSV = f"""
SELECT nullif(email, '') AS email, nullif(pages, '') AS pages FROM page_views WHERE batch_date = {DAY}
"""

DAY_BATCH_TRIMMED = f"""
SELECT nullif(trim(email), '') AS email, nullif(trim(pages), '') AS pages FROM page_views WHERE batch_date = {DAY}
"""

DAY_INPUT_COUNTS = f"""
SELECT 'page_views' AS dataset, count(*) AS n_rows FROM page_views WHERE batch_date = {DAY}
UNION ALL SELECT 'user_pageviews', count(*) FROM user_pageviews
"""

# The 2024-03-15 batch merged with every row dated by the current date.
DAY_MERGED_HISTORY_DATED_TODAY = f"SELECT {_merged_columns('current_date')} FROM ({DAY_JOIN})"

MANIFEST_LOAD_COUNTS = f"""
WITH m AS ({MANIFEST_CHECK}), src AS (SELECT dataset, file_path FROM ingest_manifest)
SELECT m.dataset, CASE WHEN m.schema_status = 'unknown' THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN m.schema_status = 'unknown' THEN NULL
            WHEN s.file_path = 'exports/user_pageviews.csv' THEN (SELECT count(*) FROM user_pageviews)
            WHEN s.file_path = 'exports/user_pageviews_mirror.csv' THEN (SELECT count(*) FROM user_pageviews_mirror)
            ELSE (SELECT count(*) FROM page_view_lines l WHERE l.file_path = s.file_path AND l.line_no > 1 AND l.line <> '')
       END AS n_rows
FROM m JOIN src s USING (dataset)
"""

MANIFEST_TEARDOWN = f"""
WITH m AS ({MANIFEST_CHECK})
SELECT CASE WHEN database IS NULL THEN table_name ELSE database || '.' || table_name END AS object, 'table' AS kind,
       schema_status <> 'unknown' AS existed_before, false AS exists_after FROM m
UNION ALL
SELECT DISTINCT database, 'database', true, false FROM m WHERE database IS NOT NULL
"""

RUNNING_VIEW_COUNTS = "SELECT email, count(*) AS views, max(batch_date) AS last_batch_date FROM page_views GROUP BY email"

USER_VISITS = """
WITH gaps AS (
  SELECT email, pages, view_ts, view_ts - lag(view_ts) OVER (PARTITION BY email ORDER BY view_ts) AS gap
  FROM page_views WHERE email IS NOT NULL AND view_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY email ORDER BY view_ts) AS visit FROM gaps
)
SELECT email, min(view_ts) AS started_at, max(view_ts) AS ended_at, count(*) AS views, count(DISTINCT pages) AS distinct_pages
FROM numbered GROUP BY email, visit
"""

HISTORY_WITHOUT_REPEATED_KEYS = """
SELECT email, sum(page_view)::BIGINT AS page_view, min(created_date) AS created_date, max(last_active) AS last_active
FROM user_pageviews WHERE email IS NOT NULL GROUP BY email
UNION ALL
SELECT email, page_view, created_date, last_active FROM user_pageviews WHERE email IS NULL
"""

PAGE_TRANSITIONS = """
WITH seen AS (
  SELECT DISTINCT email, view_ts, pages FROM page_views
  WHERE email IS NOT NULL AND view_ts IS NOT NULL AND pages IS NOT NULL
), steps AS (
  SELECT email, pages AS from_page, lead(pages) OVER w AS to_page, lead(view_ts) OVER w - view_ts AS pause
  FROM seen WINDOW w AS (PARTITION BY email ORDER BY view_ts, pages)
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT email) AS users
FROM steps WHERE pause <= INTERVAL 30 MINUTE GROUP BY from_page, to_page
"""

ENTRY_PAGES = """
WITH seen AS (
  SELECT pages, view_ts, max(view_ts) OVER (PARTITION BY email) AS latest,
    row_number() OVER (PARTITION BY email ORDER BY view_ts, pages NULLS LAST) AS nth
  FROM page_views
  WHERE email IS NOT NULL AND view_ts IS NOT NULL
    AND email NOT IN (SELECT email FROM user_pageviews WHERE email IS NOT NULL)
)
SELECT pages, count(*) AS new_users, count(*) FILTER (latest::DATE > view_ts::DATE) AS returned
FROM seen WHERE nth = 1 GROUP BY pages
"""

VIEWS_OF_USERS_ACTIVE_AFTER_THE_SPAN = """
SELECT email, pages, batch_date, view_ts FROM page_views
WHERE email IN (SELECT email FROM user_pageviews WHERE last_active > DATE '2024-03-30')
"""
