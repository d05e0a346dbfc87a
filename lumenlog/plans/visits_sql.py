"""DuckDB SQL that states what each visit-log job returns.

The tests run these over the same parquet tables (registered as views under
their table names) and compare the rows with the Spark jobs.  The splitting
rule is written out with ``rtrim`` and ``string_split``: an empty URL gives
one empty field, trailing '/' characters are dropped, and a URL made only of
'/' gives no fields.
"""

_FIELDS = """
    CASE WHEN url = '' THEN ['']
         WHEN rtrim(url, '/') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(url, '/'), '/') END"""

_VISITS = f"""
WITH parsed AS (
    SELECT visit_id, visited_at, {_FIELDS} AS f FROM visit_log
), wellformed AS (
    SELECT visit_id, visited_at, split_part(f[3], '.', 1) AS subject, f[-1] AS teacher
    FROM parsed WHERE len(f) >= 3
), visits AS (
    SELECT DISTINCT ON (visit_id) visit_id, visited_at, subject, teacher FROM wellformed
), st AS (
    SELECT subject, teacher, count(*) AS cnt FROM visits GROUP BY subject, teacher
), tc AS (
    SELECT teacher, count(*) AS cnt FROM visits GROUP BY teacher
)"""

PARSE_VISIT_URL_SQL = f"""
WITH parsed AS (SELECT visit_id, {_FIELDS} AS f FROM visit_log)
SELECT visit_id,
       CASE WHEN len(f) >= 3 THEN split_part(f[3], '.', 1) END AS subject,
       CASE WHEN len(f) >= 3 THEN f[-1] END AS teacher,
       coalesce(len(f) >= 3, false) AS ok
FROM parsed
"""

SPLIT_URL_FIELDS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (visit_id) visit_id, url FROM visit_log)
SELECT visit_id, {_FIELDS} AS fields, CAST(len({_FIELDS}) AS BIGINT) AS n_fields FROM d
"""

URL_HOST_AND_LAST_FIELD_SQL = f"""
WITH d AS (SELECT DISTINCT ON (visit_id) visit_id, {_FIELDS} AS f FROM visit_log)
SELECT visit_id, CASE WHEN len(f) >= 3 THEN f[3] END AS host,
       CASE WHEN len(f) >= 1 THEN f[-1] END AS last_field
FROM d
"""

DISTINCT_SUBJECTS_SQL = _VISITS + "\nSELECT DISTINCT subject FROM wellformed"

TEACHER_VISIT_COUNTS_SQL = _VISITS + "\nSELECT teacher, cnt FROM tc"

SUBJECT_TEACHER_COUNTS_SQL = _VISITS + "\nSELECT subject, teacher, cnt FROM st"

ONE_SUBJECT_COUNTS_SQL = _VISITS + "\nSELECT subject, teacher, cnt FROM st WHERE subject = 'bigdata'"

SUBJECT_TEACHER_LISTS_SQL = (
    _VISITS
    + """
SELECT subject,
       list({'teacher': teacher, 'cnt': cnt} ORDER BY cnt DESC, teacher ASC) AS teachers,
       count(*) AS n_teachers
FROM st GROUP BY subject
"""
)

SUBJECT_VISIT_SHARE_SQL = (
    _VISITS
    + """
, s AS (SELECT subject, count(*) AS visits FROM visits GROUP BY subject)
SELECT subject, visits, visits / (SELECT sum(visits) FROM s) AS share FROM s
"""
)

SUBJECT_DAILY_VISITS_SQL = (
    _VISITS
    + """
SELECT subject, CAST(timezone('UTC', visited_at) AS DATE) AS day,
       count(*) AS visits, count(DISTINCT teacher) AS teachers
FROM visits WHERE visited_at IS NOT NULL GROUP BY ALL
"""
)

FAVORITE_TEACHER_SQL = _VISITS + "\nSELECT teacher, cnt FROM tc ORDER BY cnt DESC, teacher LIMIT 1"

TOP_K_TEACHERS_SQL = (
    _VISITS
    + """
SELECT teacher, cnt, row_number() OVER (ORDER BY cnt DESC, teacher) AS pos
FROM tc ORDER BY pos LIMIT 10
"""
)

TEACHER_VISIT_RANKING_SQL = (
    _VISITS + "\nSELECT teacher, cnt, row_number() OVER (ORDER BY cnt DESC, teacher) AS pos FROM tc ORDER BY pos"
)

_TOP3 = """
, ranked AS (
    SELECT subject, teacher, cnt,
           row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, teacher) AS pos
    FROM st
)"""

TOP3_TEACHERS_PER_SUBJECT_SQL = _VISITS + _TOP3 + "\nSELECT subject, teacher, cnt, pos FROM ranked WHERE pos <= 3"

TOP3_TEACHERS_LISTED_SUBJECTS_SQL = (
    _VISITS
    + _TOP3
    + "\nSELECT subject, teacher, cnt, pos FROM ranked WHERE pos <= 3 AND subject IN ('bigdata', 'javaee', 'php')"
)

TOP3_TEACHERS_NESTED_SQL = (
    _VISITS
    + _TOP3
    + """
SELECT subject, list({'teacher': teacher, 'cnt': cnt} ORDER BY pos) AS top
FROM ranked WHERE pos <= 3 GROUP BY subject
"""
)

DAILY_TOP3_TEACHERS_PER_SUBJECT_SQL = (
    _VISITS
    + """
, d AS (
    SELECT CAST(timezone('UTC', visited_at) AS DATE) AS day, subject, teacher, count(*) AS cnt
    FROM visits WHERE visited_at IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day, subject ORDER BY cnt DESC, teacher) AS pos FROM d
)
SELECT day, subject, teacher, cnt, pos FROM r WHERE pos <= 3
"""
)

SUBJECT_PARTITIONED_COUNTS_SQL = SUBJECT_TEACHER_COUNTS_SQL

VISIT_LOG_DEDUP_SQL = "SELECT DISTINCT ON (visit_id) visit_id, visited_at, received_at, url FROM visit_log"

TEACHER_SUBJECT_SPREAD_SQL = (
    _VISITS
    + """
, ranked AS (
    SELECT subject, teacher, cnt, row_number() OVER (PARTITION BY teacher ORDER BY cnt DESC, subject) AS r FROM st
), totals AS (
    SELECT teacher, count(*) AS subjects, sum(cnt) AS visits FROM st GROUP BY teacher
)
SELECT t.teacher, t.subjects, CAST(t.visits AS BIGINT) AS visits, r.subject AS top_subject,
       r.cnt AS top_subject_visits, r.cnt / t.visits AS top_share
FROM totals t JOIN ranked r ON r.teacher = t.teacher AND r.r = 1
"""
)
