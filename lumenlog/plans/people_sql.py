r"""DuckDB SQL that states what each people-record job returns."""

_TEACHERS = r"""
WITH fields AS (
    SELECT line,
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM teacher_lines
), typed AS (
    SELECT line, len(f) AS n, f[2] AS name,
           CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(trim(f[4], ' '), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(f[4], ' ') AS DOUBLE) END AS fv
    FROM fields
), checked AS (
    SELECT *, CASE WHEN n < 4 THEN 'short' WHEN id IS NULL THEN 'bad_id' WHEN age IS NULL THEN 'bad_age'
                   WHEN fv IS NULL THEN 'bad_fv' END AS reason
    FROM typed
), teachers AS (SELECT id, name, age, fv FROM checked WHERE reason IS NULL)"""

_SCORES = r"""
WITH fields AS (
    SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS f
    FROM score_lines
), typed AS (
    SELECT len(f) AS n, f[1] AS name,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS fv
    FROM fields
), scores AS (SELECT name, age, fv FROM typed WHERE n >= 3 AND age IS NOT NULL AND fv IS NOT NULL)"""

PARSE_TEACHER_LINES_SQL = _TEACHERS + "\nSELECT id, name, age, fv FROM teachers"

REJECTED_TEACHER_LINES_SQL = (
    _TEACHERS + "\nSELECT line, reason, count(*) AS occurrences FROM checked WHERE reason IS NOT NULL GROUP BY ALL"
)

TEACHER_FILTER_SORT_SQL = (
    _TEACHERS
    + "\nSELECT id, name, age, fv, row_number() OVER (ORDER BY fv DESC, age, id, name) AS pos FROM teachers WHERE fv > 98"
)

TEACHER_PROJECT_SORT_SQL = (
    _TEACHERS + "\nSELECT name, age, fv, row_number() OVER (ORDER BY fv DESC, age, name) AS pos FROM teachers"
)

TEACHER_SQL_ORDER_BY_SQL = (
    _TEACHERS + "\nSELECT id, name, age, fv, row_number() OVER (ORDER BY fv DESC, age, id, name) AS pos FROM teachers"
)

PREVIEW_TEACHER_ROWS_SQL = (
    _TEACHERS
    + "\nSELECT id, name, age, fv, row_number() OVER (ORDER BY id, name, age, fv) AS pos FROM teachers ORDER BY pos LIMIT 20"
)

PARSE_SCORE_LINES_SQL = _SCORES + "\nSELECT name, age, fv FROM scores"

FORMAT_SCORE_RECORDS_SQL = (
    _SCORES + "\nSELECT 'name:' || name || ', age: ' || CAST(age AS VARCHAR) || ' , fv: ' || CAST(fv AS VARCHAR) AS record FROM scores"
)

SCORE_SORT_SQL = _SCORES + "\nSELECT name, age, fv, row_number() OVER (ORDER BY fv DESC, age, name) AS pos FROM scores"

SCORE_SORT_BY_RULE_SQL = (
    _SCORES
    + """
SELECT 'score_then_age' AS rule, name, age, fv, row_number() OVER (ORDER BY fv DESC, age, name) AS pos FROM scores
UNION ALL
SELECT 'age_only' AS rule, name, age, fv, row_number() OVER (ORDER BY age, name, fv) AS pos FROM scores
"""
)
