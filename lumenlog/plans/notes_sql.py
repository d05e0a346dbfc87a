"""DuckDB SQL that states what each word-frequency job returns."""

_WORDS = """
WITH split_lines AS (
    SELECT file_id, line_no,
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS f
    FROM note_lines
), words AS (
    SELECT file_id, line_no, generate_subscripts(f, 1) AS word_pos, unnest(f) AS word FROM split_lines
), counted AS (
    SELECT word, count(*) AS counts FROM words GROUP BY word
)"""

WORD_COUNT_SQL = _WORDS + "\nSELECT word, counts, row_number() OVER (ORDER BY counts DESC, word) AS pos FROM counted"

WORD_COUNT_SQL_VIEW_SQL = _WORDS + "\nSELECT word AS value, counts FROM counted ORDER BY counts DESC, value"

WORD_COUNT_TEXT_OUTPUT_SQL = _WORDS + "\nSELECT '(' || word || ',' || CAST(counts AS VARCHAR) || ')' AS value FROM counted"

EXPLODE_WORDS_SQL = _WORDS + "\nSELECT file_id, line_no, CAST(word_pos AS BIGINT) AS word_pos, word FROM words"

WORD_FILE_FREQUENCY_SQL = _WORDS + "\nSELECT word, count(DISTINCT file_id) AS files, count(*) AS counts FROM words GROUP BY word"

TOP_WORDS_PER_FILE_SQL = (
    _WORDS
    + """
, per_file AS (SELECT file_id, word, count(*) AS counts FROM words GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY counts DESC, word) AS pos FROM per_file)
SELECT file_id, word, counts, pos FROM r WHERE pos <= 5
"""
)
