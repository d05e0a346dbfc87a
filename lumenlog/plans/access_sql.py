r"""DuckDB SQL that states what each access-log job returns.

Written independently of the Spark plans: overlapping rules are found by a
pairwise join, and addresses are located with a plain ``BETWEEN`` join.
Splitting follows the same rule as everywhere (trailing empty fields
dropped, an empty line is one empty field).
"""

UNKNOWN_LABEL = "未知"  # label for an address no rule contains ("unknown")


def _split(col: str, sep: str) -> str:
    return (
        f"(CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, '{sep}'), '{sep}') END)"
    )


_IP_NUM = r"""(CASE WHEN regexp_full_match(ip, '[0-9]+(\.[0-9]+)*\.*')
    THEN list_reduce(list_transform(string_split(rtrim(ip, '.'), '.'), lambda x: CAST(x AS BIGINT)),
                     lambda a, b: (a << 8) | b) END)"""

_EVENT_TIME = r"""(CASE WHEN regexp_full_match(f[1], '[0-9]{17}') THEN try_strptime(
    substr(f[1], 1, 4) || '-' || substr(f[1], 5, 2) || '-' || substr(f[1], 7, 2) || ' ' ||
    substr(f[1], 9, 2) || ':' || substr(f[1], 11, 2) || ':' || substr(f[1], 13, 2) || '.' || substr(f[1], 15, 3),
    '%Y-%m-%d %H:%M:%S.%g') END)"""

RULES_CTE = f"""
rule_fields AS (SELECT line, {_split('line', '|')} AS f FROM ip_rules),
rule_parsed AS (
    SELECT line, len(f) AS n,
           CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS s,
           CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS e,
           f[7] AS province
    FROM rule_fields
),
rule_checked AS (
    SELECT *, CASE WHEN n < 7 THEN 'short' WHEN s IS NULL OR e IS NULL THEN 'not_number'
                   WHEN s > e THEN 'reversed' END AS reason
    FROM rule_parsed
),
triples AS (SELECT DISTINCT s, e, province FROM rule_checked WHERE reason IS NULL),
overlapping AS (
    SELECT DISTINCT a.s, a.e, a.province FROM triples a JOIN triples b
      ON a.s <= b.e AND b.s <= a.e AND NOT (a.s = b.s AND a.e = b.e AND a.province = b.province)
),
valid AS (
    SELECT t.* FROM triples t ANTI JOIN overlapping o ON t.s = o.s AND t.e = o.e AND t.province = o.province
)"""

LINES_CTE = f"""
distinct_lines AS (SELECT DISTINCT ON (seq_no) seq_no, line, received_at FROM access_lines),
line_fields AS (SELECT seq_no, line, received_at, {_split('line', '|')} AS f FROM distinct_lines),
line_parsed AS (
    SELECT seq_no, line, received_at, f, len(f) AS n, f[2] AS ip, f[3] AS host, f[4] AS path,
           f[5] AS agent, f[6] AS referer, {_EVENT_TIME} AS event_time
    FROM line_fields
),
line_ip AS (SELECT *, {_IP_NUM} AS ip_num FROM line_parsed),
accepted AS (SELECT * FROM line_ip WHERE n >= 2 AND ip_num IS NOT NULL),
located AS (
    SELECT a.*, coalesce(v.province, '{UNKNOWN_LABEL}') AS province
    FROM accepted a LEFT JOIN valid v ON a.ip_num BETWEEN v.s AND v.e
)"""

_WITH = "WITH " + RULES_CTE.strip() + ",\n" + LINES_CTE.strip() + "\n"

LOAD_IP_RULES_SQL = "WITH " + RULES_CTE.strip() + "\nSELECT s AS start_num, e AS end_num, province FROM valid"

REJECTED_IP_RULES_SQL = (
    "WITH "
    + RULES_CTE.strip()
    + """
SELECT DISTINCT line, reason FROM rule_checked WHERE reason IS NOT NULL
UNION
SELECT DISTINCT r.line, 'overlap' FROM rule_checked r JOIN overlapping o
  ON r.reason IS NULL AND r.s = o.s AND r.e = o.e AND r.province = o.province
"""
)

IP_RULES_MERGE_ADJACENT_SQL = (
    "WITH "
    + RULES_CTE.strip()
    + """,
ordered AS (
    SELECT *, CASE WHEN lag(e) OVER (ORDER BY s) + 1 = s AND lag(province) OVER (ORDER BY s) = province
                   THEN 0 ELSE 1 END AS opens
    FROM valid
),
runs AS (SELECT *, sum(opens) OVER (ORDER BY s) AS run FROM ordered)
SELECT min(s) AS start_num, max(e) AS end_num, any_value(province) AS province, count(*) AS rules
FROM runs GROUP BY run
"""
)

PARSE_ACCESS_LINE_SQL = f"""
WITH line_fields AS (SELECT seq_no, {_split('line', '|')} AS f FROM access_lines),
p AS (SELECT seq_no, f, f[2] AS ip FROM line_fields)
SELECT seq_no, {_EVENT_TIME} AS event_time, ip, {_IP_NUM} AS ip_num,
       f[3] AS host, f[4] AS path, f[5] AS agent, f[6] AS referer
FROM p
"""

IP_TO_NUMBER_SQL = _WITH + "SELECT seq_no, ip, ip_num FROM line_ip"

ACCESS_LINE_REJECTS_SQL = (
    _WITH
    + """
SELECT CASE WHEN n < 2 THEN 'no_ip_field' ELSE 'bad_ip' END AS reason, count(*) AS lines
FROM line_ip WHERE n < 2 OR ip_num IS NULL GROUP BY 1
"""
)

IP_RANGE_LOOKUP_SQL = _WITH + "SELECT seq_no, ip, ip_num, province FROM located"

PROVINCE_HIT_COUNTS_SQL = _WITH + "SELECT province, count(*) AS cnt FROM located GROUP BY province"

UNKNOWN_IP_BLOCKS_SQL = (
    _WITH
    + f"""
SELECT ip_num >> 16 AS block, count(*) AS hits, count(DISTINCT ip_num) AS ips
FROM located WHERE province = '{UNKNOWN_LABEL}' GROUP BY 1
"""
)

PROVINCE_DISTINCT_IPS_SQL = (
    _WITH + "SELECT province, count(*) AS hits, count(DISTINCT ip_num) AS ips FROM located GROUP BY province"
)

PROVINCE_TOP_IPS_SQL = (
    _WITH
    + """
, c AS (SELECT province, ip_num, count(*) AS hits FROM located GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY hits DESC, ip_num) AS pos FROM c)
SELECT province, ip_num, hits, pos FROM r WHERE pos <= 10
"""
)

PROVINCE_TOP_PATHS_SQL = (
    _WITH
    + """
, c AS (SELECT province, path, count(*) AS hits FROM located WHERE path IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY hits DESC, path) AS pos FROM c)
SELECT province, path, hits, pos FROM r WHERE pos <= 5
"""
)

PROVINCE_HOURLY_HITS_SQL = (
    _WITH
    + """
SELECT province, date_trunc('hour', event_time) AS hour, count(*) AS hits
FROM located WHERE event_time IS NOT NULL GROUP BY ALL
"""
)

IP_SESSIONS_SQL = (
    _WITH
    + """
, ev AS (SELECT ip_num, event_time FROM accepted WHERE event_time IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
    FROM ev WINDOW w AS (PARTITION BY ip_num ORDER BY event_time)
),
s AS (SELECT *, sum(opens) OVER (PARTITION BY ip_num ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip_num, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits
FROM s GROUP BY ip_num, sid
"""
)

ACCESS_LOG_CURATE_SQL = (
    _WITH
    + """
SELECT seq_no, event_time, CAST(event_time AS DATE) AS day, ip, ip_num, province, host, path, agent, referer
FROM located WHERE event_time IS NOT NULL
"""
)

PROVINCE_DAILY_COUNTS_SQL = (
    _WITH
    + """
SELECT province, CAST(event_time AS DATE) AS day, count(*) AS hits
FROM located WHERE event_time IS NOT NULL GROUP BY ALL
"""
)

IP_RULES_GAPS_SQL = (
    "WITH "
    + RULES_CTE.strip()
    + """,
paired AS (SELECT s, e, lag(e) OVER (ORDER BY s) AS prev_e FROM valid),
gaps AS (
    SELECT coalesce(prev_e + 1, 0) AS start_num, s - 1 AS end_num FROM paired WHERE s > coalesce(prev_e + 1, 0)
    UNION ALL
    SELECT coalesce(max(e) + 1, 0), 4294967295 FROM valid HAVING coalesce(max(e) + 1, 0) <= 4294967295
)
SELECT start_num, end_num, end_num - start_num + 1 AS size FROM gaps
"""
)
