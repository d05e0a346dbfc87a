"""DuckDB SQL that states what each traffic job returns, by pairwise joins and full grids."""

from lumenlog.plans.access_sql import LINES_CTE, RULES_CTE, UNKNOWN_LABEL

_WITH = f"WITH {RULES_CTE.strip()},\n{LINES_CTE.strip()},\ntimed AS (SELECT * FROM located WHERE event_time IS NOT NULL)"

PROVINCE_USER_ACTIVITY_SQL = f"""{_WITH},
people AS (SELECT coalesce(city, '{UNKNOWN_LABEL}') AS province, count(*) AS users FROM user_rows GROUP BY 1),
hits AS (SELECT province, count(*) AS hits FROM located GROUP BY 1)
SELECT province, coalesce(users, 0) AS users, coalesce(hits, 0) AS hits, coalesce(hits, 0) / users AS hits_per_user
FROM people FULL JOIN hits USING (province)
"""

PROVINCE_REFERER_SESSIONS_SQL = f"""{_WITH},
gaps AS (
    SELECT *, lag(event_time) OVER (PARTITION BY ip_num ORDER BY event_time, seq_no) AS before,
           regexp_extract(referer, '^(?s:.*?)://([^/]*)', 1) AS referer_host
    FROM timed
)
SELECT province, referer_host, count(*) AS sessions FROM gaps
WHERE (before IS NULL OR event_time - before > INTERVAL 30 MINUTE) AND referer_host <> '' AND referer_host <> host
GROUP BY ALL
"""

IP_REQUEST_PEAKS_SQL = f"""{_WITH},
starts AS (
    SELECT ip_num, event_time, count(*) OVER (
        PARTITION BY ip_num ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS n
    FROM timed
)
SELECT ip_num, count(*) AS hits, max(n) AS peak_hits, arg_min(event_time, (-n, event_time)) AS peak_start
FROM starts GROUP BY ip_num
"""

PROVINCE_TRAFFIC_ANOMALIES_SQL = f"""{_WITH},
hours AS (
    SELECT unnest(generate_series(min(date_trunc('day', event_time)), max(date_trunc('day', event_time)) + INTERVAL 23 HOUR,
                                  INTERVAL 1 HOUR)) AS hour FROM timed
),
hits AS (SELECT province, date_trunc('hour', event_time) AS hour, count(*) AS hits FROM timed GROUP BY ALL),
grid AS (
    SELECT p.province, h.hour, coalesce(x.hits, 0) AS hits
    FROM (SELECT DISTINCT province FROM timed) p CROSS JOIN hours h LEFT JOIN hits x ON x.province = p.province AND x.hour = h.hour
),
usual AS (
    SELECT *, avg(hits) OVER w AS expected, greatest(stddev_pop(hits) OVER w, 1) AS spread
    FROM grid WINDOW w AS (PARTITION BY province, hour(hour))
)
SELECT province, hour, hits, expected, round((hits - expected) / spread, 6) AS score FROM usual
WHERE abs(round((hits - expected) / spread, 6)) >= 3
"""

DELIVERY_DELAYS_SQL = f"""{_WITH},
lines AS (SELECT seq_no, event_time FROM line_parsed),
deliveries AS (
    SELECT 'visit_log' AS source, visit_id AS id, received_at, visited_at AS happened FROM visit_log
    UNION ALL
    SELECT 'access_lines', seq_no, received_at, event_time FROM access_lines JOIN lines USING (seq_no)
),
days AS (
    SELECT source, CAST(received_at AS DATE) AS arrival_day, id, count(*) AS n, min(epoch_us(received_at) - epoch_us(happened)) AS delay
    FROM deliveries GROUP BY ALL
)
SELECT source, arrival_day, CAST(sum(n) AS BIGINT) AS deliveries, CAST(sum(n) - count(*) AS BIGINT) AS replays,
       count(*) - count(delay) AS untimed, count(*) FILTER (delay > 7200000000) AS late,
       CAST(floor(list_sort(list(delay) FILTER (delay IS NOT NULL))[(99 * count(delay) + 99) // 100] / 1e6) AS BIGINT) AS p99_delay_s
FROM days GROUP BY ALL
"""
