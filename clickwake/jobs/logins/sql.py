"""DuckDB SQL equivalents of the login queries."""

from clickwake.jobs.sql_parts import DISTINCT_ORDER_EVENTS, windowed_sql

_LOGINS = "(SELECT * FROM login_events WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)"
_USER_EVENT_TIME_WINDOW = (
    "WINDOW own AS (PARTITION BY user_id ORDER BY ts_ms, login_id)"
)


def _after_two_failures_sql(event_type: str) -> str:
    return f"""(
        SELECT * FROM (SELECT user_id, lag(l, 2) OVER own AS a, lag(l) OVER own AS b, l AS c
                       FROM {_LOGINS} l {_USER_EVENT_TIME_WINDOW})
        WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = '{event_type}')"""


_ALERTS = _after_two_failures_sql("fail")

SUCCESS_AFTER_FAILURES = f"""
SELECT user_id, a.login_id AS first_login_id, b.login_id AS second_login_id,
       c.login_id AS success_login_id, a.ts_ms AS first_ts_ms, c.ts_ms AS success_ts_ms,
       c.ip_address AS success_ip
FROM {_after_two_failures_sql("success")}
"""

FAILURE_ALERTS = f"""
SELECT user_id, a.login_id AS first_login_id, a.ts_ms AS first_ts_ms,
       b.login_id AS second_login_id, b.ts_ms AS second_ts_ms,
       c.login_id AS third_login_id, c.ts_ms AS third_ts_ms
FROM {_ALERTS}
"""

FAILURE_RUNS = f"""
WITH numbered AS (SELECT *, row_number() OVER own AS attempt_no FROM {_LOGINS} {_USER_EVENT_TIME_WINDOW}),
failures AS (
    SELECT *, attempt_no - row_number() OVER own AS run
    FROM numbered WHERE event_type = 'fail' {_USER_EVENT_TIME_WINDOW})
SELECT user_id, arg_min(login_id, attempt_no) AS first_login_id, min(ts_ms) AS first_ts_ms,
       max(ts_ms) AS last_ts_ms, count(*) AS failure_count, count(*) - 2 AS alert_count
FROM failures
GROUP BY user_id, run
HAVING count(*) >= 3
"""

ARRIVAL_ORDER_ALERTS = """
SELECT login_id, user_id, ip_address, received_ms
FROM login_events
WHERE user_id IS NOT NULL
QUALIFY 3 = count(*) FILTER (event_type = 'fail')
    OVER (PARTITION BY user_id ORDER BY received_ms, login_id ROWS 2 PRECEDING)
"""

ATTACK_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, unnest([a.ip_address, b.ip_address, c.ip_address]) AS ip_address
    FROM {_ALERTS}),
labels (user_id, cluster_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION
    SELECT links.user_id, least_label
    FROM (SELECT ip_address, min(cluster_id) AS least_label
          FROM labels JOIN links USING (user_id) GROUP BY ip_address)
    JOIN links USING (ip_address)
    WHERE least_label < links.user_id),
members AS (SELECT user_id, min(cluster_id) AS cluster_id FROM labels GROUP BY user_id),
sizes AS (
    SELECT cluster_id, count(DISTINCT user_id) AS user_count,
           count(DISTINCT ip_address) AS address_count
    FROM members JOIN links USING (user_id)
    GROUP BY cluster_id)
SELECT * FROM members JOIN sizes USING (cluster_id)
"""

SUSPICIOUS_ORDERS = f"""
SELECT event_id AS create_event_id, order_id, user_id, count(*) AS alert_count,
       max(c.ts_ms) AS last_alert_ms
FROM {DISTINCT_ORDER_EVENTS} o JOIN {_ALERTS} USING (user_id)
WHERE o.event_type = 'create' AND o.ts_ms - c.ts_ms BETWEEN 0 AND 899999
GROUP BY ALL
"""

_WINDOWED_VIEWS = windowed_sql("page_views", 5000, 5000, "user_id")
_WINDOWED_LOGINS = windowed_sql("login_events", 5000, 5000, "user_id")

VIEW_LOGIN_PAIRS = f"""
SELECT user_id, window_start_ms, view_id, url, v.ts_ms AS view_ts_ms,
       login_id, event_type, l.ts_ms AS login_ts_ms
FROM {_WINDOWED_VIEWS} v JOIN {_WINDOWED_LOGINS} l USING (user_id, window_start_ms)
"""

VIEW_AND_LOGIN_TIMES = f"""
SELECT user_id, window_start_ms, coalesce(v.times, []) AS view_times,
       coalesce(l.times, []) AS login_times
FROM (SELECT user_id, window_start_ms, list(ts_ms ORDER BY ts_ms) AS times
      FROM {_WINDOWED_VIEWS} GROUP BY ALL) v
FULL JOIN (SELECT user_id, window_start_ms, list(ts_ms ORDER BY ts_ms) AS times
           FROM {_WINDOWED_LOGINS} GROUP BY ALL) l USING (user_id, window_start_ms)
"""
