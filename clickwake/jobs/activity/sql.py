"""DuckDB reference queries for per-user metrics and follow-ups."""

from clickwake.jobs.sql_parts import VIEW_ARRIVAL_ORDER

_USER_VIEWS = (
    "(SELECT * FROM page_views WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)"
)


def _followups_sql(time_col: str) -> str:
    return f"""
        SELECT 'arrival' AS kind, view_id, {time_col} AS at_ms FROM page_views WHERE {time_col} IS NOT NULL
        UNION ALL
        SELECT DISTINCT 'followup', NULL, {time_col} + 10000 FROM page_views WHERE {time_col} IS NOT NULL"""


EVENT_TIME_FOLLOWUPS = _followups_sql("ts_ms")

ARRIVAL_TIME_FOLLOWUPS = _followups_sql("received_ms")

RUNNING_TIME_EXTREMES = f"""
SELECT view_id, user_id, first_value(url) OVER so_far AS first_url,
       min(ts_ms) OVER so_far AS min_ts_ms, max(ts_ms) OVER so_far AS max_ts_ms
FROM {_USER_VIEWS}
WINDOW so_far AS (PARTITION BY user_id {VIEW_ARRIVAL_ORDER})
"""

RUNNING_LEADER = f"""
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY user_id {VIEW_ARRIVAL_ORDER}) AS user_count
    FROM page_views WHERE user_id IS NOT NULL),
best AS (SELECT *, max(user_count) OVER ({VIEW_ARRIVAL_ORDER}) AS leader_count FROM counted)
SELECT view_id, user_id, user_count,
       last_value(if(user_count = leader_count, user_id, NULL) IGNORE NULLS) OVER ({VIEW_ARRIVAL_ORDER})
           AS leader_id,
       leader_count
FROM best
"""

FIFTH_VIEW_MEANS = f"""
SELECT user_id, row_number() OVER so_far AS view_no, view_id,
       (sum(ts_ms) OVER so_far // view_no)::BIGINT AS mean_ts_ms
FROM {_USER_VIEWS}
WINDOW so_far AS (PARTITION BY user_id {VIEW_ARRIVAL_ORDER})
QUALIFY view_no % 5 = 0
"""

PERIODIC_TOTALS = f"""
WITH RECURSIVE times AS (
    SELECT DISTINCT user_id, ts_ms,
           count(*) OVER (own RANGE BETWEEN UNBOUNDED PRECEDING AND 10000 FOLLOWING) AS view_count,
           min(ts_ms) OVER (own RANGE BETWEEN 10001 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ms
    FROM {_USER_VIEWS}
    WINDOW own AS (PARTITION BY user_id ORDER BY ts_ms)),
schedulers AS (
    SELECT * FROM times QUALIFY ts_ms = min(ts_ms) OVER (PARTITION BY user_id)
    UNION ALL
    SELECT t.* FROM schedulers s JOIN times t ON t.user_id = s.user_id AND t.ts_ms = s.next_ms)
SELECT user_id, ts_ms + 10000 AS report_ms, view_count FROM schedulers
"""

USER_VIEW_COUNTS = """
SELECT user_id, count(*) AS view_count,
       row_number() OVER (ORDER BY count(*) DESC, max((received_ms, view_id)) DESC) = 1 AS is_leader
FROM page_views
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

USER_TIME_EXTREMES = f"""
SELECT user_id, first(url {VIEW_ARRIVAL_ORDER}) AS first_url,
       min(ts_ms) AS min_ts_ms, first(url ORDER BY ts_ms, received_ms, view_id) AS min_url,
       max(ts_ms) AS max_ts_ms, first(url ORDER BY ts_ms DESC, received_ms, view_id) AS max_url
FROM {_USER_VIEWS}
GROUP BY user_id
"""
