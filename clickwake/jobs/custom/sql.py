"""DuckDB reference queries for the custom function examples."""

from clickwake.jobs.sql_parts import windowed_sql

_USER_VIEWS = (
    "(SELECT * FROM page_views WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)"
)

SITE_SECTIONS = """
SELECT view_id, user_id, regexp_extract(url, '^/([^/?]+)', 1) AS site_section
FROM page_views
WHERE site_section <> ''
"""

QUERY_PARAMETERS = """
WITH queries AS (
    SELECT view_id, [piece FOR piece IN string_split(url[instr(url, '?') + 1:], '&') IF piece <> '']
               AS pieces
    FROM page_views WHERE contains(url, '?'))
SELECT view_id, param_no, string_split(piece, '=')[1] AS param_name,
       if(contains(piece, '='), piece[instr(piece, '=') + 1:], NULL) AS param_value
FROM (SELECT view_id, generate_subscripts(pieces, 1)::INTEGER AS param_no, unnest(pieces) AS piece
      FROM queries)
"""

URL_VIEWS_PER_VISITOR = f"""
SELECT url, window_start_ms, count(*) AS view_count, count(DISTINCT user_id) AS visitor_count,
       view_count // visitor_count AS whole_ratio
FROM {windowed_sql("page_views", 10000, 10000, "url", "user_id")}
GROUP BY url, window_start_ms
"""

LONGEST_PAUSES = f"""
SELECT user_id, window_start_ms, count(*) AS view_count,
       first(url ORDER BY ts_ms, view_id) AS first_url,
       last(url ORDER BY ts_ms, view_id) AS last_url,
       greatest(max(pause_ms), window_start_ms + 10000 - max(ts_ms)) AS longest_pause_ms
FROM (SELECT *, ts_ms - lag(ts_ms, 1, window_start_ms)
                    OVER (PARTITION BY user_id, window_start_ms ORDER BY ts_ms) AS pause_ms
      FROM {windowed_sql("page_views", 10000, 10000, "user_id")})
GROUP BY user_id, window_start_ms
"""

VIEWS_WITH_LOGIN = f"""
WITH logins AS (
    SELECT * FROM login_events WHERE event_type = 'success' AND ts_ms IS NOT NULL
    QUALIFY login_id = max(login_id) OVER (PARTITION BY user_id, ts_ms)),
stamped AS (
    SELECT view_id, v.user_id, v.ts_ms, login_id, ip_address, v.ts_ms - l.ts_ms < 900000 AS is_live
    FROM {_USER_VIEWS} v ASOF LEFT JOIN logins l ON v.user_id = l.user_id AND v.ts_ms >= l.ts_ms)
SELECT view_id, user_id, if(is_live, login_id, NULL) AS login_id,
       if(is_live, ip_address, NULL) AS ip_address,
       if(is_live, row_number() OVER (PARTITION BY stamped.login_id ORDER BY ts_ms, view_id), NULL)
           AS view_no
FROM stamped
"""

EXPIRED_VISITS = f"""
WITH marked AS (
    SELECT *, (ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) < 10000) IS NOT TRUE
               AS starts_visit
    FROM {_USER_VIEWS})
SELECT user_id, min(ts_ms) AS first_ts_ms, max(ts_ms) + 10000 AS expired_ms, count(*) AS view_count,
       count(DISTINCT url) AS url_count
FROM (SELECT *, sum(starts_visit::INTEGER) OVER (PARTITION BY user_id ORDER BY ts_ms) AS visit_no
      FROM marked)
GROUP BY user_id, visit_no
"""

LOGIN_STATS_BY_IP = f"""
SELECT ip_address, window_start_ms, window_end_ms, count(*) AS attempt_count,
       count(*) FILTER (event_type = 'fail') AS fail_count, count(DISTINCT user_id) AS user_count
FROM {windowed_sql("login_events", 10000, 2000, "ip_address")}
GROUP BY ALL
"""

RELOAD_COUNTS = f"""
WITH marked AS (
    SELECT *, url = lag(url) OVER in_order AS reloads,
           window_start_ms = lag(window_start_ms) OVER in_order AS same_window
    FROM {windowed_sql("page_views", 5000, 5000, "user_id", "url")}
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, view_id)
)
SELECT user_id, window_start_ms, count(*) AS view_count,
       count(*) FILTER (reloads AND same_window) AS reload_count,
       (sum(count(*)) OVER so_far)::BIGINT AS total_views,
       (sum(count(*) FILTER (reloads)) OVER so_far)::BIGINT AS total_reloads
FROM marked
GROUP BY user_id, window_start_ms
WINDOW so_far AS (PARTITION BY user_id ORDER BY window_start_ms)
"""

LATEST_ORDER_EVENTS = """
SELECT order_id, event_id, event_type, ts_ms
FROM order_events
WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, event_id DESC) = 1
"""
