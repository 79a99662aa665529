"""DuckDB SQL queries for the traffic metrics."""

from clickwake.jobs.ingest.sql import TOPIC_MESSAGES
from clickwake.jobs.sql_parts import parsed_sql, well_formed_sql, windowed_sql


def _window_counts_sql(
    key: str, size_ms: int, slide_ms: int, source: str = "page_views"
) -> str:
    return f"""
        SELECT {key}, window_start_ms, window_end_ms, count(*) AS view_count
        FROM {windowed_sql(source, size_ms, slide_ms, key)}
        GROUP BY ALL"""


def _top_two_urls_sql(source: str) -> str:
    return f"""
        SELECT window_start_ms, window_end_ms,
               (row_number() OVER (PARTITION BY window_start_ms ORDER BY view_count DESC, url))
                   ::INTEGER AS place,
               url, view_count
        FROM ({_window_counts_sql("url", 10000, 5000, source)})
        QUALIFY place <= 2"""


USER_WINDOW_COUNTS = _window_counts_sql("user_id", 5000, 5000)

URL_BUCKET_COUNTS = _window_counts_sql("url", 10000, 10000)

URL_SLIDING_COUNTS = _window_counts_sql("url", 10000, 5000)

TOP_URLS = _top_two_urls_sql("page_views")

LEADERBOARD = f"""
WITH ranked AS ({TOP_URLS})
SELECT a.window_start_ms, a.window_end_ms, a.url AS first_url, a.view_count AS first_count,
       b.url AS second_url, b.view_count AS second_count
FROM ranked a LEFT JOIN ranked b ON a.window_start_ms = b.window_start_ms AND b.place = 2
WHERE a.place = 1
"""

TOPIC_CLICKS = well_formed_sql(
    parsed_sql(
        f"(SELECT *, message AS line FROM ({TOPIC_MESSAGES}))", "','", "user_id", "url"
    )
)

SERVED_LEADERBOARD = (
    f"SELECT * EXCLUDE (window_end_ms) FROM ({_top_two_urls_sql(TOPIC_CLICKS)})"
)

UNIQUE_VISITORS = f"""
SELECT window_start_ms, window_end_ms, count(DISTINCT user_id) AS visitor_count
FROM {windowed_sql("page_views", 10000, 10000, "user_id")}
GROUP BY ALL
"""

VIEWS_PER_VISITOR = f"""
SELECT window_start_ms, window_end_ms, count(*) AS view_count,
       count(DISTINCT user_id) AS visitor_count,
       view_count // visitor_count AS whole_ratio, view_count / visitor_count AS true_ratio
FROM {windowed_sql("page_views", 10000, 2000, "user_id")}
GROUP BY window_start_ms, window_end_ms
"""

EARLY_URL_COUNTS = f"""
SELECT url, window_start_ms, tick_ms, count(*) AS view_count,
       tick_ms = window_start_ms + 9999 AS is_final
FROM (SELECT *, window_start_ms + unnest(list_append(range(0, 10000, 1000), 9999)) AS tick_ms
      FROM {windowed_sql("page_views", 10000, 10000, "url")})
WHERE ts_ms <= tick_ms
GROUP BY url, window_start_ms, tick_ms
"""

TRAFFIC_OVERVIEW = f"""
WITH leaders AS (
    SELECT window_start_ms, url AS top_url, view_count AS top_url_count
    FROM ({URL_BUCKET_COUNTS})
    QUALIFY row_number() OVER (PARTITION BY window_start_ms ORDER BY view_count DESC, url) = 1),
totals AS (
    SELECT window_start_ms, count(*) AS view_count, count(*) - count(user_id) AS anonymous_count,
           count(DISTINCT user_id) AS visitor_count, count(DISTINCT url) AS url_count,
           count(user_id) / nullif(visitor_count, 0) AS views_per_visitor
    FROM {windowed_sql("page_views", 10000, 10000)}
    GROUP BY window_start_ms)
SELECT * FROM totals LEFT JOIN leaders USING (window_start_ms)
"""

RETURNING_VISITORS = f"""
SELECT window_start_ms, count(*) FILTER (is_new) AS new_count,
       count(*) FILTER (NOT is_new) AS returning_count,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY window_start_ms))::BIGINT AS known_count
FROM (SELECT *, window_start_ms = min(window_start_ms) OVER (PARTITION BY user_id) AS is_new
      FROM ({_window_counts_sql("user_id", 10000, 10000)}))
GROUP BY window_start_ms
"""

LANDING_PAGES = """
WITH marked AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, view_id)
                       >= 1800000, true) AS begins
    FROM page_views WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts_ms, view_id) AS visit_no
    FROM marked
), visits AS (
    SELECT user_id, any_value(url) FILTER (begins) AS landing_url, count(*) AS n,
           min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
    FROM numbered GROUP BY user_id, visit_no
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM order_events o
                      WHERE o.event_type = 'create' AND o.user_id = visits.user_id
                        AND o.ts_ms >= first_ms AND o.ts_ms < last_ms + 1800000) AS converts
    FROM visits
)
SELECT landing_url, count(*) AS visit_count, count(*) FILTER (n = 1) AS bounce_count,
       count(*) FILTER (converts) AS converted_count, sum(n)::BIGINT AS view_count,
       avg(last_ms - first_ms) AS mean_duration_ms
FROM judged GROUP BY landing_url
"""
