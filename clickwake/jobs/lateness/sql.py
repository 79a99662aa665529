"""DuckDB SQL equivalents of the lateness queries."""

from clickwake.jobs.sql_parts import (
    PRECEDING_ROWS_FRAME,
    LINE_ARRIVAL_ORDER,
    PARSED_CLICKS,
    VIEW_ARRIVAL_ORDER,
    floor_sql,
    well_formed_sql,
)


def _replay_sql(source: str, arrival_order: str) -> str:
    return f"""(
        SELECT *, {floor_sql("ts_ms", 10000)} AS window_start_ms,
               max(ts_ms) OVER ({arrival_order} {PRECEDING_ROWS_FRAME}) AS newest_ms
        FROM {source} WHERE ts_ms IS NOT NULL)"""


_VIEWS = _replay_sql("page_views", VIEW_ARRIVAL_ORDER)
_WEB_CLICKS = _replay_sql(
    well_formed_sql(PARSED_CLICKS, "feed = 'web'"), LINE_ARRIVAL_ORDER
)
_EDGE_CLICKS = f"""(
    SELECT *, newest_ms - 2001 AS watermark_ms,
           CASE WHEN watermark_ms >= window_start_ms + 69999 THEN 'too_late'
                WHEN watermark_ms >= window_start_ms + 9999 THEN 'late'
                ELSE 'on_time' END AS lateness
    FROM {_replay_sql(well_formed_sql(PARSED_CLICKS, "feed = 'edge'"), LINE_ARRIVAL_ORDER)})"""

LATENESS_AUDIT = f"""
SELECT view_id, ts_ms,
       max(ts_ms) OVER earlier - 5001 AS bounded_wm_ms,
       coalesce(ts_ms <= bounded_wm_ms, false) AS bounded_late,
       max(ts_ms) OVER earlier - 1 AS ordered_wm_ms,
       coalesce(ts_ms <= ordered_wm_ms, false) AS ordered_late,
       max(if(user_id = 'monitor', ts_ms, NULL)) OVER earlier - 1 AS marker_wm_ms,
       coalesce(ts_ms <= marker_wm_ms, false) AS marker_late
FROM page_views
WHERE ts_ms IS NOT NULL
WINDOW earlier AS ({VIEW_ARRIVAL_ORDER} {PRECEDING_ROWS_FRAME})
"""

FEED_WATERMARKS = f"""
SELECT line_id, feed, ts_ms,
       max(if(feed = 'web', ts_ms, NULL)) OVER earlier - 1 AS web_wm_ms,
       max(if(feed = 'app', ts_ms, NULL)) OVER earlier - 1 AS app_wm_ms,
       CASE WHEN web_wm_ms <= app_wm_ms THEN web_wm_ms
            WHEN web_wm_ms > app_wm_ms THEN app_wm_ms END AS merged_wm_ms
FROM {well_formed_sql(PARSED_CLICKS, "feed IN ('web', 'app')")}
WINDOW earlier AS ({LINE_ARRIVAL_ORDER} {PRECEDING_ROWS_FRAME})
"""

DROPS_BY_WATERMARK_DELAY = " UNION ALL ".join(
    f"""
    SELECT {delay}::BIGINT AS delay_ms, count(*) AS view_count,
           count(*) FILTER (is_dropped) AS dropped_count,
           dropped_count / nullif(view_count, 0) AS dropped_share,
           count(DISTINCT window_start_ms) FILTER (is_dropped) AS window_count
    FROM (SELECT *, newest_ms >= window_start_ms + 10000 + {delay} AS is_dropped FROM {_VIEWS})"""
    for delay in (0, 2000, 5000, 62000)
)

WINDOW_FIRINGS = f"""
WITH clicks AS {_EDGE_CLICKS}
SELECT url, window_start_ms, 'close' AS firing, NULL::BIGINT AS line_id, count(*) AS view_count
FROM clicks WHERE lateness = 'on_time' GROUP BY url, window_start_ms
UNION ALL
SELECT url, window_start_ms, 'late', line_id,
       count(*) OVER (PARTITION BY url, window_start_ms {LINE_ARRIVAL_ORDER})
FROM clicks WHERE lateness <> 'too_late' QUALIFY lateness = 'late'
"""

TOO_LATE_CLICKS = f"""
SELECT line_id, user_id, url, ts_ms, window_start_ms, watermark_ms
FROM {_EDGE_CLICKS} WHERE lateness = 'too_late'
"""

COUNTS_BY_LATENESS = f"""
SELECT url, window_start_ms, count(*) FILTER (lateness = 'on_time') AS on_time_count,
       count(*) FILTER (lateness = 'late') AS late_count,
       count(*) FILTER (lateness = 'too_late') AS too_late_count,
       on_time_count + late_count AS view_count
FROM {_EDGE_CLICKS}
GROUP BY url, window_start_ms
"""

WINDOW_CLOSINGS = f"""
WITH clicks AS {_WEB_CLICKS},
counts AS (
    SELECT user_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
           count(*) AS view_count
    FROM clicks
    WHERE newest_ms IS NULL OR newest_ms - 5001 < window_start_ms + 9999
    GROUP BY user_id, window_start_ms),
advances AS (
    SELECT ts_ms - 5001 AS closing_watermark_ms
    FROM clicks WHERE newest_ms IS NULL OR ts_ms > newest_ms)
SELECT * FROM counts ASOF LEFT JOIN advances ON window_end_ms - 1 <= closing_watermark_ms
"""

REPAIRED_COUNTS = f"""
SELECT url, window_start_ms, count(*) FILTER (is_too_late IS NOT TRUE) AS published_count,
       count(*) FILTER (is_too_late) AS added_count, count(*) AS view_count
FROM (SELECT *, newest_ms >= window_start_ms + 72000 AS is_too_late FROM {_VIEWS})
WHERE url IS NOT NULL
GROUP BY url, window_start_ms
"""
