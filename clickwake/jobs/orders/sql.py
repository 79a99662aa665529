"""DuckDB SQL equivalents of the order queries."""

from clickwake.jobs.sql_parts import DISTINCT_ORDER_EVENTS, ORDER_OUTCOMES

UNPAID_ORDERS = f"""
SELECT create_event_id, order_id, user_id, create_ts_ms + 900000 AS deadline_ms,
       pay_ts_ms AS late_pay_ts_ms
FROM {ORDER_OUTCOMES}
WHERE NOT is_paid
"""

ORDER_DECISIONS = f"""
SELECT create_event_id, order_id, user_id, create_ts_ms, if(is_paid, 'paid', 'timeout') AS outcome,
       if(is_paid, pay_event_id, NULL) AS pay_event_id,
       if(is_paid, pay_ts_ms, create_ts_ms + 900000) AS decided_ms
FROM {ORDER_OUTCOMES}
"""

ORDER_VIEW_PAIRS = f"""
SELECT event_id, order_id, user_id, o.ts_ms AS order_ts_ms, view_id, url, v.ts_ms AS view_ts_ms
FROM {DISTINCT_ORDER_EVENTS} o JOIN page_views v USING (user_id)
WHERE event_type = 'create' AND v.ts_ms - o.ts_ms BETWEEN -5000 AND 10000
"""

CONVERSION_BY_PAGE = f"""
SELECT url, count(*) AS pair_count, count(DISTINCT create_event_id) AS order_count,
       count(DISTINCT create_event_id) FILTER (is_paid) AS paid_count,
       paid_count / order_count AS paid_share
FROM {ORDER_OUTCOMES} JOIN page_views USING (user_id)
WHERE url IS NOT NULL AND ts_ms - create_ts_ms BETWEEN -5000 AND 10000
GROUP BY url
"""

RISK_EXAMPLES = f"""
SELECT create_event_id, NOT is_paid AS timed_out,
       (SELECT count(*) FROM page_views v
        WHERE v.user_id = o.user_id AND create_ts_ms - v.ts_ms BETWEEN 0 AND 60000) AS recent_views,
       (SELECT count(*) FROM login_events l
        WHERE l.user_id = o.user_id AND create_ts_ms - l.ts_ms BETWEEN 0 AND 60000
          AND l.event_type = 'fail') AS recent_fails
FROM {ORDER_OUTCOMES} o
"""
