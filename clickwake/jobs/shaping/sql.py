"""DuckDB SQL equivalents of the click transformation jobs."""

from clickwake.jobs.sql_parts import floor_sql, strip_sql

HOME_PAGE_VIEWS = """
SELECT view_id, user_id, url, 1::BIGINT AS hits FROM page_views WHERE contains(url, 'home')
"""

REPEATED_VIEWS = """
SELECT view_id, user_id FROM page_views WHERE user_id IN ('guest', 'monitor')
UNION ALL
SELECT view_id, user_id FROM page_views WHERE user_id = 'monitor'
"""

DERIVED_FIELDS = rf"""
SELECT view_id,
       {strip_sql("string_split(url, '?')[1]")} AS url_path,
       coalesce(user_id NOT IN ('guest', 'monitor'), true) AS is_other_user,
       coalesce(user_id, 'null') || ' => ' || coalesce(url, 'null') AS caption,
       strlen(caption)::INTEGER AS caption_bytes,
       nullif(regexp_extract(url, '\?sku=([0-9]{{1,18}})$', 1), '')::BIGINT AS sku,
       epoch_ms(received_ms) AS received_at,
       {floor_sql("ts_ms", 10000)} AS bucket_start_ms,
       (received_ms - ts_ms) // 1000 AS delay_s,
       (received_ms - ts_ms) % 1000 AS delay_rest_ms,
       greatest(received_ms, ts_ms) AS later_ms,
       list_sort(list_distinct([piece FOR piece IN string_split(url_path, '/') IF piece <> '']))
           AS segments,
       CASE url_path WHEN '/home' THEN 1 WHEN '/basket' THEN 2 ELSE 0 END AS page_weight
FROM page_views
"""

VIEW_BRANCHES = """
WITH views AS (SELECT view_id, user_id, url, ts_ms FROM page_views)
SELECT user_id AS branch, * FROM views WHERE user_id IN ('guest', 'monitor')
UNION ALL
SELECT 'home', * FROM views WHERE contains(url, 'home')
UNION ALL
SELECT 'rest', * FROM views
WHERE (user_id IN ('guest', 'monitor') OR contains(url, 'home')) IS NOT TRUE
"""

ROUTED_VIEWS = """
SELECT if(user_id IN ('guest', 'monitor'), user_id, 'other') AS route, view_id, user_id, url, ts_ms
FROM page_views
"""

SHARDED_VIEWS = """
SELECT ((view_id % 3 + 3) % 3)::INTEGER AS output_no, view_id, user_id, url, ts_ms FROM page_views
"""
