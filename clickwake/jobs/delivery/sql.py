"""DuckDB reference queries for the expected sink contents after each delivery job."""

from clickwake.jobs.sql_parts import VIEW_ARRIVAL_ORDER, floor_sql
from clickwake.jobs.traffic.sql import TOPIC_CLICKS

CLICK_TABLE = "SELECT user_id, url FROM page_views"

WORD_CELLS = """
SELECT DISTINCT 'test' AS table_name, 'rowkey' AS row_key, 'info' AS family_name, qualifier,
       '1' AS cell_value
FROM (SELECT unnest(string_split(line, ' ')) AS qualifier FROM text_lines)
WHERE qualifier <> ''
"""

PUBLISHED_MESSAGES = """
SELECT 'clicks' AS topic, NULL::VARCHAR AS message_key, line AS message,
       strlen(line)::INTEGER AS byte_count
FROM click_lines
"""

ARCHIVED_LINES = f"""
SELECT {floor_sql("received_ms", 900000)} AS bucket_start_ms,
       translate('Event(user=' || coalesce(user_id, 'null') || ', url=' || coalesce(url, 'null')
                     || ', timestamp=' || coalesce(ts_ms::VARCHAR, 'null') || ')',
                 chr(13) || chr(10), '  ') AS line
FROM page_views
"""

LAST_URLS = f"""
SELECT 'clicks' AS hash_name, user_id, last(url {VIEW_ARRIVAL_ORDER}) AS url
FROM page_views
WHERE user_id IS NOT NULL AND url IS NOT NULL
GROUP BY user_id
"""

CLICK_COUNTS_BY_STORE = f"""
SELECT user_id, count(*) AS archive_count, count(*) AS table_count, count(*) AS index_count,
       last(url ORDER BY received_ms, shard_no, record_offset) AS last_url
FROM {TOPIC_CLICKS}
GROUP BY user_id
"""
