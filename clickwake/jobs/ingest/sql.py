"""DuckDB reference queries for the ingested tables."""

from clickwake.jobs.sql_parts import PARSED_CLICKS, well_formed_sql

PARSED_CLICK_LINES = (
    f"SELECT line_id, feed, user_id, url, ts_ms, parse_error FROM {PARSED_CLICKS}"
)

MERGED_CLICKS = f"""
SELECT line_id, feed, user_id, url, ts_ms
FROM {well_formed_sql(PARSED_CLICKS, "feed IN ('web', 'app')")}
"""

# Match the longest prefix of a valid UTF-8 sequence, or else a single byte, in hex-encoded input.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE_PATTERN = "|".join(
    [
        f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}",
        f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?",
        f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}{{0,2}}",
        "..",
    ]
)

TOPIC_MESSAGES = f"""
SELECT DISTINCT shard_no, record_offset, received_ms,
       array_to_string([coalesce(try(decode(unhex(piece))), chr(65533))
                        FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE_PATTERN}')], '')
           AS message
FROM topic_records
WHERE topic = 'clicks'
"""
