"""DuckDB SQL queries for the word counts."""


def _tokens_sql(line_expr: str) -> str:
    return f"""(
        SELECT received_ms, line_id, unnest(words) AS word,
               generate_subscripts(words, 1)::INTEGER AS token_no
        FROM (SELECT *, {line_expr} AS text, string_split(regexp_replace(text, ' +$', ''), ' ') AS words
              FROM text_lines)
        WHERE NOT regexp_full_match(text, ' +'))"""


WORD_COUNTS = f"""
SELECT word, count(*) AS word_count
FROM {_tokens_sql("replace(replace(line, chr(13), ' '), chr(10), ' ')")}
GROUP BY word
"""

RUNNING_WORD_COUNTS = f"""
SELECT line_id, token_no, word,
       row_number() OVER (PARTITION BY word ORDER BY received_ms, line_id, token_no)
           AS running_count
FROM {_tokens_sql("line")}
"""
