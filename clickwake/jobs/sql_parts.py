"""DuckDB SQL fragments shared by the ``sql`` modules."""

VIEW_ARRIVAL_ORDER = "ORDER BY received_ms, view_id"
LINE_ARRIVAL_ORDER = "ORDER BY received_ms, line_id"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FOLLOWING_ROWS_FRAME = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"


def floor_sql(ts_expr: str, step_ms: int) -> str:
    """Build an expression that rounds a timestamp down to a multiple of ``step_ms``."""
    return f"({ts_expr} - ({ts_expr} % {step_ms} + {step_ms}) % {step_ms})"


def strip_sql(expr: str) -> str:
    """Build an expression that trims characters U+0000 to U+0020 from both ends of a string."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def windowed_sql(source: str, size_ms: int, slide_ms: int, *required_cols: str) -> str:
    """Build a subquery that emits each row once per window containing it.

    Rows with a null in ``ts_ms`` or any required column are dropped.
    """
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("ts_ms", *required_cols)
    )
    return f"""(
        SELECT *, {floor_sql("ts_ms", slide_ms)} - back AS window_start_ms,
               window_start_ms + {size_ms} AS window_end_ms
        FROM (SELECT *, unnest(range(0, {size_ms}, {slide_ms})) AS back FROM {source})
        WHERE {not_null_filter})"""


def parsed_sql(source: str, separator: str, *fields: str) -> str:
    """Build a subquery that parses ``line`` into ``fields``, ``ts_ms`` and ``parse_error``."""
    ts_expr = strip_sql(f"pieces[{len(fields) + 1}]")
    field_exprs = ", ".join(
        f"if(ts_ms IS NULL, NULL, {strip_sql(f'pieces[{position}]')}) AS {name}"
        for position, name in enumerate(fields, 1)
    )
    return f"""(
        SELECT * EXCLUDE (pieces), {field_exprs},
               CASE WHEN len(pieces) <= {len(fields)} THEN 'too_few_fields'
                    WHEN ts_ms IS NULL THEN 'bad_time' END AS parse_error
        FROM (SELECT *, string_split(line, {separator}) AS pieces,
                     if(regexp_full_match({ts_expr}, '[+-]?[0-9]+'), try_cast({ts_expr} AS BIGINT), NULL)
                         AS ts_ms
              FROM {source}))"""


def well_formed_sql(parsed: str, condition: str = "true") -> str:
    """Build a subquery that selects the well-formed parsed lines matching ``condition``."""
    return f"(SELECT * FROM {parsed} WHERE parse_error IS NULL AND {condition})"


PARSED_CLICKS = parsed_sql(
    "click_lines", "if(feed = 'edge', ' ', ',')", "user_id", "url"
)

APP_PAYMENTS = well_formed_sql(
    parsed_sql("app_payment_lines", "' '", "order_id", "payment_source")
)

PROVIDER_PAYMENTS = well_formed_sql(
    parsed_sql(
        "provider_payment_lines", "' '", "order_id", "payment_source", "payment_status"
    )
)

DISTINCT_ORDER_EVENTS = "(SELECT DISTINCT * FROM order_events)"

ORDER_OUTCOMES = f"""(
    SELECT event_id AS create_event_id, order_id, user_id, ts_ms AS create_ts_ms,
           pay_event_id, pay_ts_ms, coalesce(pay_ts_ms - ts_ms < 900000, false) AS is_paid
    FROM (
        SELECT *,
               first_value(if(event_type = 'pay', event_id, NULL) IGNORE NULLS) OVER later
                   AS pay_event_id,
               first_value(if(event_type = 'pay', ts_ms, NULL) IGNORE NULLS) OVER later AS pay_ts_ms
        FROM {DISTINCT_ORDER_EVENTS}
        WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL
        WINDOW later AS (PARTITION BY order_id ORDER BY ts_ms, event_id {FOLLOWING_ROWS_FRAME}))
    WHERE event_type = 'create')"""
