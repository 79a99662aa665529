"""DuckDB SQL equivalents of the payment jobs."""

from clickwake.jobs.sql_parts import (
    APP_PAYMENTS,
    DISTINCT_ORDER_EVENTS,
    ORDER_OUTCOMES,
    PROVIDER_PAYMENTS,
)

UNIFIED_PAYMENTS = f"""
SELECT 'app' AS side, line_id, order_id, payment_source, NULL::VARCHAR AS payment_status, ts_ms
FROM {APP_PAYMENTS}
UNION ALL
SELECT 'provider', line_id, order_id, payment_source, payment_status, ts_ms
FROM {PROVIDER_PAYMENTS}
"""

ORDER_RECONCILIATION = f"""
SELECT order_id,
       CASE WHEN p.lines IS NULL THEN 'app_only' WHEN a.lines IS NULL THEN 'provider_only'
            WHEN abs(a.first_ms::HUGEINT - p.first_ms) <= 5000 THEN 'matched'
            ELSE 'too_far_apart' END AS outcome,
       coalesce(a.lines, 0) AS app_count, coalesce(p.lines, 0) AS provider_count,
       a.first_ms AS app_ts_ms, p.first_ms AS provider_ts_ms
FROM (SELECT order_id, count(*) AS lines, min(ts_ms) AS first_ms FROM {APP_PAYMENTS} GROUP BY ALL) a
FULL JOIN (SELECT order_id, count(*) AS lines, min(ts_ms) AS first_ms
           FROM {PROVIDER_PAYMENTS} GROUP BY ALL) p USING (order_id)
"""

PAYMENT_RECONCILIATION = f"""
WITH RECURSIVE payments AS (
    SELECT order_id, {{'side': side, 'line_id': line_id, 'ts_ms': ts_ms}} AS payment,
           row_number() OVER own AS payment_no, lead(ts_ms) OVER own AS next_ms
    FROM ({UNIFIED_PAYMENTS})
    WINDOW own AS (PARTITION BY order_id ORDER BY ts_ms, side, line_id)),
walk AS (
    SELECT *, if(false, payment, NULL) AS partner FROM payments WHERE payment_no = 1
    UNION ALL
    SELECT p.*, if(w.partner IS NULL AND w.payment.side <> p.payment.side
                       AND p.payment.ts_ms::HUGEINT - w.payment.ts_ms <= 5000, w.payment, NULL)
    FROM walk w JOIN payments p ON p.order_id = w.order_id AND p.payment_no = w.payment_no + 1)
SELECT order_id, outcome, app.line_id AS app_line_id, app.ts_ms AS app_ts_ms,
       provider.line_id AS provider_line_id, provider.ts_ms AS provider_ts_ms
FROM (SELECT order_id, if(partner IS NULL, payment.side || '_only', 'matched') AS outcome,
             if(payment.side = 'app', payment, partner) AS app,
             if(payment.side = 'app', partner, payment) AS provider
      FROM walk
      WHERE partner IS NOT NULL OR next_ms IS NULL OR next_ms::HUGEINT - payment.ts_ms > 5000)
"""

SETTLEMENT_RECONCILIATION = f"""
WITH charges AS (SELECT * FROM {PROVIDER_PAYMENTS} WHERE payment_status = 'success'),
confirmed AS (
    SELECT order_id FROM charges c JOIN {APP_PAYMENTS} a USING (order_id)
    WHERE abs(a.ts_ms::HUGEINT - c.ts_ms) <= 5000)
SELECT create_event_id, order_id, coalesce(charges, 0) AS charge_count,
       CASE WHEN is_paid AND order_id IN (SELECT order_id FROM confirmed) THEN 'settled'
            WHEN is_paid THEN 'unconfirmed'
            WHEN charges > 0 THEN 'charged_unpaid'
            ELSE 'abandoned' END AS verdict
FROM {ORDER_OUTCOMES}
LEFT JOIN (SELECT order_id, count(*) AS charges FROM charges GROUP BY ALL) USING (order_id)
"""

EVENT_PAYMENT_PAIRS = f"""
SELECT order_id, event_id, event_type, e.ts_ms AS event_ts_ms,
       line_id, payment_status, p.ts_ms AS payment_ts_ms
FROM {DISTINCT_ORDER_EVENTS} e JOIN {PROVIDER_PAYMENTS} p USING (order_id)
"""
