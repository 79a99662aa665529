"""DuckDB reference queries for counter aggregates."""

_UPDATES = "(SELECT * FROM counter_updates WHERE counter_key IS NOT NULL AND amount IS NOT NULL)"
_RUNNING_WINDOW = (
    "WINDOW so_far AS (PARTITION BY counter_key ORDER BY received_ms, update_id)"
)

RUNNING_TOTALS = f"""
SELECT update_id, counter_key, amount, (sum(amount) OVER so_far)::BIGINT AS running_total
FROM {_UPDATES} {_RUNNING_WINDOW}
"""

RUNNING_EXTREME_UPDATES = f"""
SELECT update_id, counter_key,
       low[3] AS min_update_id, low[2] AS min_received_ms, low[1]::INTEGER AS min_amount,
       -high[3] AS max_update_id, -high[2] AS max_received_ms, high[1]::INTEGER AS max_amount
FROM (SELECT *, min([amount, received_ms, update_id]) OVER so_far AS low,
             max([amount, -received_ms, -update_id]) OVER so_far AS high
      FROM {_UPDATES} {_RUNNING_WINDOW})
"""

COUNTER_TOTALS = f"""
SELECT counter_key, sum(amount)::BIGINT AS total, min(amount) AS min_amount,
       max(amount) AS max_amount
FROM {_UPDATES}
GROUP BY counter_key
"""
