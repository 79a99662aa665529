"""DuckDB reference queries for the user action jobs."""

from clickwake.jobs.sql_parts import floor_sql

_ACTIONS = """(
    SELECT *, row_number() OVER own AS action_no, lag(action_id) OVER own AS previous_action_id,
           lag(action_name) OVER own AS previous_name
    FROM user_actions
    WHERE user_id IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY received_ms, action_id))"""

_RULES = """(
    SELECT rule_id, action1, action2, received_ms AS valid_from_ms,
           lead(received_ms) OVER (ORDER BY received_ms, rule_id) AS valid_to_ms
    FROM action_rules)"""

_RULE_ACTIVE_CONDITION = "received_ms >= valid_from_ms AND (received_ms < valid_to_ms OR valid_to_ms IS NULL)"
_RULE_MATCH_CONDITION = "previous_name = action1 AND action_name = action2"


def _next_action_join_sql(alias: str, action_name: str, previous_alias: str) -> str:
    return f"""
        ASOF LEFT JOIN (SELECT * FROM actions WHERE action_name = '{action_name}') {alias}
            ON {previous_alias}.user_id = {alias}.user_id AND {previous_alias}.action_no < {alias}.action_no"""


ADDS_WITH_PAYMENT = f"""
WITH actions AS {_ACTIONS}
SELECT a.user_id, a.action_id AS add_action_id, p.action_id AS pay_action_id,
       p.received_ms - a.received_ms AS wait_ms
FROM actions a {_next_action_join_sql("p", "pay", "a")}
WHERE a.action_name = 'add' AND wait_ms < 900000
"""

PURCHASE_FUNNEL = f"""
WITH actions AS {_ACTIONS}
SELECT {floor_sql("l.received_ms", 900000)} AS window_start_ms, count(*) AS login_count,
       count(*) FILTER (a.received_ms - l.received_ms < 900000) AS add_count,
       count(*) FILTER (c.received_ms - l.received_ms < 900000) AS checkout_count,
       count(*) FILTER (p.received_ms - l.received_ms < 900000) AS pay_count
FROM actions l
    {_next_action_join_sql("a", "add", "l")} {_next_action_join_sql("c", "checkout", "a")}
    {_next_action_join_sql("p", "pay", "c")}
WHERE l.action_name = 'login'
GROUP BY 1
"""

ACCEPTED_ACTIONS = f"""
WITH RECURSIVE actions AS {_ACTIONS},
walk (machine, user_id, action_no, state, action_id, is_accepted) AS (
    SELECT unnest((SELECT list(DISTINCT machine) FROM state_transitions)), user_id, 0::BIGINT,
           'initial', NULL::BIGINT, false
    FROM actions WHERE action_no = 1
    UNION ALL
    SELECT w.machine, w.user_id, a.action_no,
           CASE coalesce(to_state, 'terminal') WHEN 'terminal' THEN 'initial'
                WHEN 'matched' THEN w.state ELSE to_state END,
           a.action_id, to_state = 'matched'
    FROM walk w
    JOIN actions a ON a.user_id = w.user_id AND a.action_no = w.action_no + 1
    LEFT JOIN state_transitions t
        ON t.machine = w.machine AND t.from_state = w.state AND t.action_name = a.action_name)
SELECT machine, action_id, user_id, state AS from_state FROM walk WHERE is_accepted
"""

TRANSITION_MODEL = f"""
SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY action1) AS probability,
       probability / (sum(pair_count) OVER (PARTITION BY action2) / sum(pair_count) OVER ())
           AS lift,
       row_number() OVER (PARTITION BY action1 ORDER BY pair_count DESC, action2) = 1
           AS is_predicted
FROM (SELECT previous_name AS action1, action_name AS action2, count(*) AS pair_count
      FROM {_ACTIONS} WHERE action1 IS NOT NULL AND action2 IS NOT NULL GROUP BY ALL)
"""

RULE_ALERTS = f"""
SELECT action_id, user_id, previous_action_id, rule_id, action1, action2
FROM {_ACTIONS} JOIN {_RULES} ON {_RULE_ACTIVE_CONDITION} AND {_RULE_MATCH_CONDITION}
"""

RULE_HITS = f"""
SELECT rule_id, valid_from_ms, valid_to_ms, count(action_id) AS action_count,
       count(*) FILTER ({_RULE_MATCH_CONDITION}) AS match_count,
       count(DISTINCT user_id) FILTER ({_RULE_MATCH_CONDITION}) AS user_count
FROM {_RULES} LEFT JOIN {_ACTIONS} ON {_RULE_ACTIVE_CONDITION}
GROUP BY ALL
"""
