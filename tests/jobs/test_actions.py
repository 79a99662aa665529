from clickwake.jobs.actions import journeys, rules, sql
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import ACTION_RULES, USER_ACTIONS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    frame,
    parametrize_sql_cases,
    wait_until,
)


@parametrize_sql_cases(
    (journeys.action_followed_by, sql.ADDS_WITH_PAYMENT),
    (journeys.purchase_funnel, sql.PURCHASE_FUNNEL),
    (journeys.run_state_machines, sql.ACCEPTED_ACTIONS),
    (journeys.next_action_model, sql.TRANSITION_MODEL),
    (rules.action_rule_alerts_backfill, sql.RULE_ALERTS),
    (rules.rule_hit_report, sql.RULE_HITS),
    (rules.action_rule_alerts_stream, sql.RULE_ALERTS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_funnel_requires_ordered_stages_within_time_limit(spark):
    action_names = ["login", "pay", "login", "add", "pay"]
    timestamps = [0, 1, 50, 99, 100]
    rows = [
        (i, ts_ms, "ann", action)
        for i, (ts_ms, action) in enumerate(zip(timestamps, action_names))
    ]
    actions_df = frame(spark, USER_ACTIONS.schema, rows)
    funnel_df = journeys.compute_funnel(
        actions_df, ["login", "add", "pay"], limit_ms=100, window_ms=1000
    )
    assert to_multiset(funnel_df) == to_multiset([(0, 2, 2, 1)])


def test_new_rule_applies_to_action_received_before_restart(spark, live):
    job = live(rules.alert_on_rule_matches, USER_ACTIONS, ACTION_RULES)
    job.run([(1, 10, "ann", "login"), (2, 20, "ann", "add")], [(1, 15, "login", "add")])
    job.run([], [(2, 25, "add", "pay")])
    job.run([(3, 30, "ann", "pay"), (4, 40, "bo", "login"), (5, 50, "bo", "add")])
    assert to_multiset(AppendTable(spark, job.output).read()) == to_multiset(
        [(2, "ann", 1, 1, "login", "add"), (3, "ann", 2, 2, "add", "pay")]
    )


def test_new_rule_applies_without_restart(spark, live):
    job = live(rules.alert_on_rule_matches, USER_ACTIONS, ACTION_RULES)
    batches = [
        ([(1, 10, "ann", "add")], []),
        ([], [(1, 15, "add", "pay")]),
        ([(2, 20, "ann", "pay")], []),
    ]
    with job.running() as query:
        for batch_index, batch in enumerate(batches):
            job.add(*batch)
            wait_until(
                lambda: sum(p.numInputRows > 0 for p in query.recentProgress)
                > batch_index
            )
    assert to_multiset(AppendTable(spark, job.output).read()) == to_multiset(
        [(2, "ann", 1, 1, "add", "pay")]
    )
