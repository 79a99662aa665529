"""Alerting on a two-step action pattern, defined by a single rule that operators can update.

An action matches when the user's previous and current actions satisfy the rule active on arrival.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.jobs.actions.journeys import user_actions, with_previous_action
from clickwake.operators.lookups import join_version_as_of
from clickwake.operators.ranking import top_n_per_group
from clickwake.operators.timeline import Timeline
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import ACTION_ARRIVAL_ORDER, ACTION_RULES, USER_ACTIONS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.ordered import (
    CarryOverPolicy,
    OrderedBatch,
    in_order,
    select_last_rows,
)
from clickwake.streaming.replay import replay


def _join_active_rules(actions: DataFrame, rules: DataFrame) -> DataFrame:
    deduped_rules = top_n_per_group(
        rules, ["received_ms"], [F.desc("rule_id")], 1
    ).drop("place")
    rule_versions = deduped_rules.withColumnRenamed("received_ms", "valid_from_ms")
    transitions = with_previous_action(actions)
    return join_version_as_of(
        transitions, ACTION_ARRIVAL_ORDER, rule_versions, "valid_from_ms"
    )


def _matches_rule() -> Column:
    previous_action = F.col("previous.action_name")
    current_action = F.col("action_name")
    return (previous_action == F.col("action1")) & (current_action == F.col("action2"))


def rule_alerts(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matching action with the previous action's ID and the matched rule."""
    matches = _join_active_rules(actions, rules).where(_matches_rule())
    previous_id = F.col("previous.action_id").alias("previous_action_id")
    return matches.select(
        "action_id", "user_id", previous_id, "rule_id", "action1", "action2"
    )


def action_rule_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts from historical actions and rules."""
    return rule_alerts(
        USER_ACTIONS.load(spark, data_dir), ACTION_RULES.load(spark, data_dir)
    )


def summarize_rule_hits(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule version's validity interval and action, match and matched-user counts."""
    reversed_timeline = Timeline.of(rules, [], ["received_ms", "rule_id"]).reversed()
    intervals = reversed_timeline.lagged("received_ms", ["valid_to_ms"]).rows()
    metrics = {
        "action_count": F.count("*"),
        "match_count": F.count_if(_matches_rule()),
        "user_count": F.count_distinct(F.when(_matches_rule(), F.col("user_id"))),
    }
    actions_by_rule = _join_active_rules(actions, rules).groupBy("rule_id")
    rule_stats = actions_by_rule.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return (
        intervals.select(
            "rule_id", F.col("received_ms").alias("valid_from_ms"), "valid_to_ms"
        )
        .join(rule_stats, "rule_id", "left")
        .fillna(0, subset=list(metrics))
    )


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored rule's validity interval and action, match and matched-user counts."""
    return summarize_rule_hits(
        USER_ACTIONS.load(spark, data_dir), ACTION_RULES.load(spark, data_dir)
    )


def alert_on_rule_matches(
    spark: SparkSession,
    actions: str,
    rules: str,
    output: str,
    state: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Append an alert for each matching action. New rules take effect as their files arrive."""
    job = StreamJob(spark, state, options)
    alert_table = AppendTable(spark, output)
    action_stream = user_actions(job.read(USER_ACTIONS, actions))
    # Read rules without rate limiting so they never lag behind the actions they apply to.
    rule_stream = job.read(ACTION_RULES, rules, throttled=False)
    rule_history = AppendTable(spark, job.state_path("rules"))
    carry_over = CarryOverPolicy(select_last_rows(1), lambda rows: rows[-1:])

    def write_alerts(batch: OrderedBatch) -> None:
        [new_rules] = batch.others
        if new_rules.count() or rule_history.is_missing():
            rule_history.append(new_rules, batch.id)
        # A carried-over action has no predecessor in this batch, so it cannot duplicate an alert.
        alert_table.append(rule_alerts(batch.rows, rule_history.read()), batch.id)

    writer = in_order(
        action_stream,
        ["user_id"],
        ACTION_ARRIVAL_ORDER,
        carry_over,
        write_alerts,
        others=[rule_stream],
    )
    job.run({"alerts": writer})


def action_rule_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay actions and rule updates through the streaming job and return its alerts."""
    inputs = USER_ACTIONS.load(spark, data_dir), ACTION_RULES.load(spark, data_dir)
    return AppendTable(spark, replay(alert_on_rule_matches, *inputs)).read()
