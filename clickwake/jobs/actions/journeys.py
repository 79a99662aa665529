"""Batch analysis of user journeys and action transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import MINUTE_MS, floor_to
from clickwake.operators import state_machines
from clickwake.operators.patterns import matched_within, match_followed_by
from clickwake.operators.timeline import Timeline
from clickwake.operators.windows import WINDOW_START
from clickwake.plans.lineage import materialize
from clickwake.sinks.tables import replace_table
from clickwake.sources.tables import (
    ACTION_ARRIVAL_ORDER,
    STATE_TRANSITIONS,
    USER_ACTIONS,
)
from clickwake.storage import create_scratch_folder

JOURNEY_LIMIT_MS = 15 * MINUTE_MS


def user_actions(actions: DataFrame) -> DataFrame:
    """Filter out actions with a null ``user_id``."""
    return actions.where(all_not_null("user_id"))


def with_previous_action(actions: DataFrame) -> DataFrame:
    """Add ``previous``: the ID and name of the user's preceding action, with no lookback limit."""
    timeline = Timeline.of(user_actions(actions), ["user_id"], ACTION_ARRIVAL_ORDER)
    return timeline.lagged(F.struct("action_id", "action_name"), ["previous"]).rows()


def _match_journeys(actions: DataFrame, stages: Sequence[str]) -> DataFrame:
    pattern = {stage: F.col("action_name") == stage for stage in stages}
    return match_followed_by(
        user_actions(actions), ["user_id"], ACTION_ARRIVAL_ORDER, pattern
    )


def action_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-basket action to the user's next payment, if within 15 minutes."""
    journeys = _match_journeys(USER_ACTIONS.load(spark, data_dir), ["add", "pay"])
    return journeys.where(
        matched_within("add", "pay", "received_ms", JOURNEY_LIMIT_MS)
    ).select(
        "user_id",
        F.col("add.action_id").alias("add_action_id"),
        F.col("pay.action_id").alias("pay_action_id"),
        (F.col("pay.received_ms") - F.col("add.received_ms")).alias("wait_ms"),
    )


def compute_funnel(
    actions: DataFrame, stages: Sequence[str], limit_ms: int, window_ms: int
) -> DataFrame:
    """Count the journeys that reach each stage within ``limit_ms``, grouped by start window."""
    first_stage, *later_stages = stages
    stage_counts = [
        F.count_if(matched_within(first_stage, stage, "received_ms", limit_ms)).alias(
            f"{stage}_count"
        )
        for stage in later_stages
    ]
    window_start = floor_to(F.col(first_stage)["received_ms"], window_ms).alias(
        WINDOW_START
    )
    journeys_by_window = _match_journeys(actions, stages).groupBy(window_start)
    return journeys_by_window.agg(
        F.count("*").alias(f"{first_stage}_count"), *stage_counts
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins that reach add, checkout and pay within 15 minutes, per 15-minute window."""
    stages = ["login", "add", "checkout", "pay"]
    return compute_funnel(
        USER_ACTIONS.load(spark, data_dir), stages, JOURNEY_LIMIT_MS, 15 * MINUTE_MS
    )


def run_state_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stored state machine per user and return the accepted actions."""
    accepted = state_machines.run_state_machines(
        user_actions(USER_ACTIONS.load(spark, data_dir)),
        ["user_id"],
        ACTION_ARRIVAL_ORDER,
        "action_name",
        STATE_TRANSITIONS.load(spark, data_dir),
    )
    return accepted.select("machine", "action_id", "user_id", "from_state")


def build_transition_model(actions: DataFrame) -> DataFrame:
    """Estimate transition probabilities between consecutive actions.

    A ``lift`` well above 1 means that a pair occurs more often than the base rate of its second
    action would predict, making it a candidate for a rule.
    """
    transitions = with_previous_action(actions).select(
        "previous.action_name", "action_name"
    )
    grouped_pairs = (
        transitions.toDF("action1", "action2").dropna().groupBy("action1", "action2")
    )
    pair_counts = materialize(
        grouped_pairs.agg(F.count("*").alias("pair_count")), "pairs"
    )

    count = F.col("pair_count")
    outgoing = pair_counts.groupBy("action1").agg(
        F.sum(count).alias("leaving"),
        F.min_by("action2", F.struct(-count, "action2")).alias("likeliest"),
    )
    incoming = pair_counts.groupBy("action2").agg(F.sum(count).alias("entering"))
    probability = count / F.col("leaving")
    base_rate = F.col("entering") / pair_counts.agg(F.sum(count)).scalar()
    return (
        pair_counts.join(outgoing, "action1")
        .join(incoming, "action2")
        .select(
            *pair_counts.columns,
            probability.alias("probability"),
            (probability / base_rate).alias("lift"),
            (F.col("action2") == F.col("likeliest")).alias("is_predicted"),
        )
    )


def learn_next_actions(spark: SparkSession, actions: str, output: str) -> DataFrame:
    """Build the action transition model and overwrite the output table with it."""
    return replace_table(
        build_transition_model(USER_ACTIONS.read(spark, actions)), output
    )


def next_action_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed transition's probability, lift and whether it is the top prediction."""
    return learn_next_actions(
        spark, USER_ACTIONS.path_in(data_dir), create_scratch_folder(spark, "model")
    )
