"""Classify orders as paid on time or timed out.

Each ``create`` event is an order. An order is paid if the first subsequent ``pay`` event occurs
strictly within the time limit, regardless of any events in between.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import MINUTE_MS, add_millis
from clickwake.operators.event_time import deduplicate_rows
from clickwake.operators.patterns import Pattern, matched_within, match_followed_by
from clickwake.plans.lineage import materialize
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import ORDER_EVENTS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.replay import replay
from clickwake.streaming.sequences import stream_followed_by

PAYMENT_LIMIT_MS = 15 * MINUTE_MS
EVENT_ORDER = ("ts_ms", "event_id")


def _create_then_pay_pattern() -> Pattern:
    return {step: F.col("event_type") == step for step in ("create", "pay")}


def compute_order_outcomes(
    events: DataFrame, limit_ms: int = PAYMENT_LIMIT_MS
) -> DataFrame:
    """Return one row per stored order, with its first subsequent payment time and ``is_paid``."""
    pattern = _create_then_pay_pattern()
    steps = events.where(all_not_null("order_id", "ts_ms")).where(
        F.col("event_type").isin(*pattern)
    )
    steps = materialize(
        deduplicate_rows(steps.drop("received_ms"), ["event_id"]), "order-steps"
    )
    return match_followed_by(steps, ["order_id"], EVENT_ORDER, pattern).select(
        F.col("create.event_id").alias("create_event_id"),
        "order_id",
        F.col("create.user_id").alias("user_id"),
        F.col("create.ts_ms").alias("create_ts_ms"),
        F.col("pay.ts_ms").alias("pay_ts_ms"),
        matched_within("create", "pay", "ts_ms", limit_ms).alias("is_paid"),
    )


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders not paid within 15 minutes, with the late payment time, if any."""
    unpaid = compute_order_outcomes(ORDER_EVENTS.load(spark, data_dir)).where(
        ~F.col("is_paid")
    )
    return unpaid.select(
        "create_event_id",
        "order_id",
        "user_id",
        add_millis("create_ts_ms", PAYMENT_LIMIT_MS).alias("deadline_ms"),
        F.col("pay_ts_ms").alias("late_pay_ts_ms"),
    )


def decision_tables(spark: SparkSession, output: str) -> dict[str, AppendTable]:
    """Return the output tables of :func:`watch_order_timeouts`, keyed by outcome."""
    return {
        outcome: AppendTable(spark, f"{output}/{outcome}")
        for outcome in ("paid", "timeout")
    }


def watch_order_timeouts(
    spark: SparkSession,
    events: str,
    output: str,
    state: str,
    limit_ms: int = PAYMENT_LIMIT_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each order to ``paid`` when it is paid, or to ``timeout`` when its deadline passes."""
    job = StreamJob(spark, state, options)
    tables = decision_tables(spark, output)
    stream = job.with_event_time(
        job.read(ORDER_EVENTS, events).drop("received_ms"), disorder_ms
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_paid = F.col("completed")
        deadline = add_millis("create.ts_ms", limit_ms)
        decisions = batch_df.select(
            F.col("create.event_id").alias("create_event_id"),
            "order_id",
            F.col("create.user_id").alias("user_id"),
            F.col("create.ts_ms").alias("create_ts_ms"),
            F.when(is_paid, "paid").otherwise("timeout").alias("outcome"),
            F.when(is_paid, F.col("pay.event_id")).alias("pay_event_id"),
            F.when(is_paid, F.col("pay.ts_ms")).otherwise(deadline).alias("decided_ms"),
        )
        for outcome, table in tables.items():
            table.append(decisions.where(F.col("outcome") == outcome), batch_id)

    valid_events = stream.where(all_not_null("order_id"))
    pattern = _create_then_pay_pattern()
    job.run(
        stream_followed_by(
            valid_events, ["order_id"], EVENT_ORDER, pattern, limit_ms, write_batch
        )
    )


def order_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events as a stream and classify each order as paid within 15 minutes or timed out."""
    output = replay(
        watch_order_timeouts, ORDER_EVENTS.load(spark, data_dir), by="ts_ms"
    )
    paid_table, timeout_table = decision_tables(spark, output).values()
    return paid_table.read().unionByName(timeout_table.read())
