"""Join and reconcile payments with their orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.jobs.orders.timeouts import compute_order_outcomes
from clickwake.jobs.payments.reconciliation import (
    APP,
    PROVIDER,
    TOLERANCE_MS,
    unify_payment_feeds,
)
from clickwake.operators.event_time import deduplicate_rows
from clickwake.operators.joins import history_join
from clickwake.operators.reconcile import flag_match_candidates
from clickwake.plans.lineage import materialize
from clickwake.plans.skew import NO_SALTING, Salting, join_with_aggregate
from clickwake.sources.lines import (
    malformed,
    parse_provider_payments,
    filter_valid_records,
)
from clickwake.sources.tables import ORDER_EVENTS, PROVIDER_PAYMENT_LINES
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay
from clickwake.streaming.salting import GrowingSalting, salting_for_good, stored_input


def reconcile_settlements(
    events: DataFrame, payments: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Reconcile each order's outcome with its provider charges.

    A *charge* is a successful provider payment. It is *confirmed* if the app logged a payment
    within ``tolerance_ms`` of it. A paid order is ``settled`` if it has a confirmed charge and
    ``unconfirmed`` otherwise. A timed-out order is ``charged_unpaid`` if it has any charge and
    ``abandoned`` otherwise.
    """
    candidates = payments.where(
        (F.col("side") == APP) | (F.col("payment_status") == "success")
    )
    candidates = materialize(
        candidates.select("order_id", "ts_ms", "side", "line_id"), "payments"
    )
    charges_by_order = (
        flag_match_candidates(candidates, ["order_id"], "ts_ms", tolerance_ms)
        .groupBy("order_id")
        .agg(
            F.count_if(F.col("side") == PROVIDER).alias("charge_count"),
            F.bool_or("answers").alias("is_confirmed"),
        )
    )
    verdict = (
        F.when(F.col("is_paid") & F.col("is_confirmed"), "settled")
        .when(F.col("is_paid"), "unconfirmed")
        .when(F.col("charge_count") > 0, "charged_unpaid")
        .otherwise("abandoned")
    )
    orders = join_with_aggregate(
        compute_order_outcomes(events), charges_by_order, "order_id", "left"
    )
    charge_count = F.zeroifnull("charge_count").alias("charge_count")
    return orders.select(
        "create_event_id", "order_id", charge_count, verdict.alias("verdict")
    )


def order_settlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order to identify unconfirmed payments and charges on timed-out orders."""
    events = ORDER_EVENTS.load(spark, data_dir)
    return reconcile_settlements(events, unify_payment_feeds(spark, data_dir))


def _prefix_timestamp(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnRenamed("ts_ms", f"{prefix}_ts_ms")


def join_events_to_payments(
    events: DataFrame,
    payments: DataFrame,
    salting: Salting | GrowingSalting = NO_SALTING,
) -> DataFrame:
    """Join order events to provider payments on ``order_id``. Accepts batch or streaming input."""
    events = _prefix_timestamp(events, "event").select(
        "order_id", "event_id", "event_type", "event_ts_ms"
    )
    payments = _prefix_timestamp(payments, "payment").select(
        "order_id", "line_id", "payment_status", "payment_ts_ms"
    )
    return history_join(
        deduplicate_rows(events, ["event_id"]), payments, ["order_id"], salting
    )


def order_payment_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all stored order events to provider payments on ``order_id`` in batch mode."""
    payments = filter_valid_records(
        parse_provider_payments(PROVIDER_PAYMENT_LINES.load(spark, data_dir))
    )
    return join_events_to_payments(ORDER_EVENTS.load(spark, data_dir), payments)


def join_order_payments(
    spark: SparkSession,
    events: str,
    provider_lines: str,
    output: str,
    state: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Append matches to ``pairs`` once both rows arrive, and malformed lines to ``quarantine``.

    A matching row can arrive at any later time, so the join state grows with both inputs. Retain
    the input files too: when an order becomes a hot key, its earlier rows are re-read from them.
    """
    job = StreamJob(spark, state, options)
    parsed = parse_provider_payments(job.read(PROVIDER_PAYMENT_LINES, provider_lines))
    stored_lines = stored_input(job, PROVIDER_PAYMENT_LINES, provider_lines)
    history_dfs = (
        _prefix_timestamp(stored_input(job, ORDER_EVENTS, events), "event"),
        _prefix_timestamp(
            filter_valid_records(parse_provider_payments(stored_lines)), "payment"
        ),
    )
    salting = salting_for_good(job, history_dfs, ["order_id"])
    pairs = join_events_to_payments(
        job.read(ORDER_EVENTS, events), filter_valid_records(parsed), salting
    )
    job.run(
        {
            "pairs": append_writer(pairs, f"{output}/pairs"),
            "quarantine": append_writer(malformed(parsed), f"{output}/quarantine"),
        }
    )


def order_payment_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order events and provider payments as streams, joining them in any arrival order."""
    replay_inputs = ORDER_EVENTS.load(spark, data_dir), PROVIDER_PAYMENT_LINES.load(
        spark, data_dir
    )
    return spark.read.parquet(f"{replay(join_order_payments, *replay_inputs)}/pairs")
