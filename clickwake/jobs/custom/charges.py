"""Custom stream processing with keyed state and timers shared by two inputs."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.jobs.orders.timeouts import PAYMENT_LIMIT_MS
from clickwake.operators.keyed import KeyState
from clickwake.sources.lines import (
    malformed,
    parse_provider_payments,
    filter_valid_records,
)
from clickwake.sources.tables import ORDER_EVENTS, PROVIDER_PAYMENT_LINES
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.keyed import stream_coprocessed
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay


@dataclass(frozen=True)
class PendingChargeProcessor:
    """Tracks an order from creation until a provider charges it or ``limit_ms`` elapses."""

    limit_ms: int
    schema = (
        "order_id string, outcome string, create_event_id bigint, line_id bigint, "
        "decided_ms bigint, unsuccessful_count bigint"
    )

    def on_create(self, event: tuple, state: KeyState) -> None:
        if not state.values:
            state.values.update(event_id=event.event_id, unsuccessful=0)
            state.set_timer(event.ts_ms + self.limit_ms)

    def on_payment(self, payment: tuple, state: KeyState) -> Iterator[tuple]:
        if payment.payment_status == "success":
            outcome = "charged" if state.values else "stray"
            yield self._decide(state, outcome, payment.line_id, payment.ts_ms)
        elif state.values:
            state.values["unsuccessful"] += 1

    def on_deadline(self, time_ms: int, state: KeyState) -> Iterator[tuple]:
        yield self._decide(state, "expired", None, time_ms)

    def _decide(
        self, state: KeyState, outcome: str, line_id: int | None, time_ms: int
    ) -> tuple:
        event_id = state.values.get("event_id")
        unsuccessful_count = state.values.get("unsuccessful", 0)
        state.clear()
        return *state.key, outcome, event_id, line_id, time_ms, unsuccessful_count


def follow_charges(
    spark: SparkSession,
    events: str,
    provider_lines: str,
    output: str,
    state: str,
    limit_ms: int = PAYMENT_LIMIT_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append charged orders, expired orders and unmatched charges to ``outcomes``.

    An order expires only when event time has passed its deadline in both inputs. Malformed lines
    go to ``quarantine``.
    """
    job = StreamJob(spark, state, options)
    processor = PendingChargeProcessor(limit_ms)
    orders = job.read(ORDER_EVENTS, events).drop("received_ms", "user_id")
    parsed = parse_provider_payments(job.read(PROVIDER_PAYMENT_LINES, provider_lines))
    payments = filter_valid_records(parsed).drop("received_ms", "payment_source")
    is_create = (F.col("event_type") == "create") & all_not_null("order_id")
    outcomes = stream_coprocessed(
        [
            (
                job.with_event_time(orders, disorder_ms).where(is_create),
                processor.on_create,
            ),
            (job.with_event_time(payments, disorder_ms), processor.on_payment),
        ],
        keys=["order_id"],
        order=["ts_ms", "event_id", "line_id"],
        on_timer=processor.on_deadline,
        schema=processor.schema,
    )
    job.run(
        {
            "outcomes": append_writer(outcomes, f"{output}/outcomes"),
            "quarantine": append_writer(malformed(parsed), f"{output}/quarantine"),
        }
    )


def custom_two_input_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order outcomes (charged, or expired after 15 minutes) and unmatched charges."""
    lines = PROVIDER_PAYMENT_LINES.load(spark, data_dir)
    timestamped_lines = parse_provider_payments(lines).select(*lines.columns, "ts_ms")
    output = replay(
        follow_charges,
        ORDER_EVENTS.load(spark, data_dir),
        timestamped_lines,
        by="ts_ms",
    )
    return spark.read.parquet(f"{output}/outcomes")
