"""Custom stream processing with processing-time timers."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import SECOND_MS
from clickwake.operators.keyed import KeyState
from clickwake.sinks.tables import UpsertTable
from clickwake.sources.tables import ORDER_EVENTS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.keyed import stream_keyed_on_wall_clock
from clickwake.streaming.outputs import upsert_writer
from clickwake.streaming.replay import replay


@dataclass(frozen=True)
class DebouncedStatusProcessor:
    """Emits an order's latest event ``delay_ms`` after a change, so a burst yields one update."""

    delay_ms: int
    schema = (
        "order_id string, event_id bigint, event_type string, ts_ms bigint, "
        "cause_ts_ms bigint, set_ms bigint, fired_ms bigint, watermark_ms bigint"
    )

    def on_event(self, event: tuple, state: KeyState) -> None:
        order_state = state.values
        sort_key = (event.ts_ms, event.event_id)
        if sort_key >= order_state.get("place", sort_key):
            order_state.update(
                place=sort_key, latest=(event.event_id, event.event_type, event.ts_ms)
            )
        if not state.timers:
            order_state["cause"] = event.ts_ms, state.now_ms
            state.set_timer(state.now_ms + self.delay_ms)

    def on_timer(self, time_ms: int, state: KeyState) -> Iterator[tuple]:
        order_state = state.values
        yield *state.key, *order_state["latest"], *order_state.pop(
            "cause"
        ), state.now_ms, state.watermark_ms


def first_and_last(events: Iterator[tuple]) -> list[tuple]:
    """Return the first and last of a sequence of consecutive events.

    Only the first can set a timer and only the last can be emitted.
    """
    first, *rest = events
    return [first, *rest[-1:]]


def publish_order_status(
    spark: SparkSession,
    events: str,
    output: str,
    state: str,
    delay_ms: int = 10 * SECOND_MS,
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert each order's latest event, ``delay_ms`` of processing time after the order changed.

    Timers that expired while the job was down fire on restart. Draining waits for the last timer.
    """
    job = StreamJob(spark, state, options)
    processor = DebouncedStatusProcessor(delay_ms)
    valid_events = (
        job.read(ORDER_EVENTS, events)
        .where(all_not_null("order_id"))
        .drop("received_ms", "user_id")
    )
    status_updates = stream_keyed_on_wall_clock(
        job.with_event_time(valid_events, disorder_ms=0),
        keys=["order_id"],
        order=["ts_ms", "event_id"],
        on_row=processor.on_event,
        on_timer=processor.on_timer,
        schema=processor.schema,
        condense=first_and_last,
    )
    job.run_on_wall_clock(
        {"status": upsert_writer(status_updates, output, ["order_id"])}, delay_ms
    )


def custom_clock_timer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest status update. Blocks for the 10-second debounce delay."""
    output = replay(
        publish_order_status, ORDER_EVENTS.load(spark, data_dir), by="ts_ms"
    )
    return UpsertTable(spark, output, ["order_id"]).read()
