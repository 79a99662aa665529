"""A monitoring table with one row per micro-batch of a windowed aggregate."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from clickwake.functions.time import MAX_MS, MIN_MS, diff_millis, floor_to, add_millis
from clickwake.operators.event_time import EARLIEST_MS, LATEST_MS
from clickwake.operators.routing import union_tagged, split_tagged
from clickwake.operators.windows import Windows
from clickwake.plans.lineage import create_local_relation
from clickwake.sinks.tables import AppendTable
from clickwake.streaming.ordered import select_last_rows
from clickwake.streaming.outputs import MicroBatch, Publish, foreach_batch_writer
from clickwake.streaming.state import (
    BatchClock,
    StepResult,
    build_partials,
    fold_partials,
)

# Counting state rows adds a read to every write, so it is enabled only for monitored jobs.
MONITOR_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}

_CLOCK_SCHEMA = "started_ms bigint, watermark_ms bigint, previous_watermark_ms bigint"
_COST_SCHEMA = (
    "batch_id bigint, duration_ms bigint, state_rows bigint, state_bytes bigint"
)


class WindowMonitor:
    """Records micro-batch metrics. Use :meth:`output` and :meth:`watch` with ``StreamJob.run``."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = AppendTable(spark, f"{path}/batches")
        self._costs = AppendTable(spark, f"{path}/costs")
        self._last_costed = -1

    def output(
        self,
        events_df: DataFrame,
        results_df: DataFrame,
        windows: Windows,
        publish: Publish,
        time_col: str = "ts_ms",
    ) -> DataStreamWriter:
        """Return a writer that publishes the results and records metrics before each batch commits.

        Spark counts late rows after partial aggregation, so they are counted from ``events_df``
        instead: a row is dropped if its last window closed in an earlier batch.
        """
        streams = {
            "result": results_df,
            "event": events_df.select(time_col),
            "clock": _build_clock_stream(events_df),
        }
        last_window_close = add_millis(
            floor_to(time_col, windows.slide_ms), windows.size_ms - 1
        )

        def process_batch(batch: MicroBatch) -> None:
            closed_windows_df, event_times_df, clock_df = split_tagged(
                batch.cached(batch.rows), streams
            )
            publish(closed_windows_df, batch.id)
            clock_row = clock_df.first() or (None, None, None)
            start_time, raw_watermark, previous_watermark = (
                F.lit(time_ms).cast("long") for time_ms in clock_row
            )
            watermark = F.when(
                raw_watermark.between(EARLIEST_MS, LATEST_MS), raw_watermark
            )
            metrics_df = event_times_df.agg(
                F.lit(batch.id).cast("long").alias("batch_id"),
                start_time.alias("started_ms"),
                F.count("*").alias("input_rows"),
                watermark.alias("watermark_ms"),
                F.max(time_col).alias("newest_event_ms"),
                diff_millis(F.max(time_col), watermark).alias("event_lag_ms"),
                (start_time - watermark).alias("wall_clock_lag_ms"),
                F.count_if(last_window_close <= previous_watermark).alias(
                    "dropped_late_rows"
                ),
            )
            self._batches.append(metrics_df, batch.id)

        return foreach_batch_writer(union_tagged(streams), process_batch)

    def watch(self, query: StreamingQuery) -> None:
        """Record completed batches' duration and state size, which only query progress reports."""
        for progress in query.recentProgress:
            # An idle query also reports progress, using the id of the next batch.
            if (
                progress.batchId > self._last_costed
                and "addBatch" in progress.durationMs
            ):
                costs_df = create_local_relation(
                    self._costs.spark, [_costs(progress)], _COST_SCHEMA
                )
                self._costs.append(costs_df, progress.batchId)
                self._last_costed = progress.batchId

    def read(self) -> DataFrame:
        """Return one row of metrics per micro-batch.

        The watermark is the one in effect during the batch. It is null before the first event and
        while draining. The lag columns measure how far it trails the batch's latest event and the
        wall clock. Duration and state size are null if the job crashed right after the batch.
        """
        empty_df = create_local_relation(self._costs.spark, [], _COST_SCHEMA)
        costs_df = empty_df if self._costs.is_missing() else self._costs.read()
        return self._batches.read().join(costs_df, "batch_id", "left")


def _costs(progress: StreamingQueryProgress) -> tuple:
    """Return a row of ``_COST_SCHEMA``, counting only aggregation state."""
    agg_operators = [
        op for op in progress.stateOperators if op.operatorName == "stateStoreSave"
    ]
    return (
        progress.batchId,
        progress.batchDuration,
        sum(op.numRowsTotal for op in agg_operators),
        sum(op.memoryUsedBytes for op in agg_operators),
    )


def _build_clock_stream(events_df: DataFrame) -> DataFrame:
    """Stream one row of ``_CLOCK_SCHEMA`` per micro-batch that has events or a new watermark."""

    def emit_clock_row(
        key: tuple, previous_ms: int | None, partials: Iterator, clock: BatchClock
    ) -> StepResult:
        current_ms = clock.watermark_ms
        row = clock.now_ms, current_ms, previous_ms or MIN_MS
        return StepResult(
            [row], current_ms, current_ms + 1 if current_ms < MAX_MS else None
        )

    heartbeats_df = events_df.select(F.lit(0).alias("clock"))
    partials = build_partials(heartbeats_df, ["clock"], [], select=select_last_rows(1))
    return fold_partials(partials, emit_clock_row, StructType.fromDDL(_CLOCK_SCHEMA))
