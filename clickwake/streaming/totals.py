"""Streaming reports on running totals that never reset. Totals are kept in Spark's state store."""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.rows import extend_schema
from clickwake.functions.time import MAX_MS
from clickwake.operators.event_time import EVENT_TIME
from clickwake.operators.routing import union_tagged, split_tagged
from clickwake.operators.running import every_nth_mean, mean_terms
from clickwake.streaming.job import Outputs
from clickwake.streaming.outputs import MicroBatch, Publish, foreach_batch_writer
from clickwake.streaming.state import (
    BatchClock,
    StepResult,
    build_partials,
    fold_partials,
    buffer_until_watermark,
)


def sum_by_key(
    keys: Sequence[str], df: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Sum every non-key column by key, including ``previous_totals`` if given."""
    if previous_totals is not None:
        df = df.unionByName(previous_totals)
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def stream_every_nth_mean(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    every_n: int,
    publish: Publish,
) -> Outputs:
    """Run ``every_nth_mean`` on a stream that arrives sorted by ``order``.

    The totals are a running aggregate in Spark's state store. Each micro-batch receives its keys'
    closing totals and subtracts its own rows to get the opening totals.
    """
    events = events.where(all_not_null(value_col))
    terms = mean_terms(value_col)
    totals = sum_by_key(keys, events.withColumns(terms).select(*keys, *terms))
    streams = {"event": events, "total": totals}

    def process_batch(batch: MicroBatch) -> None:
        df, closing_totals = split_tagged(batch.cached(batch.rows), streams)
        negated = df.select(
            *keys, *((-term).alias(name) for name, term in terms.items())
        )
        opening_totals = batch.cached(sum_by_key(keys, negated, closing_totals))
        publish(
            every_nth_mean(df, keys, order, value_col, every_n, opening_totals),
            batch.id,
        )

    return {
        "means": foreach_batch_writer(
            union_tagged(streams), process_batch, mode="update"
        )
    }


def stream_periodic_totals(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period_ms: int,
    slack_ms: int = 0,
) -> DataFrame:
    """Run ``periodic_totals`` on a stream with event time, reporting as the watermark advances.

    A key's events are pre-aggregated into per-millisecond counts across all tasks. The key's own
    task receives those counts as arrays and iterates once per report, regardless of event volume.
    ``slack_ms`` is passed to :func:`~clickwake.streaming.state.buffer_until_watermark`.
    """

    def pack_counts(rows: Iterator[tuple]) -> bytes:
        counts = {}
        for row in rows:
            time_ms, duplicate_count = row[-2:]
            counts[time_ms] = counts.get(time_ms, 0) + duplicate_count
        # Most partials have one or two rows, and bytes pickle far smaller and faster than an array.
        return b"".join([struct.pack("<qq", *entry) for entry in counts.items()])

    def update_state(
        key: tuple, state: tuple | None, partials: Iterator, clock: BatchClock
    ) -> StepResult:
        counts = np.frombuffer(b"".join(partials), "<i8").reshape(-1, 2)
        times, counts = counts[np.argsort(counts[:, 0])].T.copy()
        (total, report_ms), reports, start_idx = state or (0, None), [], 0
        while report_ms is not None or start_idx < len(times):
            if report_ms is None:
                report_ms = min(int(times[start_idx]) + period_ms, MAX_MS)
            end_idx = np.searchsorted(times, report_ms, "right")
            total = total + int(counts[start_idx:end_idx].sum())
            start_idx = end_idx
            if report_ms > clock.watermark_ms:
                break
            reports.append((*key, report_ms, total))
            report_ms = None
        return StepResult(reports, (total, report_ms), report_ms)

    counts_per_ms = buffer_until_watermark(
        events.select(*keys, time_col, EVENT_TIME), slack_ms
    )
    partials = build_partials(counts_per_ms, keys, [], condense=pack_counts)
    schema = extend_schema(events, keys, "report_ms bigint, count bigint")
    return fold_partials(partials, update_state, schema)
