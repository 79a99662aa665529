"""Pattern matching and reconciliation on streams.

Each function takes the arguments of the corresponding batch operator, passes that operator's
results to ``publish`` as they become final, and returns outputs for ``StreamJob.run``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, takewhile
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.operators.patterns import (
    Pattern,
    matched_within,
    match_followed_by,
    match_adjacent,
)
from clickwake.operators.reconcile import reconcile
from clickwake.streaming.job import Outputs
from clickwake.streaming.ordered import (
    CarryOverPolicy,
    OrderedBatch,
    in_order,
    select_last_rows,
)
from clickwake.streaming.outputs import Publish
from clickwake.streaming.state import last_marked_index, get_slice_length_ms


def stream_adjacent_matches(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pattern: Pattern,
    publish: Publish,
) -> Outputs:
    """Run ``match_adjacent`` on a stream. Only keys with a partial match are kept in state."""
    prefix_conditions = list(pattern.values())[:-1]
    prefix_length = len(prefix_conditions)

    def get_partial_match(rows: list[tuple]) -> list[tuple]:
        return list(takewhile(lambda row: row.may_lead, rows[::-1][:prefix_length]))[
            ::-1
        ]

    def process_batch(batch: OrderedBatch) -> None:
        publish(match_adjacent(batch.rows, keys, order, pattern), batch.id)

    flags = {"may_lead": reduce(or_, prefix_conditions, F.lit(False))}
    policy = CarryOverPolicy(select_last_rows(prefix_length), get_partial_match, flags)
    return {"matches": in_order(events, keys, order, policy, process_batch)}


def stream_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pattern: Pattern,
    limit_ms: int,
    publish: Publish,
) -> Outputs:
    """Run ``match_followed_by`` with two steps and a time limit on a stream with event time.

    Each start event is published once, with ``completed`` true if its second step occurred in time,
    or false as soon as the watermark rules that out. It is kept in state only until then.
    """
    start, completion = pattern

    def select_from_last_completion(
        rows: pa.RecordBatch, is_first: np.ndarray
    ) -> np.ndarray:
        is_completion = rows["completes"].to_numpy(zero_copy_only=False)
        return np.arange(len(rows)) >= last_marked_index(is_completion, is_first)

    def get_unmatched_starts(rows: list[tuple]) -> list[tuple]:
        last_completion_idx = max(
            (idx for idx, row in enumerate(rows) if row.completes), default=0
        )
        return [row for row in rows[last_completion_idx:] if row.starts]

    def process_batch(batch: OrderedBatch) -> None:
        matched = match_followed_by(batch.rows, keys, order, pattern).where(
            F.isnotnull(completion)
        )
        event = F.struct(*batch.expired.drop(*keys).columns)
        resolved = matched.unionByName(
            batch.expired.select(*keys, event.alias(start)), True
        )
        is_within_limit = matched_within(start, completion, order[0], limit_ms)
        publish(resolved.withColumn("completed", is_within_limit), batch.id)

    flags = {"starts": pattern[start], "completes": pattern[completion]}
    policy = CarryOverPolicy(
        select_from_last_completion, get_unmatched_starts, flags, wait_ms=limit_ms - 1
    )
    pattern_events = events.where(pattern[start] | pattern[completion])
    return {"attempts": in_order(pattern_events, keys, order, policy, process_batch)}


def stream_reconcile(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sides: tuple[str, str],
    tolerance_ms: int,
    publish: Publish,
) -> Outputs:
    """Run ``reconcile`` on a stream with event time. Only pending records are kept in state.

    Consecutive records from alternating sides are paired in order if they are within the tolerance.
    A key's last record is therefore pending if and only if it ends an odd-length alternating run.
    """
    time_col = order[0]

    def select_last_run(rows: pa.RecordBatch, is_first: np.ndarray) -> np.ndarray:
        """Select enough rows to preserve the last run's start and the parity of its length.

        All rows of a slice are within the tolerance, so only a repeated side starts a run there.
        """
        side = rows["is_first_side"].to_numpy(zero_copy_only=False)
        indices = np.arange(len(rows))
        run_start = last_marked_index(side == np.roll(side, 1), is_first)
        run_end = last_marked_index(np.ones(len(rows), bool), is_first)
        n_skipped = np.maximum(run_end - run_start - 1, 0) // 2 * 2
        return (
            (indices == run_start - 1)
            | (indices == run_start)
            | (indices > run_start + n_skipped)
        )

    def get_pending(rows: list[tuple]) -> list[tuple]:
        is_pending = True
        for previous, row in pairwise(rows):
            in_tolerance = (
                getattr(row, time_col) <= getattr(previous, time_col) + tolerance_ms
            )
            is_pending = not (is_pending and in_tolerance and row.side != previous.side)
        return rows[-1:] if is_pending else []

    def process_batch(batch: OrderedBatch) -> None:
        resolved = reconcile(
            batch.rows, keys, order, sides, tolerance_ms, is_complete=False
        )
        record = F.struct(*batch.expired.drop(*keys).columns)
        unmatched_cols = (
            F.when(F.col("side") == side, record).alias(side) for side in sides
        )
        publish(
            resolved.unionByName(batch.expired.select(*keys, *unmatched_cols)), batch.id
        )

    slice_ms = get_slice_length_ms(records.sparkSession, max(tolerance_ms, 1))
    flags = {"is_first_side": F.col("side") == sides[0]}
    policy = CarryOverPolicy(
        select_last_run, get_pending, flags, tolerance_ms, slice_ms
    )
    return {"verdicts": in_order(records, keys, order, policy, process_batch)}
