"""Order-dependent batch operators applied to streams.

Each micro-batch runs through the same segmented operator as historical data, so the work stays in
the JVM and a hot key is spread over all tasks. The operator also receives the few pending rows
carried over for the batch's keys, such as a partial match, an unpaid order or an unmatched payment.
Pending rows are kept in Spark's state store, with a timer for their expiry.
"""

from collections import namedtuple
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickwake.functions.columns import null_as_false
from clickwake.functions.rows import extend_schema
from clickwake.functions.time import MAX_MS
from clickwake.operators.event_time import has_event_time
from clickwake.operators.routing import union_tagged, split_tagged
from clickwake.streaming.outputs import MicroBatch, foreach_batch_writer
from clickwake.streaming.state import (
    BatchClock,
    StepResult,
    Selector,
    build_partials,
    fold_with_passthrough,
    fold_partials,
    buffer_until_watermark,
    key_groups,
    last_marked_index,
)

_EXPIRED, _STREAM_NO = "is_expired", "stream_no"


@dataclass(frozen=True)
class CarryOverPolicy:
    """Defines which of a key's rows are carried over to later micro-batches.

    Attributes:
        select: Pre-filters the rows of each partial to those that ``among`` needs.
        among: Returns the pending rows, given a key's sorted rows.
        marks: Boolean flag columns, by name, that both functions can read.
        wait_ms: How long after its event time a pending row expires, or None for no expiry.
        slice_ms: Set if ``select`` must see all rows of a time slice together.
    """

    select: Selector
    among: Callable[[list[tuple]], list[tuple]]
    marks: Mapping[str, Column] = field(default_factory=dict)
    wait_ms: int | None = None
    slice_ms: int | None = None


@dataclass(frozen=True)
class OrderedBatch(MicroBatch):
    """A micro-batch whose ``rows`` include the pending rows carried over for its keys.

    ``expired`` holds the pending rows, of any key, whose expiry the watermark has now passed.
    ``others`` holds this batch's rows from any additional streams.
    """

    expired: DataFrame
    others: list[DataFrame]


def select_last_rows(count: int) -> Selector:
    """Return a selector that keeps the last ``count`` rows of each partial."""

    def select(rows: pa.RecordBatch, is_first: np.ndarray) -> np.ndarray:
        return (
            np.arange(len(rows))
            > last_marked_index(np.ones(len(rows), bool), is_first) - count
        )

    return select


def in_order(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    policy: CarryOverPolicy,
    process_batch: Callable[[OrderedBatch], None],
    others: Sequence[DataFrame] = (),
) -> DataStreamWriter:
    """Call ``process_batch`` on consecutive batches, by event time if present, else by arrival."""
    streams = dict(
        enumerate([_with_carried_rows(stream, keys, order, policy), *others])
    )

    def split_and_process(batch: MicroBatch) -> None:
        df, *other_dfs = split_tagged(batch.cached(batch.rows), streams, _STREAM_NO)
        is_expired = F.col(_EXPIRED)
        current, expired = (
            df.where(cond).drop(_EXPIRED) for cond in (~is_expired, is_expired)
        )
        process_batch(
            OrderedBatch(batch.id, current, batch.cleanup, expired, other_dfs)
        )

    return foreach_batch_writer(union_tagged(streams, _STREAM_NO), split_and_process)


def _with_carried_rows(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    policy: CarryOverPolicy,
) -> DataFrame:
    """Order a stream across micro-batches and add its carried-over and expired rows."""
    ordered = buffer_until_watermark(stream)
    flagged = ordered.withColumns(
        {name: null_as_false(cond) for name, cond in policy.marks.items()}
    )
    get_pending = policy.among
    wait_ms = policy.wait_ms
    row_type = namedtuple("Row", flagged.columns, rename=True)
    time_idx = flagged.columns.index(order[0])

    def carry_over(
        key: tuple, state: list | None, partials: Iterator[list], clock: BatchClock
    ) -> StepResult:
        state, new_rows = state or [], list(chain.from_iterable(partials))
        output_rows = [(*row, False) for row in state] if new_rows else []
        pending = get_pending(
            sorted(map(row_type._make, state + new_rows), key=attrgetter(*order))
        )
        timer_ms = None
        if wait_ms is not None:
            expired = [
                row
                for row in pending
                if min(row[time_idx] + wait_ms, MAX_MS) <= clock.watermark_ms
            ]
            output_rows += [(*row, True) for row in expired]
            pending = pending[len(expired) :]
            timer_ms = pending[0][time_idx] + wait_ms if pending else None
        return StepResult(output_rows, list(map(tuple, pending)) or None, timer_ms)

    # Each branch of a stream buffers every row in its own state store. Key groups avoid branching.
    pass_rows = has_event_time(stream) and key_groups(stream.sparkSession) > 0
    partials = build_partials(
        flagged, keys, order, policy.slice_ms, policy.select, pass_rows=pass_rows
    )
    schema = extend_schema(flagged, flagged.columns, f"{_EXPIRED} boolean")
    time_mode = "None" if wait_ms is None else "EventTime"
    if pass_rows:
        df = fold_with_passthrough(partials, carry_over, schema, time_mode).drop(
            *policy.marks
        )
        return df.withColumn(_EXPIRED, null_as_false(F.col(_EXPIRED)))
    carried = fold_partials(partials, carry_over, schema, time_mode).drop(*policy.marks)
    return ordered.withColumn(_EXPIRED, F.lit(False)).unionByName(carried)
