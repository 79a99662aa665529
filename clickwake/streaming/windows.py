"""Apply user-defined accumulators and window functions to streaming event-time windows."""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwake.functions.time import MAX_MS, MIN_MS
from clickwake.operators.event_time import EVENT_TIME, group_by_due_time
from clickwake.operators.user_code import Accumulator
from clickwake.operators.windows import Windows
from clickwake.streaming.job import Outputs
from clickwake.streaming.outputs import Publish, foreach_batch_writer
from clickwake.streaming.state import (
    BatchClock,
    StepResult,
    build_partials,
    fold_partials,
)

# Called with a window's key, start, end and result, and the watermark (None at the end of input).
WindowCloser = Callable[[tuple, int, int, Any, int | None], Iterable[tuple]]


def accumulate_windows(
    events: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    accumulator: Accumulator,
    on_close: WindowCloser,
    schema: str,
    time_col: str = "ts_ms",
) -> DataFrame:
    """Aggregate rows incrementally per key and window, emitting when the watermark closes a window.

    Each task pre-aggregates its own rows, so Spark's state store holds only the merged accumulators
    of open windows, never raw rows. Late rows are excluded from windows that have already closed.

    With overlapping windows, each row is still aggregated only once, into its pane: a time slice
    that no window boundary splits. The row's ``window_start_ms`` is then the start of the pane.
    Each window merges its own copy of the pane's accumulator.
    """
    size_ms = windows.size_ms
    slide_ms = windows.slide_ms

    def aggregate_panes(rows: Iterator[tuple]) -> list[tuple[int, bytes]]:
        states = defaultdict(accumulator.create)
        for row in rows:
            states[row.window_start_ms] = accumulator.add(
                states[row.window_start_ms], row
            )
        return [
            (pane_start_ms, pickle.dumps(state))
            for pane_start_ms, state in states.items()
        ]

    def expand_panes(panes: list[tuple[int, bytes]]) -> Iterator[tuple[int, Any]]:
        for pane_start_ms, state in panes:
            latest_start_ms = max(pane_start_ms - pane_start_ms % slide_ms, MIN_MS)
            for start_ms in range(
                latest_start_ms, max(pane_start_ms - size_ms, MIN_MS - 1), -slide_ms
            ):
                yield start_ms, pickle.loads(state)

    def close_window(
        key: tuple, start_ms: int, end_ms: int, state: Any, watermark_ms: int | None
    ):
        return on_close(key, start_ms, end_ms, accumulator.result(state), watermark_ms)

    panes_df = Windows.tumbling(math.gcd(size_ms, slide_ms)).assign(events, time_col)
    partials_df = build_partials(panes_df, keys, [], condense=aggregate_panes)
    output_schema = StructType.fromDDL(schema)
    return merge_window_partials(
        partials_df,
        windows,
        accumulator.merge,
        close_window,
        output_schema,
        skip_late=True,
        by_window=expand_panes,
    )


def merge_window_partials(
    partials_df: DataFrame,
    windows: Windows,
    merge: Callable[[Any, Any], Any],
    on_close: WindowCloser,
    schema: StructType,
    skip_late: bool,
    by_window: Callable[[Any], Iterable[tuple[int, Any]]] = dict.items,
) -> DataFrame:
    """Merge partial aggregates by window start and emit each window when it closes.

    Set ``skip_late`` only for unbuffered input: partials that were buffered until the watermark
    passed are on time even though they are behind it. ``by_window`` extracts the
    ``(window start, partial aggregate)`` pairs from each input value.
    """
    size_ms = windows.size_ms

    def update_state(
        key: tuple, state: dict | None, partials: Iterator, clock: BatchClock
    ) -> StepResult:
        watermark_ms = None if clock.watermark_ms == MAX_MS else clock.watermark_ms
        max_closed_start = (
            MAX_MS if watermark_ms is None else watermark_ms - size_ms + 1
        )

        merged, rows = state or {}, []
        for start, partial in chain.from_iterable(map(by_window, partials)):
            if not (skip_late and start <= max_closed_start):
                merged[start] = (
                    merge(merged[start], partial) if start in merged else partial
                )
        for start in sorted([start for start in merged if start <= max_closed_start]):
            end = min(start + size_ms, MAX_MS)
            rows += on_close(key, start, end, merged.pop(start), watermark_ms)
        return (
            StepResult(rows, merged, min(merged) + size_ms - 1)
            if merged
            else StepResult(rows, None)
        )

    return fold_partials(partials_df, update_state, schema)


def stream_closed_windows(
    events: DataFrame,
    windows: Windows,
    transform: Callable[[DataFrame], DataFrame],
    publish: Publish,
    time_col: str = "ts_ms",
) -> Outputs:
    """Buffer streaming rows until their window closes, then pass them to ``transform``.

    ``transform`` receives a DataFrame shaped like the output of ``windows.assign``, with all rows
    of one or more windows. Use this to run a user-defined window function on a stream. For
    aggregations, use ``window_aggregate`` or :func:`accumulate_windows`, which store aggregates
    rather than raw rows.
    """
    windowed_df = windows.assign(events, time_col)
    columns = [name for name in windowed_df.columns if name != EVENT_TIME]
    buffered_df = group_by_due_time(windowed_df, columns, windows.last_ms()).agg(
        F.count("*").alias("_copies")
    )
    closed_df = buffered_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    ).select(*columns)
    return {
        "windows": foreach_batch_writer(
            closed_df, lambda batch: publish(transform(batch.rows), batch.id)
        )
    }
