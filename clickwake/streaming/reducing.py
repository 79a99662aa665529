"""User-defined reduce functions on streams, per window or running per key.

Values are in a ``record`` column of any type; structs are passed to the function as dictionaries.
``combine(earlier, later)`` returns a record of the same type. It must be associative, so that a hot
key's time slices can be reduced in parallel, but it need not be commutative.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame

from clickwake.functions.columns import ColumnOrName, as_column
from clickwake.operators.windows import WINDOW_START, Windows
from clickwake.streaming.state import (
    DUPLICATE_COUNT,
    BatchClock,
    StepResult,
    build_partials,
    fold_partials,
    repartition_by_slice,
    buffer_until_watermark,
    get_slice_length_ms,
)
from clickwake.streaming.windows import merge_window_partials

Combine = Callable[[Any, Any], Any]

# A running reduce does no pre-aggregation, and a key's task holds all of its records anyway. Small
# partials would only repeat the key, the timestamp and the field names for each record.
_SLICES_PER_RUNNING_PIECE = 1_000


def reduce_windows(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    windows: Windows,
    combine: Combine,
    record: ColumnOrName = "record",
) -> DataFrame:
    """Emit the keys, ``window_start_ms`` and reduced ``record`` of each window as it closes.

    If a record is wider than its source columns, pass its expression as ``record``. It is then
    computed only after the events have been buffered and shuffled.
    """

    def reduce_by_window(rows: Iterator[tuple]) -> dict[int, Any]:
        reduced = {}
        for row in rows:
            start, record = row.window_start_ms, row.record
            for _ in range(row.copies):
                reduced[start] = (
                    combine(reduced[start], record) if start in reduced else record
                )
        return reduced

    def close_window(
        key: tuple, start_ms: int, end_ms: int, record: Any, watermark_ms: int | None
    ):
        return [(*key, start_ms, record)]

    slice_ms = get_slice_length_ms(events.sparkSession)
    repartitioned = repartition_by_slice(
        buffer_until_watermark(events), keys, order[0], slice_ms
    )
    required_cols = dict.fromkeys([*keys, *order, "record", DUPLICATE_COUNT])
    records = repartitioned.withColumn("record", as_column(record)).select(
        *required_cols
    )
    windowed = windows.assign(records, order[0])
    partials = build_partials(
        windowed, keys, order, slice_ms, condense=reduce_by_window
    )
    schema = windowed.select(*keys, WINDOW_START, "record").schema
    return merge_window_partials(
        partials, windows, combine, close_window, schema, skip_late=False
    )


def reduce_running(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], combine: Combine
) -> DataFrame:
    """Add a ``running`` column that reduces a key's records up to and including the current one.

    A stream with event time is ordered first; any other must arrive in order. One task emits a
    result for every record of a key, so pre-aggregate hot keys by window.
    """
    ordered = buffer_until_watermark(records)
    payload = ordered.drop(DUPLICATE_COUNT)
    n_cols = len(payload.columns)
    record_idx = payload.columns.index("record")

    def update_state(
        key: tuple, state: list | None, partials: Iterator[list], clock: BatchClock
    ) -> StepResult:
        output_rows = []
        for row in chain.from_iterable(partials):
            for _ in range(row[n_cols] if len(row) > n_cols else 1):
                state = [
                    combine(state[0], row[record_idx]) if state else row[record_idx]
                ]
                output_rows.append((*row[:n_cols], *state))
        return StepResult(output_rows, state)

    slice_ms = _SLICES_PER_RUNNING_PIECE * get_slice_length_ms(records.sparkSession)
    repartitioned = repartition_by_slice(ordered, keys, order[0], slice_ms)
    partials = build_partials(repartitioned, keys, order, slice_ms)
    return fold_partials(
        partials,
        update_state,
        payload.withColumn("running", payload["record"]).schema,
        "None",
    )
