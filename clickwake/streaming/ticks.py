"""Cumulative counts within a window, on streams. Only count deltas are kept in the state store."""

import math
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame

from clickwake.functions.rows import extend_schema
from clickwake.functions.time import MAX_MS
from clickwake.streaming.state import (
    BatchClock,
    StepResult,
    build_partials,
    fold_partials,
)


def stream_count_intervals(
    first_ticks: DataFrame, keys: Sequence[str], tick_ms: int, last_offset: int
) -> DataFrame:
    """Emit the intervals of a window in which a key's count is constant, as the watermark advances.

    ``first_ticks`` has the keys, the window start, and the offset of each row's first tick in that
    window. Ticks fall on multiples of ``tick_ms`` and on ``last_offset``. The result has the keys,
    the window start, ``_first`` and ``_until`` (inclusive offsets; ``_first`` is always a tick) and
    ``count``. A late row counts only toward the ticks that the watermark has not reached.
    """

    def get_next_tick(offset: int) -> int:
        return min(offset - offset % tick_ms + tick_ms, last_offset)

    def count_by_tick(rows: Iterator[tuple]) -> dict[tuple, int]:
        counts = {}
        for row in rows:
            counts[row[-2:]] = counts.get(row[-2:], 0) + 1
        return counts

    def update_state(
        key: tuple, state: dict | None, partials: Iterator[dict], clock: BatchClock
    ) -> StepResult:
        deltas = state or {}
        watermark_ms = math.inf if clock.watermark_ms == MAX_MS else clock.watermark_ms
        for (window_start, offset), count in chain.from_iterable(
            map(dict.items, partials)
        ):
            watermark_offset = watermark_ms - window_start
            if watermark_offset < last_offset:
                tick = window_start, (
                    offset
                    if offset > watermark_offset
                    else get_next_tick(watermark_offset)
                )
                deltas[tick] = deltas.get(tick, 0) + count

        rows, pending, total = [], {}, 0
        for tick, next_change in pairwise([*sorted(deltas), (None, None)]):
            window_start, offset = tick
            watermark_offset = watermark_ms - window_start
            if offset > watermark_offset:
                pending[tick] = pending.get(tick, 0) + deltas[tick]
                continue
            total += deltas[tick]
            if next_change[0] == window_start and next_change[1] <= watermark_offset:
                rows.append((*key, window_start, offset, next_change[1] - 1, total))
                continue
            rows.append(
                (*key, window_start, offset, min(watermark_offset, last_offset), total)
            )
            if watermark_offset < last_offset:
                pending[window_start, get_next_tick(watermark_offset)] = total
            total = 0
        return StepResult(rows, pending or None, min(map(sum, pending), default=None))

    partials = build_partials(first_ticks, keys, [], condense=count_by_tick)
    window_cols = first_ticks.columns[: len(keys) + 1]
    schema = extend_schema(
        first_ticks, window_cols, "_first bigint, _until bigint, count bigint"
    )
    return fold_partials(partials, update_state, schema)
