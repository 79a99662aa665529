"""Time window aggregations for batch DataFrames and event-time streams."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from clickwake.functions.columns import integer_divide
from clickwake.functions.time import floor_to, add_millis
from clickwake.operators.event_time import (
    EVENT_TIME,
    count_identical_rows,
    with_due_time,
    group_by_due_time,
    has_event_time,
    list_distinct,
)
from clickwake.streaming.ticks import stream_count_intervals

WINDOW_START = "window_start_ms"
WINDOW_END = "window_end_ms"

# Sharded counting stores a visitor once per pane. With many panes, a row per visitor is less state.
_MAX_COLLECTED_PANES = 8

# Visitor ID types with the same equality semantics in Arrow and Spark.
_COLLECTABLE_TYPES = (StringType(), LongType(), IntegerType())


@dataclass(frozen=True)
class Windows:
    """End-exclusive windows of ``size_ms`` that start at every multiple of ``slide_ms``."""

    size_ms: int
    slide_ms: int

    def __post_init__(self):
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(
                "a window's slide must be positive and no longer than its size"
            )

    @classmethod
    def tumbling(cls, size_ms: int) -> "Windows":
        """Create non-overlapping windows."""
        return cls(size_ms, size_ms)

    @property
    def pane_ms(self) -> int:
        """The length of a pane, a fixed interval that never crosses a window boundary."""
        return math.gcd(self.size_ms, self.slide_ms)

    def assign(self, df: DataFrame, time: str = "ts_ms") -> DataFrame:
        """Return each row once per window containing its timestamp, adding ``WINDOW_START``."""
        df = df.where(F.col(time).isNotNull())
        latest_start = floor_to(time, self.slide_ms)
        if self.size_ms == self.slide_ms:
            return df.withColumn(WINDOW_START, latest_start)
        offsets = F.sequence(F.lit(0), F.lit(self.size_ms - 1), F.lit(self.slide_ms))
        return (
            df.withColumn("_back", F.explode(offsets))
            .withColumn(WINDOW_START, F.try_subtract(latest_start, "_back"))
            .where(F.col(time) <= self.last_ms())
            .drop("_back")
        )

    def end_ms(self) -> Column:
        """Return an assigned window's exclusive end."""
        return add_millis(WINDOW_START, self.size_ms)

    def last_ms(self) -> Column:
        """Return an assigned window's last millisecond, the watermark at which it closes."""
        return add_millis(WINDOW_START, self.size_ms - 1)


def window_aggregate(
    df: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    *aggregates: Column,
    time: str = "ts_ms",
) -> DataFrame:
    """Aggregate per key and window, returning the keys, window bounds and aggregates."""
    grouped = group_by_due_time(
        windows.assign(df, time), [*keys, WINDOW_START], windows.last_ms()
    )
    return _with_window_bounds(grouped.agg(*aggregates), windows, keys)


def window_counts(
    df: DataFrame, windows: Windows, keys: Sequence[str], time: str = "ts_ms"
) -> DataFrame:
    """Count rows per key and window, as ``view_count``."""
    return window_aggregate(
        df, windows, keys, F.count("*").alias("view_count"), time=time
    )


def count_window_visitors(
    df: DataFrame,
    windows: Windows,
    visitor_col: str = "user_id",
    time: str = "ts_ms",
    n_shares: int = 0,
) -> DataFrame:
    """Count views and exact distinct visitors per window, with their integer and float ratios.

    Grouping by visitor first distributes a window across all tasks without collecting a set of
    users, but overlapping windows multiply the number of groups. If ``n_shares`` is set, a stream
    instead hashes the visitors of such windows into that many shards, and stores each shard as one
    state value. This suits large micro-batches. ``n_shares`` must not change for the lifetime of
    the state.
    """
    valid_df = df.where(F.col(visitor_col).isNotNull())
    if n_shares and _supports_sharded_count(valid_df, windows, visitor_col):
        partial_df = _count_by_shard(valid_df, windows, visitor_col, time, n_shares)
        visitor_count = F.sum("visitors")
    else:
        windowed_df = windows.assign(valid_df, time)
        partial_df = group_by_due_time(
            windowed_df, [WINDOW_START, visitor_col], windows.last_ms()
        ).count()
        visitor_count = F.count("*")
    totals_df = group_by_due_time(partial_df, [WINDOW_START], windows.last_ms()).agg(
        F.sum("count").alias("view_count"), visitor_count.alias("visitor_count")
    )
    ratios = {
        "whole_ratio": integer_divide("view_count", "visitor_count"),
        "true_ratio": F.col("view_count") / F.col("visitor_count"),
    }
    return _with_window_bounds(totals_df, windows, []).withColumns(ratios)


def early_window_counts(
    df: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    tick_ms: int,
    time: str = "ts_ms",
) -> DataFrame:
    """Emit each key's running count at regular ticks within a window and at its last millisecond.

    A row counts toward every tick at or after its timestamp. Rows are pre-aggregated by their first
    tick, and only those counts are exploded to later ticks. A stream emits each tick when the
    watermark passes it, without waiting for the window to close, and explodes the counts only
    downstream of the stateful operator.
    """
    max_offset = windows.size_ms - 1
    offset = F.col(time) - F.col(WINDOW_START)
    first_tick = F.least(offset + F.pmod(-offset, F.lit(tick_ms)), F.lit(max_offset))
    windowed_df = windows.assign(df, time).withColumn("_first", first_tick)
    first_ticks_df = windowed_df.select(*keys, WINDOW_START, "_first")
    uses_event_time = has_event_time(df)
    counts_df = (
        stream_count_intervals(first_ticks_df, keys, tick_ms, max_offset)
        if uses_event_time
        else count_identical_rows(first_ticks_df)
    )
    offsets = F.array_union(
        F.sequence("_first", F.lit(max_offset), F.lit(tick_ms)), F.lit([max_offset])
    )
    ticks_df = (
        counts_df.withColumn("_offset", F.explode(offsets))
        .withColumn("tick_ms", F.try_add(WINDOW_START, "_offset"))
        .where(F.col("tick_ms").isNotNull())
    )
    tick_keys = [*keys, WINDOW_START, "tick_ms"]
    if uses_event_time:
        elapsed_df = ticks_df.where(F.col("_offset") <= F.col("_until"))
        totals_df = elapsed_df.select(*tick_keys, F.col("count").alias("view_count"))
    else:
        totals_df = ticks_df.groupBy(*tick_keys).agg(F.sum("count").alias("view_count"))
    return totals_df.withColumn("is_final", F.col("tick_ms") == windows.last_ms())


def _supports_sharded_count(df: DataFrame, windows: Windows, visitor_col: str) -> bool:
    return (
        has_event_time(df)
        and 1 < windows.size_ms // windows.pane_ms <= _MAX_COLLECTED_PANES
        and df.select(visitor_col).schema[0].dataType in _COLLECTABLE_TYPES
    )


def _count_by_shard(
    df: DataFrame, windows: Windows, visitor_col: str, time: str, n_shares: int
) -> DataFrame:
    """Count rows and distinct ``visitors`` per window and shard.

    A visitor always hashes to the same shard, so the shard counts sum to the exact total. Rows are
    pre-aggregated by pane, and only the aggregated rows are replicated for each window.
    """
    panes_df = df.select(
        floor_to(time, windows.pane_ms).alias("pane"),
        F.pmod(F.xxhash64(visitor_col), F.lit(n_shares)).alias("share"),
        F.col(visitor_col).alias("visitor"),
        EVENT_TIME,
    )
    visitor_lists_df = list_distinct(
        with_due_time(panes_df, "pane"), ["pane", "share", EVENT_TIME], "visitor"
    )
    windowed_df = windows.assign(visitor_lists_df, "pane")
    visitor_count = F.size(F.array_distinct(F.flatten(F.collect_list("values"))))
    return group_by_due_time(
        windowed_df, [WINDOW_START, "share"], windows.last_ms()
    ).agg(F.sum("count").alias("count"), visitor_count.alias("visitors"))


def _with_window_bounds(
    agg_df: DataFrame, windows: Windows, keys: Sequence[str]
) -> DataFrame:
    value_cols = [
        name for name in agg_df.columns if name not in (*keys, WINDOW_START, EVENT_TIME)
    ]
    return agg_df.select(
        *keys, WINDOW_START, windows.end_ms().alias(WINDOW_END), *value_cols
    )
