"""Event-time processing for streams with integer millisecond timestamps.

:func:`with_event_time` adds a watermark to a stream, and :func:`group_by_due_time` keeps a group in
Spark's state store until the watermark reaches a caller-defined time. Windows, early triggers,
follow-ups and reordering are all built on these two. Both skip the watermark logic for batch
input, so the same operator supports batch and streaming DataFrames.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickwake.functions.columns import ColumnOrName, as_column
from clickwake.functions.rows import extend_schema

EVENT_TIME = "_event_time"

# Spark's watermark starts at the epoch and must stay a printable timestamp. Times are clamped to
# this range when deciding *when* to emit. Results always use the original times.
EARLIEST_MS = 1
LATEST_MS = 221_845_392_000_000  # 9000-01-01
END_OF_TIME_MS = 253_402_214_400_000  # 9999-12-31

_BATCHES_PER_FILE_LISTING = 10


def _to_clamped_timestamp(time_col: ColumnOrName) -> Column:
    clamped = F.least(
        F.greatest(as_column(time_col), F.lit(EARLIEST_MS)), F.lit(LATEST_MS)
    )
    return F.timestamp_millis(clamped)


def with_event_time(
    df: DataFrame,
    time_col: str = "ts_ms",
    disorder_ms: int = 0,
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Drop rows with a null timestamp and add a watermark to streaming input.

    The watermark trails the maximum event time by ``disorder_ms + 1``: it is the last millisecond
    for which no more rows are expected. ``ticks`` is a heartbeat stream with a ``tick_ms`` column
    that advances the watermark without adding rows, for input that is idle or has ended.
    """
    df = df.where(F.col(time_col).isNotNull())
    if not df.isStreaming:
        return df
    delay = f"{disorder_ms + 1} milliseconds"
    events = df.withColumn(EVENT_TIME, _to_clamped_timestamp(time_col))
    if ticks is None:
        return events.withWatermark(EVENT_TIME, delay)

    heartbeats = ticks.select(F.timestamp_millis("tick_ms"), F.lit(True)).toDF(
        EVENT_TIME, "_tick"
    )
    merged = events.unionByName(heartbeats, allowMissingColumns=True).withWatermark(
        EVENT_TIME, delay
    )
    # A filter would be pushed down below the watermark and drop the ticks before they advance it.
    event_array = F.when(F.col("_tick").isNull(), F.array(F.struct(*df.columns)))
    return merged.select(F.inline(event_array), EVENT_TIME)


def has_event_time(df: DataFrame) -> bool:
    """Return whether ``df`` has the column that :func:`with_event_time` adds to streams."""
    return EVENT_TIME in df.columns


def with_due_time(df: DataFrame, due_time: ColumnOrName) -> DataFrame:
    """Make downstream stateful operators use ``due_time`` as the watermarked event time."""
    if not has_event_time(df):
        return df
    # Column metadata ties a column to the watermark; F.window propagates it the same way.
    event_time = _to_clamped_timestamp(due_time).alias(
        EVENT_TIME, metadata=df.schema[EVENT_TIME].metadata
    )
    return df.select(
        *(event_time if name == EVENT_TIME else name for name in df.columns)
    )


def group_by_due_time(
    df: DataFrame, keys: Sequence[str], due_time: ColumnOrName
) -> GroupedData:
    """Group by key. A stream emits and evicts each group once the watermark reaches ``due_time``.

    ``due_time`` must be determined by the keys. Rows arriving after their group was emitted are
    dropped.
    """
    if not has_event_time(df):
        return df.groupBy(*keys)
    return with_due_time(df, due_time).groupBy(EVENT_TIME, *keys)


def count_identical_rows(df: DataFrame) -> DataFrame:
    """Pre-aggregate identical rows into one with a ``count`` to be summed downstream.

    Streams are aggregated only within each Arrow batch. A stateful aggregation would buffer rows
    and apply its own rule for dropping late data.
    """
    columns = df.columns
    if not df.isStreaming:
        return df.groupBy(*columns).count()

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns([*columns, "count"]).to_batches()

    return df.mapInArrow(aggregate_batches, extend_schema(df, columns, "count bigint"))


def list_distinct(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Pre-aggregate rows by key into a ``count`` and an array of distinct ``values``.

    Like :func:`count_identical_rows` on a stream, this is stateless. It aggregates only a few Arrow
    batches at a time, so the downstream aggregation must handle repeated keys and values.
    """
    values_type = ArrayType(df.schema[value_col].dataType)
    schema = extend_schema(df, keys, "count bigint").add("values", values_type)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_FILE_LISTING)):
            groups = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            aggregated = groups.aggregate([([], "count_all"), (value_col, "distinct")])
            yield from aggregated.rename_columns(schema.names).to_batches()

    return df.select(*keys, value_col).mapInArrow(aggregate_batches, schema)


def deduplicate_rows(df: DataFrame, dedup_keys: list[str]) -> DataFrame:
    """Drop exact duplicates. Rows with the same ``dedup_keys`` must be equal in all columns.

    A stream with event time evicts a key's state once the watermark has passed it.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_rows = indexed.group_by(dedup_keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    # Spark does not deduplicate streams before the shuffle, so heavy duplication would cause skew.
    pre_deduped = df.mapInArrow(deduplicate_batches, df.schema)
    return pre_deduped.dropDuplicates(
        [*dedup_keys, EVENT_TIME] if has_event_time(df) else dedup_keys
    )
