"""Per-key state and timers in Spark's state store, without sending a hot key's rows to one task.

``transformWithState`` sends all of a key's input to one Python task. To avoid that skew,
:func:`build_partials` first pre-aggregates the rows into partial results ("partials") across many
tasks, and :func:`fold_partials` then applies only the partials to the key's state. A micro-batch
touches only the keys that have new partials or an expired timer.

Each state value and timer costs several calls from Python to the JVM. When micro-batches touch
most keys, as in a replay, ``KEY_GROUPS_SETTING`` amortizes those calls over a group of keys.
"""

import math
import pickle
import zlib
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StructType

from clickwake.functions.rows import batch_rows, extend_schema
from clickwake.functions.time import MAX_MS, MIN_MS, SECOND_MS, floor_to
from clickwake.operators.event_time import (
    EARLIEST_MS,
    EVENT_TIME,
    LATEST_MS,
    has_event_time,
)
from clickwake.session import get_shuffle_partitions

DUPLICATE_COUNT = "copies"

# One task holds all of a key's rows in a time slice. Use shorter slices for higher-volume keys.
SLICE_SETTING = "spark.clickwake.maxSliceMs"

# Keys are hashed into this many state values, each of which must fit in memory. With 0, every key
# has its own. A state folder keeps the number it was created with.
KEY_GROUPS_SETTING = "spark.clickwake.keyGroups"

_KEY_GROUP = "_key_group"
_SLICE = "slice_ms"
_CONTENT = "content"
_DUE, _SHARE = "_due_ms", "_share"
_GROUPS_PER_TASK = 8
_CHUNK_BYTES = 8 << 20
_ROWS_PER_ARRAY = 1_000
_ROWS_PER_PASSTHROUGH_BATCH = 10_000
_MAX_PARTIAL_BYTES_IN_MEMORY = 32 << 20

_STATE_SCHEMA = StructType().add("memory", "binary").add("timer_ms", "long")
_NUMBER_SCHEMA = StructType().add("number", "long")
_CONTENT_SCHEMA = StructType().add(_CONTENT, "binary")
_BUNDLE_SCHEMA = StructType().add(_KEY_GROUP, "long").add(_CONTENT, "binary")

# Takes rows sorted by partial and a mask of each partial's first row. Returns the mask to keep.
Selector = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BatchClock:
    """A micro-batch's processing time and its watermark, which runs from ``MIN_MS`` to ``MAX_MS``."""

    now_ms: int
    watermark_ms: int


@dataclass(frozen=True)
class StepResult:
    """A step's output rows, new state (``memory``, None to clear it) and next timer (``wake_ms``)."""

    rows: Iterable[tuple]
    memory: Any
    wake_ms: int | None = None


# State update function. Takes a key, its state, its new partials in time order (empty when a timer
# fires), and the clock.
Step = Callable[[tuple, Any, Iterator[Any], BatchClock], StepResult]


def get_slice_length_ms(spark: SparkSession, interval_ms: int = 0) -> int:
    """Return the longest slice length that divides both the configured one and ``interval_ms``."""
    return math.gcd(int(spark.conf.get(SLICE_SETTING, str(SECOND_MS))), interval_ms)


def key_groups(spark: SparkSession) -> int:
    """Return the number of key groups, or 0 if each key has its own state value."""
    return int(spark.conf.get(KEY_GROUPS_SETTING, "0"))


def buffer_until_watermark(stream: DataFrame, slack_ms: int = 0) -> DataFrame:
    """Buffer rows until the watermark passes them, so that micro-batches are in event-time order.

    Duplicate rows are collapsed into one, with their count in ``DUPLICATE_COUNT``. The state is
    keyed by the whole row, so there are no hot keys. A stream without event time is returned as is.

    With ``slack_ms``, rows in a time bucket of that length share one state value per task, which
    is far cheaper for large micro-batches. An on-time row is emitted in the same micro-batch either
    way, provided that the query has no other watermark. A row that is late by less than
    ``slack_ms`` may be emitted instead of dropped. Duplicates are only partly collapsed, and
    columns must not be nested.
    """
    if not has_event_time(stream):
        return stream
    if slack_ms:
        return _buffer_in_time_buckets(stream, slack_ms)
    return (
        stream.groupBy(*stream.columns)
        .agg(F.count("*").alias(DUPLICATE_COUNT))
        .drop(EVENT_TIME)
    )


def repartition_by_slice(
    stream: DataFrame, keys: Sequence[str], time_col: str, slice_ms: int
) -> DataFrame:
    """Run the :func:`build_partials` shuffle early, so columns derived later are not shuffled."""
    return stream.repartition(
        _slice_group(stream.sparkSession, keys, time_col, slice_ms)
    )


def plain_rows(rows: Iterator[tuple]) -> list[tuple]:
    """Return all rows of a partial as plain tuples, without field names."""
    return list(map(tuple, rows))


def build_partials(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_ms: int | None = None,
    select: Selector | None = None,
    condense: Callable[[Iterator[tuple]], Any] = plain_rows,
    pass_rows: bool = False,
) -> DataFrame:
    """Pre-aggregate each key's rows in a micro-batch, in parallel, for :func:`fold_partials`.

    With ``slice_ms``, a partial covers all of a key's rows in one slice of the time column
    ``order[0]``. Otherwise it covers the key's rows within a few MB of a task's input, with no
    shuffle. ``condense`` receives the rows that ``select`` kept, as sorted named tuples, and returns
    a picklable value. With key groups, each output row bundles many partials of one group, and
    ``pass_rows`` adds the input rows as serialized batches, for :func:`fold_with_passthrough`.
    """
    df = stream.drop(EVENT_TIME)
    columns, partial_keys = df.columns, [*keys, _SLICE]
    schema = extend_schema(df, keys, f"{_SLICE} bigint, {_CONTENT} binary").toNullable()
    if n_key_groups := key_groups(df.sparkSession):
        df = df.withColumn(_KEY_GROUP, F.pmod(F.xxhash64(*keys), F.lit(n_key_groups)))
        partial_keys, schema = [_KEY_GROUP, *partial_keys], _BUNDLE_SCHEMA
    arrow_schema = to_arrow_schema(schema)

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        passthrough = (
            _serialize_passthrough_rows(batch.select(columns)) if pass_rows else ()
        )
        sort_keys = [(name, "ascending") for name in (*partial_keys, *order)]
        batch = batch.sort_by(sort_keys, null_placement="at_start")
        if select:
            batch = batch.filter(
                select(batch, _first_row_mask(batch.select(partial_keys)))
            )
        make_row = partial(tuple.__new__, namedtuple("Row", columns, rename=True))
        named_rows = map(make_row, batch_rows(batch.select(columns)))
        keyed_rows = zip(batch_rows(batch.select(partial_keys)), named_rows)
        partials = (
            (*key, pickle.dumps(condense(row for _, row in members)))
            for key, members in groupby(keyed_rows, itemgetter(0))
        )
        if n_key_groups:
            partials = chain(_serialize_partials(partials), passthrough)
        return pa.record_batch(
            list(zip(*partials)) or [[]] * len(schema), schema=arrow_schema
        )

    if slice_ms is None:
        unsliced = df.withColumn(_SLICE, F.lit(0))
        return unsliced.mapInArrow(
            lambda batches: map(aggregate_batch, _coalesce_batches(batches)), schema
        )

    def aggregate_group(group: pa.Table) -> pa.Table:
        return pa.table(aggregate_batch(pa.concat_batches(group.to_batches())))

    sliced = df.withColumn(_SLICE, floor_to(order[0], slice_ms))
    grouped = sliced.groupBy(_slice_group(df.sparkSession, keys, order[0], slice_ms))
    return grouped.applyInArrow(aggregate_group, schema)


def fold_partials(
    partials: DataFrame,
    step: Step,
    schema: StructType,
    time_mode: Literal["EventTime", "ProcessingTime", "None"] = "EventTime",
) -> DataFrame:
    """Run ``step`` for each key with new partials or an expired timer, and return its output."""
    if _KEY_GROUP in partials.columns:
        packed_schema = StructType().add("rows", ArrayType(schema.toNullable()))
        processor = _KeyGroupProcessor(
            _make_key_group_step(step, time_mode), packed_schema.names
        )
        folded = partials.groupBy(_KEY_GROUP).transformWithState(
            processor, packed_schema, "append", time_mode
        )
        return folded.select(F.inline("rows"))
    grouped = partials.groupBy(*partials.columns[:-2])
    processor = _FoldProcessor(step, schema.names)
    return grouped.transformWithState(
        processor, schema.toNullable(), "append", time_mode
    )


def fold_with_passthrough(
    partials: DataFrame,
    step: Step,
    schema: StructType,
    time_mode: Literal["EventTime", "None"],
) -> DataFrame:
    """Like :func:`fold_partials` with key groups, but also return the passthrough rows.

    Passthrough rows fill the leading columns of ``schema`` and have nulls in the rest. Branching
    the stream to use its rows twice would instead duplicate all upstream operators and their state.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch["rows"].flatten().flatten(), schema=arrow_schema
            )
            for payload in batch[_CONTENT].drop_null().to_pylist():
                rows = pa.ipc.open_stream(payload).read_next_batch()
                null_cols = map(
                    partial(pa.nulls, len(rows)), arrow_schema.types[rows.num_columns :]
                )
                yield pa.record_batch([*rows.columns, *null_cols], schema=arrow_schema)

    packed_schema = StructType().add("rows", ArrayType(schema)).add(_CONTENT, "binary")
    processor = _PassthroughProcessor(_make_key_group_step(step, time_mode), ["rows"])
    folded = partials.groupBy(_KEY_GROUP).transformWithState(
        processor, packed_schema, "append", time_mode
    )
    return folded.mapInArrow(unpack, schema)


def last_marked_index(mask: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return, per row, the index of its partial's last marked row, or of its first row if none."""
    indices = np.where(mask | is_first, np.arange(len(mask)), 0)
    return np.maximum.reduceat(indices, np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]


def _buffer_in_time_buckets(stream: DataFrame, slack_ms: int) -> DataFrame:
    """Buffer rows in lists, bucketed by event time rounded up to a multiple of ``slack_ms``."""
    columns = stream.drop(EVENT_TIME).columns
    watermark_metadata = stream.schema[EVENT_TIME].metadata
    list_cols = [*columns, DUPLICATE_COUNT]
    sharded = stream.select(
        F.unix_millis(EVENT_TIME).alias(_DUE),
        F.pmod(
            F.xxhash64(*columns), F.lit(get_shuffle_partitions(stream.sparkSession))
        ).alias(_SHARE),
        *columns,
    )
    arrays = [F.array(name).alias(name) for name in columns]
    schema = sharded.select(_DUE, _SHARE, *arrays).schema.add(
        DUPLICATE_COUNT, ArrayType(LongType())
    )

    def build_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            duplicate_groups = pa.table(chunk).group_by(
                chunk.column_names, use_threads=False
            )
            counts = duplicate_groups.aggregate([([], "count_all")]).rename_columns(
                schema.names
            )
            times = counts[_DUE].to_numpy()
            # These rows advance the watermark at least this far. Rounding past it would delay some.
            min_watermark_ms = (
                times.max() - watermark_metadata["spark.watermarkDelayMs"]
            )
            due_times = np.maximum(
                times, np.minimum(times + -times % slack_ms, min_watermark_ms)
            )
            grouped = counts.set_column(0, _DUE, [due_times]).group_by(
                [_DUE, _SHARE], use_threads=False
            )
            buckets = grouped.aggregate([(name, "list") for name in list_cols])
            yield from buckets.rename_columns(schema.names).to_batches()

    buckets = sharded.mapInArrow(build_buckets, schema.toNullable())
    watermarked = buckets.select(
        F.timestamp_millis(_DUE).alias(EVENT_TIME, metadata=watermark_metadata), "*"
    )
    buffered = watermarked.groupBy(EVENT_TIME, _SHARE).agg(
        F.collect_list(F.struct(*list_cols)).alias("lists")
    )
    return buffered.select(F.inline("lists")).select(F.inline(F.arrays_zip(*list_cols)))


def _slice_group(
    spark: SparkSession, keys: Sequence[str], time_col: str, slice_ms: int
) -> Column:
    n_groups = _GROUPS_PER_TASK * get_shuffle_partitions(spark)
    return F.pmod(F.xxhash64(*keys, floor_to(time_col, slice_ms)), F.lit(n_groups))


def _first_row_mask(sorted_keys: pa.RecordBatch) -> np.ndarray:
    is_first = np.zeros(len(sorted_keys), bool)
    for column in sorted_keys.columns:
        codes = pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        is_first |= np.diff(codes, prepend=-1) != 0
    return is_first


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_partials(partials: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
    """Pickle (key, slice, content) tuples per key group. Input must be grouped by its first field."""
    for key_group, members in groupby(partials, itemgetter(0)):
        yield key_group, pickle.dumps(
            [(entry[1:-2], entry[-2], entry[-1]) for entry in members]
        )


def _serialize_passthrough_rows(rows: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Serialize rows under negative group ids, which spread across tasks regardless of key skew."""
    for start in range(0, len(rows), _ROWS_PER_PASSTHROUGH_BATCH):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_batch(rows.slice(start, _ROWS_PER_PASSTHROUGH_BATCH))
        content = sink.getvalue().to_pybytes()
        yield -1 - zlib.crc32(content), content


def _clamp_timer_ms(timer_ms: int | None) -> int | None:
    return None if timer_ms is None else min(max(timer_ms, EARLIEST_MS), LATEST_MS)


def _make_key_group_step(step: Step, time_mode: str) -> Step:
    """Wrap a per-key step as a key group step, whose timer is the earliest of its keys' timers.

    Per-key state stays pickled, so an idle key costs only a copy of its bytes.
    """

    def group_step(
        group: tuple,
        group_state: tuple | None,
        keyed_partials: Iterator,
        clock: BatchClock,
    ) -> StepResult:
        (states, timers), rows = group_state or ({}, {}), []

        def process_key(key: tuple, partials: Iterator) -> None:
            state_bytes = states.pop(key, None)
            timers.pop(key, None)
            result = step(
                key, state_bytes and pickle.loads(state_bytes), partials, clock
            )
            if result.memory is not None:
                states[key] = pickle.dumps(result.memory)
            if result.wake_ms is not None:
                timers[key] = _clamp_timer_ms(result.wake_ms)
            rows.extend(result.rows)

        for key, partials in keyed_partials:
            process_key(key, partials)
        current_ms = (
            clock.now_ms if time_mode == "ProcessingTime" else clock.watermark_ms
        )
        for key in [key for key, timer_ms in timers.items() if timer_ms <= current_ms]:
            process_key(key, iter(()))

        starts = range(0, len(rows), _ROWS_PER_ARRAY)
        arrays = [
            (list(map(tuple, rows[start : start + _ROWS_PER_ARRAY])),)
            for start in starts
        ]
        new_state = (states, timers) if states or timers else None
        return StepResult(arrays, new_state, min(timers.values(), default=None))

    return group_step


class _FoldProcessor(StatefulProcessor):
    """Runs a step per key, storing its state as value state and registering its timer."""

    _NEVER_PARKED_BYTES = 0

    def __init__(self, step: Step, output_cols: list[str]):
        self._step = step
        self._names = output_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._saved = handle.getValueState("saved", _STATE_SCHEMA)
        self._parked = handle.getMapState("parked", _NUMBER_SCHEMA, _CONTENT_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._run(key, self._in_order(rows), timerValues, fired_ms=None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._run(
            key, iter(()), timerValues, expiredTimerInfo.getExpiryTimeInMs()
        )

    def _run(
        self, key, partials: Iterator, timer_values, fired_ms: int | None
    ) -> Iterator[Row]:
        watermark_ms = timer_values.getCurrentWatermarkInMs()
        if not EARLIEST_MS <= watermark_ms < LATEST_MS:
            watermark_ms = MIN_MS if watermark_ms < EARLIEST_MS else MAX_MS
        clock = BatchClock(timer_values.getCurrentProcessingTimeInMs(), watermark_ms)

        state_bytes, old_timer_ms = self._saved.get() or (None, None)
        result = self._step(
            tuple(key), state_bytes and pickle.loads(state_bytes), partials, clock
        )
        new_timer_ms = _clamp_timer_ms(result.wake_ms)
        if old_timer_ms not in (None, new_timer_ms, fired_ms):
            self._handle.deleteTimer(old_timer_ms)
        if new_timer_ms not in (None, old_timer_ms):
            self._handle.registerTimer(new_timer_ms)
        if result.memory is not None:
            self._saved.update((pickle.dumps(result.memory), new_timer_ms))
        elif state_bytes:
            self._saved.clear()
        make_row = Row(*self._names)
        return (make_row(*row) for row in result.rows)

    def _in_order(self, partials: Iterator[Row]) -> Iterator:
        for _, contents in self._by_key(
            ((), row[_SLICE], row[_CONTENT]) for row in partials
        ):
            yield from contents

    def _by_key(self, partials: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator]]:
        """Sort each key's partials by time, spilling to the state store above a memory limit."""
        entries_by_key, n_bytes = defaultdict(list), 0
        for idx, (key, slice_ms, content) in enumerate(partials):
            n_bytes += len(content)
            in_memory = (
                n_bytes <= _MAX_PARTIAL_BYTES_IN_MEMORY
                or len(content) <= self._NEVER_PARKED_BYTES
            )
            if not in_memory:
                self._parked.updateValue((idx,), (content,))
            entries_by_key[key].append((slice_ms, idx, content if in_memory else None))
        for key, entries in entries_by_key.items():
            yield key, map(self._content, sorted(entries))
        if n_bytes > _MAX_PARTIAL_BYTES_IN_MEMORY:
            self._parked.clear()

    def _content(self, entry: tuple) -> Any:
        _, idx, content = entry
        return pickle.loads(content or self._parked.getValue((idx,))[0])


class _KeyGroupProcessor(_FoldProcessor):
    """Treats a key group as one state key. Its step receives each key with that key's partials."""

    # Spilling a partial this small would save no more memory than its sort entry uses.
    _NEVER_PARKED_BYTES = 200

    def _in_order(self, bundles: Iterator[Row]) -> Iterator:
        return self._by_key(
            entry for bundle in bundles for entry in pickle.loads(bundle[_CONTENT])
        )


class _PassthroughProcessor(_KeyGroupProcessor):
    """Forwards passthrough batches in a separate output column, without accessing state."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] < 0:
            return (Row(rows=[], content=row[_CONTENT]) for row in rows)
        return super().handleInputRows(key, rows, timerValues)

    def _run(
        self, key, partials: Iterator, timer_values, fired_ms: int | None
    ) -> Iterator[Row]:
        arrays = super()._run(key, partials, timer_values, fired_ms)
        return (Row(rows=array.rows, content=None) for array in arrays)
