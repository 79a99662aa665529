"""Parallel stateful scans, where each row's state depends on the previous row.

A hot key's segments must be processed in parallel rather than in sequence. So each hot segment is
first summarized as a mapping from every possible entry state to the resulting exit state. Chaining
these few summaries gives each segment its actual entry state, and then all segments are scanned
in parallel.
"""

import json
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickwake.functions.rows import extend_schema, map_sorted_groups, python_values
from clickwake.operators.timeline import CARRY, Timeline
from clickwake.plans.skew import SEGMENT


class Automaton(Protocol):
    """State machine interface for :func:`run_automaton`."""

    state_type: str

    def enter(self, json_value: Any) -> Hashable:
        """Return the state for a JSON value of ``state_type``, or the initial state for None."""

    def stepper(self) -> Callable[[Hashable, Any], Hashable]:
        """Return the ``(state, symbol) -> next state`` transition function. Called once per task."""

    def summarize(self, symbols: Iterable[Any]) -> Any:
        """Summarize a segment as plain values whose size is independent of its row count."""

    def skip(self, state: Hashable, summary: Any) -> Hashable:
        """Return a segment's exit state, given its entry state and summary."""


def run_automaton(
    timeline: Timeline, automaton: Automaton, symbol_col: str
) -> DataFrame:
    """Run an automaton over each key's symbols, adding ``state_before`` and ``state_after``."""
    with_start_flags = timeline.with_columns(
        _opens=F.row_number().over(timeline.within_segment()) == 1
    )
    # Serialize entry states as JSON because Spark is very slow at converting null arrays to Arrow.
    rows = with_start_flags.frame.withColumn("_entry", F.lit(None).cast("string"))
    if timeline.has_hot_keys:
        rows = with_start_flags.with_carries(
            _compute_entry_states(timeline, automaton, symbol_col)
        )
        rows = rows.withColumn("_entry", F.when(F.col("_opens"), F.col(CARRY)))

    input_cols = timeline.rows().columns
    state_fields_ddl = (
        f"state_before {automaton.state_type}, state_after {automaton.state_type}"
    )
    schema = extend_schema(rows, input_cols, state_fields_ddl)
    arrow_type = to_arrow_type(schema["state_after"].dataType)

    def add_state_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = automaton.enter(None)
        transition = automaton.stepper()
        for batch in batches:
            start_flags = batch["_opens"].to_numpy(zero_copy_only=False)
            entry_states = iter(python_values(batch["_entry"].filter(batch["_opens"])))
            state_history = [state]
            for is_segment_start, symbol in zip(
                start_flags.tolist(), python_values(batch[symbol_col])
            ):
                if is_segment_start:
                    state = _decode_entry_state(automaton, next(entry_states))
                    state_history.append(state)
                state = transition(state, symbol)
                state_history.append(state)
            states = pa.array(state_history, arrow_type)
            after_indices = np.cumsum(start_flags + 1)
            yield (
                batch.select(input_cols)
                .append_column("state_before", states.take(after_indices - 1))
                .append_column("state_after", states.take(after_indices))
            )

    sorted_rows = rows.sortWithinPartitions(*timeline.keys, SEGMENT, *timeline.order)
    return sorted_rows.select(*input_cols, "_opens", "_entry").mapInArrow(
        add_state_columns, schema
    )


def _decode_entry_state(automaton: Automaton, state_json: str | None) -> Hashable:
    return automaton.enter(None if state_json is None else json.loads(state_json)[0])


def _compute_entry_states(
    timeline: Timeline, automaton: Automaton, symbol_col: str
) -> DataFrame:
    segment_keys = [*timeline.keys, SEGMENT]

    def summarize_segment(segment: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        yield *segment, pickle.dumps(automaton.summarize(row.symbol for row in rows))

    def chain_summaries(key: tuple, segments: Iterator[tuple]) -> Iterator[tuple]:
        state = automaton.enter(None)
        for segment in segments:
            yield *segment[: len(key) + 1], json.dumps([state])
            state = automaton.skip(state, pickle.loads(segment.summary))

    hot_rows = timeline.hot_rows().select(
        *segment_keys, *timeline.order, F.col(symbol_col).alias("symbol")
    )
    schema = extend_schema(hot_rows, segment_keys, "summary binary")
    summaries = map_sorted_groups(
        hot_rows, segment_keys, timeline.order, summarize_segment, schema
    )
    schema = extend_schema(hot_rows, segment_keys, f"{CARRY} string")
    return map_sorted_groups(
        summaries, timeline.keys, [SEGMENT], chain_summaries, schema
    )
