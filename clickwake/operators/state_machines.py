"""State machines defined by a transition table of ``machine, from_state, symbol, to_state``.

Every machine starts in ``initial``. A transition to ``matched`` accepts the event and leaves the
state unchanged. A transition to ``terminal``, or an event with no transition, resets the machine.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from itertools import chain

import pyarrow.dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.rows import batch_rows
from clickwake.operators.automata import run_automaton
from clickwake.operators.timeline import Timeline
from clickwake.plans.lineage import create_local_relation
from clickwake.storage import resolve_arrow_path, create_scratch_folder

INITIAL = "initial"
MATCHED = "matched"
TERMINAL = "terminal"

# Each task holds all transitions of its machines. Up to this many are serialized in its closure.
MAX_TRANSITIONS = 200_000

_STEP_CACHE_SIZE = 4_096

Transition = tuple[str, str, str, str]
JointState = tuple[str, ...]
MachineState = tuple[int, str]  # (machine index, state)


class StateMachines:
    """State machines that run in lockstep. Their joint state has one entry per machine."""

    state_type = "array<string>"

    def __init__(
        self, names: Sequence[str], transitions: Callable[[], Iterable[Transition]]
    ):
        self.names = list(names)
        self._transitions = transitions

    @cached_property
    def _moves(self) -> list[dict[tuple[str, str], str]]:
        transition_tables = {name: {} for name in self.names}
        for machine, source, symbol, target in self._transitions():
            special_targets = {MATCHED: source, TERMINAL: INITIAL}
            transition_tables[machine][source, symbol] = special_targets.get(
                target, target
            )
        return list(transition_tables.values())

    def enter(self, saved_state: Sequence[str] | None) -> JointState:
        return (
            (INITIAL,) * len(self.names) if saved_state is None else tuple(saved_state)
        )

    def stepper(self) -> Callable[[JointState, str | None], JointState]:
        @lru_cache(_STEP_CACHE_SIZE)
        def step(state: JointState, symbol: str | None) -> JointState:
            return tuple(
                self._move(machine_state, symbol) for machine_state in enumerate(state)
            )

        return step

    def summarize(self, symbols: Iterable[str | None]) -> dict[MachineState, str]:
        """Map every start state of every machine to its end state after consuming ``symbols``.

        Paths are merged when they converge, which for most machines happens within a few rows.
        """

        @lru_cache(_STEP_CACHE_SIZE)
        def advance(
            active_states: tuple[MachineState, ...], symbol: str | None
        ) -> tuple[tuple, list[int]]:
            indices: dict[MachineState, int] = {}
            targets = [
                (source[0], self._move(source, symbol)) for source in active_states
            ]
            new_indices = [
                indices.setdefault(target, len(indices)) for target in targets
            ]
            return tuple(indices), new_indices

        start_states = active_states = tuple(
            (machine_index, state)
            for machine_index, transitions in enumerate(self._moves)
            for state in {INITIAL, *transitions.values()}
        )
        state_indices = range(len(start_states))
        for symbol in symbols:
            active_states, new_indices = advance(active_states, symbol)
            if len(active_states) < len(new_indices):
                state_indices = [new_indices[index] for index in state_indices]
        return {
            start: active_states[index][1]
            for start, index in zip(start_states, state_indices)
        }

    def skip(self, state: JointState, summary: dict[MachineState, str]) -> JointState:
        return tuple(summary[machine_state] for machine_state in enumerate(state))

    def _move(self, machine_state: MachineState, symbol: str | None) -> str:
        machine_index, state = machine_state
        return self._moves[machine_index].get((state, symbol), INITIAL)


def run_state_machines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    symbol_col: str,
    transitions: DataFrame,
    max_transitions: int = MAX_TRANSITIONS,
) -> DataFrame:
    """Run every machine over each key's events and return the accepted events.

    A transition table too large to broadcast is split by machine and run in several passes. A
    single machine that is still too large is written to shared storage for the tasks to read.
    """
    spark = rows.sparkSession
    table = transitions.select("machine", "from_state", symbol_col, "to_state")
    transition_rows = list(map(tuple, table.limit(max_transitions + 1).collect()))
    names = sorted({machine for machine, *_ in transition_rows})

    def run(machines: StateMachines, machine_transitions: DataFrame) -> DataFrame:
        accepting = machine_transitions.where(F.col("to_state") == MATCHED)
        return (
            run_automaton(Timeline.of(rows, keys, order), machines, symbol_col)
            .select(
                "*", F.posexplode("state_before").alias("_machine_no", "from_state")
            )
            .withColumn(
                "machine", F.lit(names).cast("array<string>")[F.col("_machine_no")]
            )
            .join(accepting, ["machine", "from_state", symbol_col], "semi")
            .drop("_machine_no", "state_before", "state_after")
        )

    def run_subset(subset: DataFrame) -> DataFrame:
        return run_state_machines(
            rows, keys, order, symbol_col, subset, max_transitions
        )

    if len(transition_rows) <= max_transitions:
        broadcast_df = F.broadcast(
            create_local_relation(spark, transition_rows, table.schema)
        )
        return run(StateMachines(names, lambda: transition_rows), broadcast_df)
    if len(names) > 1:
        in_first_subset = F.col("machine") < names[len(names) // 2]
        first_result = run_subset(table.where(in_first_subset))
    else:
        in_first_subset = F.col("machine") == names[0]
        folder = f"{create_scratch_folder(spark, 'machine')}/moves"
        table.where(in_first_subset).write.parquet(folder)
        machine = StateMachines(names, partial(_read_transitions, folder))
        first_result = run(machine, spark.read.parquet(folder))
    return first_result.unionByName(run_subset(table.where(~in_first_subset)))


def _read_transitions(folder: str) -> Iterator[Transition]:
    filesystem, path = resolve_arrow_path(folder)
    batches = pyarrow.dataset.dataset(path, filesystem=filesystem).to_batches()
    return chain.from_iterable(map(batch_rows, batches))
