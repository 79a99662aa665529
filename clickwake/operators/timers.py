"""Event-time timers that emit results a fixed delay after an event."""

from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.time import MAX_MS, add_millis
from clickwake.operators.automata import run_automaton
from clickwake.operators.event_time import group_by_due_time
from clickwake.operators.running import build_running_sum_timeline


def schedule_followups(
    df: DataFrame, id_col: str, time: str, delay_ms: int
) -> DataFrame:
    """Emit an ``arrival`` per row, and a ``followup`` ``delay_ms`` after each distinct timestamp.

    An event-time stream emits arrivals immediately and follow-ups when the watermark reaches them.
    """
    valid_df = df.where(F.col(time).isNotNull())
    arrivals_df = valid_df.select(
        F.lit("arrival").alias("kind"), id_col, F.col(time).alias("at_ms")
    )
    grouped = group_by_due_time(
        valid_df.withColumn("at_ms", add_millis(time, delay_ms)), ["at_ms"], "at_ms"
    )
    followups_df = grouped.count().select(F.lit("followup").alias("kind"), "at_ms")
    return arrivals_df.unionByName(followups_df, allowMissingColumns=True)


@dataclass(frozen=True)
class _ReportTimerAutomaton:
    """State machine that tracks a key's latest report time, whether pending or already fired."""

    period_ms: int
    state_type = "bigint"

    def enter(self, stored_state: int | None) -> int | None:
        return stored_state

    def stepper(self) -> Callable[[int | None, int], int]:
        return self._step

    def _step(self, report_ms: int | None, event_ms: int) -> int:
        if report_ms is not None and event_ms <= report_ms:
            return report_ms
        return min(event_ms + self.period_ms, MAX_MS)

    def summarize(self, event_times: Iterable[int]) -> tuple[list[int], dict[int, int]]:
        """Return the candidate starts of the segment's first period, and the final state for each.

        A report carried over from earlier rows is due within one period of the segment's first
        event. That leaves at most ``period_ms + 2`` candidates, whose timers tend to converge.
        """
        starts: list[int] = []
        timers: deque[tuple[int, list[int]]] = deque()
        for event_ms in event_times:
            rescheduled: list[int] = []
            while timers and timers[0][0] < event_ms:
                smaller_group, rescheduled = sorted(
                    (rescheduled, timers.popleft()[1]), key=len
                )
                rescheduled += smaller_group
            if not starts or starts[-1] < min(event_ms, starts[0] + self.period_ms + 1):
                starts.append(event_ms)
                rescheduled.append(event_ms)
            if rescheduled:
                timers.append((self._step(None, event_ms), rescheduled))
        return starts, {
            start: report_ms for report_ms, group in timers for start in group
        }

    def skip(
        self, report_ms: int | None, summary: tuple[list[int], dict[int, int]]
    ) -> int:
        starts, final_states = summary
        start_index = 0 if report_ms is None else bisect_right(starts, report_ms)
        return (
            final_states[starts[start_index]]
            if start_index < len(starts)
            else report_ms
        )


def periodic_totals(
    counts_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period_ms: int,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Return each key's cumulative ``count`` at every ``report_ms`` scheduled by its events.

    If no report is pending, an event schedules one ``period_ms`` later. The report covers all
    events up to and including that time. The first ``order`` column must be the timestamp. Each
    row represents ``count`` events, and ``initial_df`` holds each key's starting ``count``.
    """
    timeline = build_running_sum_timeline(
        counts_df, keys, order, {"count": F.col("count")}, initial_df
    )
    return (
        run_automaton(timeline, _ReportTimerAutomaton(period_ms), order[0])
        .groupBy(*keys, F.col("state_after").alias("report_ms"))
        .agg(F.max("count").alias("count"))
    )
