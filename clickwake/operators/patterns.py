"""Pattern matching over each key's event sequence.

A pattern is a mapping from step names to row conditions, in the order in which the steps must
occur. A match is one row with the keys and one struct per step, holding that step's event.
Do not filter out events that should interrupt a pattern before calling these functions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import null_as_false
from clickwake.functions.time import add_millis
from clickwake.operators.timeline import Timeline, running_last, total

Pattern = Mapping[str, Column]


def repeat_condition(condition: Column, step_names: Sequence[str]) -> Pattern:
    """Build a pattern that uses the same condition for every step."""
    return dict.fromkeys(step_names, condition)


def match_adjacent(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], pattern: Pattern
) -> DataFrame:
    """Match a pattern against strictly consecutive events. Matches may overlap."""
    steps = list(pattern)
    match_flags = F.struct(
        *(condition.alias(name) for name, condition in pattern.items())
    )
    current = F.struct(
        _event_struct(df, keys).alias("event"), match_flags.alias("fits")
    )
    step_cols = {name: f"_step_{name}" for name in steps}
    timeline = (
        Timeline.of(df, keys, order)
        .with_columns(**{step_cols[steps[-1]]: current})
        .lagged(
            step_cols[steps[-1]], [step_cols[name] for name in reversed(steps[:-1])]
        )
    )
    return (
        timeline.rows()
        .where(
            reduce(
                and_,
                (F.col(column)["fits"][name] for name, column in step_cols.items()),
            )
        )
        .select(
            *keys,
            *(F.col(column)["event"].alias(name) for name, column in step_cols.items()),
        )
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Find each maximal run of consecutive events that meet a condition (gaps and islands).

    Returns the keys, the ``length``, and the order columns of its ``first`` and ``last`` event.
    """
    run_id = total((~null_as_false(condition)).cast("int"))
    position = F.struct(*order)
    return (
        Timeline.of(df, keys, order)
        .running(_run=run_id)
        .rows()
        .where(condition)
        .groupBy(*keys, "_run")
        .agg(
            F.count("*").alias("length"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
        )
        .drop("_run")
    )


def match_followed_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], pattern: Pattern
) -> DataFrame:
    """For each event matching the first step, find the next match for each later step in order.

    Intervening events are ignored, and matches may share events. An unmatched step is null, as are
    all steps after it. Scanning in reverse order avoids a self-join.
    """
    first_step, *later_steps = pattern
    event = _event_struct(df, keys)
    timeline = Timeline.of(
        df.where(reduce(or_, pattern.values())), keys, order
    ).reversed()
    for index in reversed(range(len(later_steps))):
        rest = [F.col("_ahead")[name].alias(name) for name in later_steps[index + 1 :]]
        suffix_match = F.when(
            pattern[later_steps[index]],
            F.struct(event.alias(later_steps[index]), *rest),
        )
        timeline = timeline.before(_ahead=running_last(suffix_match))
    step_cols = [F.col("_ahead")[name].alias(name) for name in later_steps]
    return (
        timeline.rows()
        .where(pattern[first_step])
        .select(*keys, event.alias(first_step), *step_cols)
    )


def matched_within(first_step: str, step: str, time_col: str, limit_ms: int) -> Column:
    """Return whether ``step`` matched strictly less than ``limit_ms`` after ``first_step``."""
    return null_as_false(
        F.col(step)[time_col] <= add_millis(F.col(first_step)[time_col], limit_ms - 1)
    )


def _event_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))
