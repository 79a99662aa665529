"""Reconciliation of records from two sources within a time tolerance.

Both sources arrive in one DataFrame with a ``side`` column, so they are sorted together rather
than joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import null_as_false
from clickwake.functions.time import add_millis
from clickwake.operators.timeline import Timeline, running_last


def reconcile(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sides: tuple[str, str],
    tolerance_ms: int,
    is_complete: bool = True,
) -> DataFrame:
    """Match records one-to-one. ``order`` must start with the time column.

    A record stays pending for up to ``tolerance_ms``. If the next record in that interval is from
    the other side, they match and both are consumed; if it is from the same side, it replaces the
    pending record, which is dropped. Returns the keys and a struct named after each side, for
    every match and every record that timed out. Unless ``is_complete`` is true, a key's last
    record may still be matched later and is not reported as unmatched.
    """
    time_col = order[0]
    record = F.struct(*(name for name in df.columns if name not in keys))
    # In a run of records from alternating sides with gaps within tolerance, the 1st matches the
    # 2nd, the 3rd the 4th, and so on. So a record completes a match if the other side began the run.
    timeline = (
        Timeline.of(df, keys, order)
        .lagged(record, ["_previous"])
        .running(
            _leading_side=running_last(
                F.when(~_matches_previous(time_col, tolerance_ms), F.col("side"))
            )
        )
        .reversed()
        .lagged(time_col, ["_next_time"])
    )
    completes_match = F.col("side") != F.col("_leading_side")
    timed_out = ~null_as_false(
        F.col("_next_time") <= add_millis(time_col, tolerance_ms)
    )
    if not is_complete:
        timed_out &= F.col("_next_time").isNotNull()
    side_cols = [
        F.when(F.col("side") == side, record)
        .when(completes_match, F.col("_previous"))
        .alias(side)
        for side in sides
    ]
    return timeline.rows().where(completes_match | timed_out).select(*keys, *side_cols)


def flag_match_candidates(
    df: DataFrame, keys: Sequence[str], time_col: str, tolerance_ms: int
) -> DataFrame:
    """Add ``answers``: whether the previous record is from the other side and within tolerance.

    The closest pair from opposite sides is always adjacent, so a key has such a pair within the
    tolerance if and only if one of its records is flagged.
    """
    previous = F.struct(time_col, "side")
    order = [time_col, *(name for name in df.columns if name not in (*keys, time_col))]
    timeline = Timeline.of(df, keys, order).lagged(previous, ["_previous"])
    return (
        timeline.rows()
        .withColumn("answers", _matches_previous(time_col, tolerance_ms))
        .drop("_previous")
    )


def _matches_previous(time_col: str, tolerance_ms: int) -> Column:
    previous = F.col("_previous")
    within_tolerance = F.col(time_col) <= add_millis(previous[time_col], tolerance_ms)
    return null_as_false(within_tolerance & (previous["side"] != F.col("side")))
