"""Saturating arithmetic on timestamps in epoch milliseconds.

Producers can send any 64-bit integer as a timestamp. These helpers clamp results to that range
instead of overflowing, so that a single extreme value cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

MIN_MS = -(2**63)
MAX_MS = 2**63 - 1


def floor_to(ts_ms: ColumnOrName, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms``, including timestamps before 1970."""
    ts_ms = as_column(ts_ms)
    min_multiple = MIN_MS + -MIN_MS % step_ms
    return F.when(ts_ms < min_multiple, MIN_MS).otherwise(
        ts_ms - F.pmod(ts_ms, F.lit(step_ms))
    )


def add_millis(ts_ms: ColumnOrName, offset_ms: int) -> Column:
    """Add a signed millisecond offset to a timestamp."""
    ts_ms = as_column(ts_ms)
    if offset_ms > 0:
        return F.when(ts_ms > MAX_MS - offset_ms, MAX_MS).otherwise(ts_ms + offset_ms)
    if offset_ms < 0:
        return F.when(ts_ms < MIN_MS - offset_ms, MIN_MS).otherwise(ts_ms + offset_ms)
    return ts_ms


def diff_millis(end_ms: ColumnOrName, start_ms: ColumnOrName) -> Column:
    """Return the signed difference ``end_ms - start_ms`` in milliseconds."""
    end_ms = as_column(end_ms)
    start_ms = as_column(start_ms)
    overflow_limit = F.when(end_ms > start_ms, MAX_MS).when(end_ms < start_ms, MIN_MS)
    return F.coalesce(F.try_subtract(end_ms, start_ms), overflow_limit)
