"""Late-data detection by replaying rows in arrival order.

Spark advances a stream's watermark once per micro-batch, so which rows it drops depends on batch
boundaries. Here the watermark advances after every row, which makes the result deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import ColumnOrName, all_not_null
from clickwake.functions.time import floor_to, add_millis
from clickwake.operators.running import running_sums
from clickwake.operators.timeline import Timeline, running_max, running_min
from clickwake.operators.windows import WINDOW_START, Windows
from clickwake.plans.lineage import materialize

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class LatenessPolicy:
    """Defines when tumbling windows close and how long they accept late updates afterwards."""

    window_ms: int
    disorder_ms: int
    allowed_lateness_ms: int = 0

    @property
    def windows(self) -> Windows:
        """The windows to which the policy applies."""
        return Windows.tumbling(self.window_ms)


def watermark_after(time_col: ColumnOrName, disorder_ms: int = 0) -> Column:
    """Return the watermark implied by an event time: the last millisecond considered complete."""
    return add_millis(time_col, -disorder_ms - 1)


def with_watermarks(
    df: DataFrame, arrival_cols: Sequence[str], policies: Mapping[str, Column]
) -> DataFrame:
    """Add each policy's watermark at row arrival: the maximum candidate over all earlier rows.

    A policy is an expression for a row's candidate watermark, usually :func:`watermark_after`, or
    null for rows that should not advance it. The result is null until an earlier row has a
    non-null candidate.
    """
    measures = {name: running_max(candidate) for name, candidate in policies.items()}
    return Timeline.of(df, [], arrival_cols).before(**measures).rows()


def classify_lateness(
    df: DataFrame,
    arrival_cols: Sequence[str],
    policy: LatenessPolicy,
    initial_watermark_ms: int | None = None,
    time_col: str = "ts_ms",
) -> DataFrame:
    """Add each row's window, the ``watermark_ms`` at its arrival, and its ``lateness``.

    Lateness depends on the window, not the row's own timestamp. A row is ``ON_TIME`` while its
    window is open, ``LATE`` within the allowed lateness after that, and then ``TOO_LATE``.
    """
    candidate = watermark_after(time_col, policy.disorder_ms)
    watermarked = with_watermarks(
        df.where(all_not_null(time_col)), arrival_cols, {"watermark_ms": candidate}
    )
    watermark = F.greatest("watermark_ms", F.lit(initial_watermark_ms))
    close_time = policy.windows.last_ms()
    lateness = (
        F.when(
            watermark >= add_millis(close_time, policy.allowed_lateness_ms), TOO_LATE
        )
        .when(watermark >= close_time, LATE)
        .otherwise(ON_TIME)
    )
    columns = {"watermark_ms": watermark, "lateness": lateness}
    return policy.windows.assign(watermarked, time_col).withColumns(columns)


def compute_window_firings(
    classified: DataFrame, keys: Sequence[str], arrival_cols: Sequence[str]
) -> DataFrame:
    """Return every ``view_count`` that windows emit for the classified rows.

    There is one ``firing`` named ``close`` for a window's on-time rows, with null arrival columns,
    and one named ``late`` for each row within the allowed lateness.
    """
    is_late = F.col("lateness") == LATE
    increments = (
        classified.where(F.col("lateness") != TOO_LATE)
        .groupBy(
            *keys,
            WINDOW_START,
            F.when(is_late, "late").otherwise("close").alias("firing"),
            *(F.when(is_late, F.col(name)).alias(name) for name in arrival_cols),
        )
        .count()
    )
    increments = materialize(increments, "firings")
    sums = {"view_count": F.col("count")}
    return running_sums(increments, [*keys, WINDOW_START], arrival_cols, sums).drop(
        "count"
    )


def compute_closing_watermarks(
    df: DataFrame,
    arrival_cols: Sequence[str],
    policy: LatenessPolicy,
    time_col: str = "ts_ms",
) -> DataFrame:
    """Return the ``closing_watermark_ms`` that closed each non-empty tumbling window.

    It is null for windows still open at the end of the input. The result may include empty windows.
    """
    size_ms = policy.window_ms
    disorder_ms = policy.disorder_ms
    watermark = watermark_after(time_col, disorder_ms).alias("watermark_ms")
    event_window = floor_to(time_col, size_ms)
    latest_closed = floor_to(add_millis(time_col, -disorder_ms - size_ms), size_ms)
    markers = F.stack(
        F.lit(2),
        event_window,
        F.lit(None),
        latest_closed,
        F.struct(*arrival_cols, watermark),
    )
    first_closing_rows = (
        df.where(F.col(time_col).isNotNull())
        .select(markers.alias(WINDOW_START, "closer"))
        .groupBy(WINDOW_START)
        .agg(F.min("closer").alias("closer"))
    )
    # A row that closes a window also closes every earlier one that is still open.
    timeline = Timeline.of(
        materialize(first_closing_rows, "closers"), [], [WINDOW_START]
    ).reversed()
    closing_rows = timeline.running(closer=running_min("closer")).rows()
    return closing_rows.select(
        WINDOW_START, F.col("closer.watermark_ms").alias("closing_watermark_ms")
    )
