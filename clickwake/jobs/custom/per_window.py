"""User-defined functions applied per key and window."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import SECOND_MS
from clickwake.operators.user_code import accumulate_groups, process_windows
from clickwake.operators.windows import WINDOW_START, Windows, window_counts
from clickwake.sources.tables import PAGE_VIEWS

TUMBLING_10S = Windows.tumbling(10 * SECOND_MS)


class ViewsPerVisitorAggregator:
    """Computes views per visitor. Expects one row per distinct visitor with a ``view_count``."""

    def create(self) -> tuple[int, int]:
        return 0, 0

    def add(self, state: tuple[int, int], visitor: tuple) -> tuple[int, int]:
        return state[0] + visitor.view_count, state[1] + 1

    def merge(self, state: tuple[int, int], other: tuple[int, int]) -> tuple[int, int]:
        return state[0] + other[0], state[1] + other[1]

    def result(self, state: tuple[int, int]) -> tuple[int, int, int]:
        view_count, visitor_count = state
        return view_count, visitor_count, view_count // visitor_count


def custom_window_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views per distinct visitor by URL and 10-second window, using a Python aggregator.

    Spark deduplicates visitors first. A set of users in the aggregation state would give the
    same result, but for a hot URL that set would have to fit in one task's memory.
    """
    views = PAGE_VIEWS.load(spark, data_dir).where(all_not_null("url", "user_id"))
    keys = ["url", WINDOW_START]
    visitors = window_counts(views, TUMBLING_10S, ["url", "user_id"]).select(
        *keys, "view_count"
    )
    schema = "view_count bigint, visitor_count bigint, whole_ratio bigint"
    return accumulate_groups(visitors, keys, ViewsPerVisitorAggregator(), schema)


def longest_pause(
    key: tuple, start_ms: int, end_ms: int, views: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield a window's view count, its first and last URL, and its longest inactivity gap."""
    first = last = next(views)
    count, max_gap_ms = 1, first.ts_ms - start_ms
    for view in views:
        count = count + 1
        max_gap_ms = max(max_gap_ms, view.ts_ms - last.ts_ms)
        last = view
    yield count, first.url, last.url, max(max_gap_ms, end_ms - last.ts_ms)


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest gap per 10-second window by processing all its rows in Python."""
    views = (
        PAGE_VIEWS.load(spark, data_dir)
        .where(all_not_null("user_id"))
        .drop("received_ms")
    )
    schema = (
        "view_count bigint, first_url string, last_url string, longest_pause_ms bigint"
    )
    windowed = TUMBLING_10S.assign(views)
    order_cols = ["ts_ms", "view_id"]
    return process_windows(
        windowed, TUMBLING_10S, ["user_id"], order_cols, longest_pause, schema
    )
