"""Sessionize stored page views and compute landing page metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import null_as_false, all_not_null
from clickwake.functions.time import MINUTE_MS, add_millis
from clickwake.operators.routing import union_tagged
from clickwake.operators.timeline import Timeline, running_last
from clickwake.sinks.tables import replace_table
from clickwake.sources.tables import ORDER_EVENTS, PAGE_VIEWS
from clickwake.storage import create_scratch_folder

SESSION_GAP_MS = 30 * MINUTE_MS

# On timestamp ties views sort first, so an order can be attributed to the view's session.
_VIEW, _ORDER = 0, 1


def sessionize_views(
    views: DataFrame, events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row per session, grouping a user's consecutive views less than ``gap_ms`` apart.

    A session is ``converted`` if the user created an order during it or in the inactivity gap that
    ended it. Views and orders are unioned into one timeline, which avoids joining them and lets a
    hot user key be split across partitions.
    """
    page_views = views.where(all_not_null("url")).select(
        "user_id", "ts_ms", "view_id", "url"
    )
    orders = events.where(F.col("event_type") == "create").select("user_id", "ts_ms")
    activity = union_tagged({_VIEW: page_views, _ORDER: orders}).where(
        all_not_null("user_id", "ts_ms")
    )

    is_view = F.col("side") == _VIEW
    view_time = F.when(is_view, F.col("ts_ms"))
    within_gap = null_as_false(
        F.col("ts_ms") <= add_millis("previous_view_ms", gap_ms - 1)
    )
    landing_view = F.when(is_view & ~within_gap, F.struct("ts_ms", "url"))
    return (
        Timeline.of(activity, ["user_id"], ["ts_ms", "side", "view_id"])
        .before(previous_view_ms=running_last(view_time))
        .running(landing=running_last(landing_view))
        .rows()
        .where(is_view | within_gap)
        .withColumns(
            {"first_ts_ms": F.col("landing.ts_ms"), "landing_url": F.col("landing.url")}
        )
        .groupBy("user_id", "first_ts_ms", "landing_url")
        .agg(
            F.max(view_time).alias("last_ts_ms"),
            F.count(view_time).alias("view_count"),
            F.bool_or(~is_view).alias("converted"),
        )
    )


def compute_landing_page_metrics(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by landing page. A bounce is a session with a single view."""
    return sessions.groupBy("landing_url").agg(
        F.count("*").alias("visit_count"),
        F.count_if(F.col("view_count") == 1).alias("bounce_count"),
        F.count_if("converted").alias("converted_count"),
        F.sum("view_count").alias("view_count"),
        F.mean(F.col("last_ts_ms") - F.col("first_ts_ms")).alias("mean_duration_ms"),
    )


def report_landing_pages(
    spark: SparkSession,
    views: str,
    events: str,
    output: str,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Overwrite ``visits`` with one row per session and ``report`` with landing page metrics."""
    sessions = sessionize_views(
        PAGE_VIEWS.read(spark, views), ORDER_EVENTS.read(spark, events), gap_ms
    )
    stored_sessions = replace_table(sessions, f"{output}/visits")
    return replace_table(
        compute_landing_page_metrics(stored_sessions), f"{output}/report"
    )


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session, bounce and conversion metrics per landing page."""
    input_paths = PAGE_VIEWS.path_in(data_dir), ORDER_EVENTS.path_in(data_dir)
    return report_landing_pages(
        spark, *input_paths, create_scratch_folder(spark, "landing-pages")
    )
