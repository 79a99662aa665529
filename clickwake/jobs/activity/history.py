"""Per-user running aggregates over historical page views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import SECOND_MS
from clickwake.operators import running
from clickwake.operators.timers import periodic_totals
from clickwake.sources.tables import PAGE_VIEWS, VIEW_ARRIVAL_ORDER

REPORT_EVERY_VIEWS = 5
REPORT_PERIOD_MS = 10 * SECOND_MS


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Filter out views with a null user ID or event time."""
    return views.where(all_not_null("user_id", "ts_ms"))


def format_mean_reports(means: DataFrame) -> DataFrame:
    """Select and rename the ``every_nth_mean`` output columns for the page view report."""
    return means.select(
        "user_id",
        F.col("row_no").alias("view_no"),
        "view_id",
        F.col("mean").alias("mean_ts_ms"),
    )


def running_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's first URL and running minimum and maximum event time at each view."""
    views = filter_valid_views(PAGE_VIEWS.load(spark, data_dir))
    extremes = running.running_extremes(
        views, ["user_id"], VIEW_ARRIVAL_ORDER, "ts_ms", kept=["url"]
    )
    return extremes.select("view_id", "user_id", "first_url", "min_ts_ms", "max_ts_ms")


def running_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's running view count and the most active user as of each view."""
    views = (
        PAGE_VIEWS.load(spark, data_dir).select(*VIEW_ARRIVAL_ORDER, "user_id").dropna()
    )
    return running.running_leader(views, "user_id", VIEW_ARRIVAL_ORDER).select(
        "view_id",
        "user_id",
        F.col("key_count").alias("user_count"),
        F.col("leader").alias("leader_id"),
        "leader_count",
    )


def fifth_view_average_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each user's running mean event time at every fifth view."""
    views = filter_valid_views(PAGE_VIEWS.load(spark, data_dir))
    return format_mean_reports(
        running.every_nth_mean(
            views, ["user_id"], VIEW_ARRIVAL_ORDER, "ts_ms", REPORT_EVERY_VIEWS
        )
    )


def periodic_totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill periodic reports of each user's cumulative view count.

    A view schedules a report for ten seconds later, unless one is already pending for that user.
    """
    views = filter_valid_views(PAGE_VIEWS.load(spark, data_dir))
    counts = views.select("user_id", "ts_ms", "view_id", F.lit(1).alias("count"))
    reports = periodic_totals(
        counts, ["user_id"], ["ts_ms", "view_id"], REPORT_PERIOD_MS
    )
    return reports.withColumnRenamed("count", "view_count")
