"""Batch traffic reports over stored views, including all late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import HOUR_MS, SECOND_MS, floor_to
from clickwake.operators.ranking import window_top_n
from clickwake.operators.windows import (
    WINDOW_END,
    WINDOW_START,
    Windows,
    early_window_counts,
    window_counts,
    count_window_visitors,
)
from clickwake.sinks.tables import replace_partitions, replace_table
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.storage import create_scratch_folder

TUMBLING_5S = Windows.tumbling(5 * SECOND_MS)
TUMBLING_10S = Windows.tumbling(10 * SECOND_MS)
SLIDING_10S_EVERY_5S = Windows(10 * SECOND_MS, 5 * SECOND_MS)
SLIDING_10S_EVERY_2S = Windows(10 * SECOND_MS, 2 * SECOND_MS)


def url_counts(views: DataFrame, windows: Windows) -> DataFrame:
    """Count views per URL and window. Accepts batch or streaming input."""
    return window_counts(views.where(all_not_null("url")), windows, ["url"])


def count_url_buckets(
    spark: SparkSession, views: str, output: str, bucket_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Overwrite the output with view counts per URL and time bucket."""
    counts = url_counts(PAGE_VIEWS.read(spark, views), Windows.tumbling(bucket_ms))
    return replace_table(counts, output)


def url_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per URL and 10-second bucket."""
    return count_url_buckets(
        spark, PAGE_VIEWS.path_in(data_dir), create_scratch_folder(spark, "buckets")
    )


def build_leaderboard(
    spark: SparkSession,
    views: str,
    output: str,
    windows: Windows = SLIDING_10S_EVERY_5S,
) -> DataFrame:
    """Overwrite the output with each window's top two URLs, pivoted into a single row."""
    ranking = window_top_n(
        url_counts(PAGE_VIEWS.read(spark, views), windows), "url", places=2
    )
    pivot_cols = [
        F.max(F.when(F.col("place") == rank, F.col(column))).alias(f"{prefix}_{suffix}")
        for rank, prefix in enumerate(["first", "second"], 1)
        for column, suffix in [("url", "url"), ("view_count", "count")]
    ]
    return replace_table(
        ranking.groupBy(WINDOW_START, WINDOW_END).agg(*pivot_cols), output
    )


def window_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most viewed URLs in each 10-second window, sliding every 5 seconds."""
    return build_leaderboard(
        spark, PAGE_VIEWS.path_in(data_dir), create_scratch_folder(spark, "leaders")
    )


def views_per_visitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill views per visitor in 10-second windows sliding every 2 seconds."""
    return count_window_visitors(PAGE_VIEWS.load(spark, data_dir), SLIDING_10S_EVERY_2S)


def early_url_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's running view count at 1-second intervals within 10-second windows."""
    views = PAGE_VIEWS.load(spark, data_dir).where(all_not_null("url"))
    return early_window_counts(views, TUMBLING_10S, ["url"], tick_ms=SECOND_MS)


def overview(views: DataFrame, windows: Windows) -> DataFrame:
    """Summarize each window: views, visitors, views per visitor and the top URL."""
    view_count = F.col("view_count")
    has_user = F.isnotnull("user_id")
    has_url = F.isnotnull("url")
    visitor_stats = (
        window_counts(views, windows, ["user_id"])
        .groupBy(WINDOW_START)
        .agg(
            F.sum(view_count).alias("view_count"),
            F.sum(F.when(has_user, 0).otherwise(view_count)).alias("anonymous_count"),
            F.count("user_id").alias("visitor_count"),
        )
    )
    top_url = F.min(
        F.when(has_url, F.struct((-view_count).alias("negated_count"), "url"))
    )
    url_stats = (
        window_counts(views, windows, ["url"])
        .groupBy(WINDOW_START)
        .agg(F.count("url").alias("url_count"), top_url.alias("leader"))
    )
    signed_in_views = F.col("view_count") - F.col("anonymous_count")
    return visitor_stats.join(url_stats, WINDOW_START).select(
        *visitor_stats.columns,
        "url_count",
        F.try_divide(signed_in_views, "visitor_count").alias("views_per_visitor"),
        F.col("leader.url").alias("top_url"),
        (-F.col("leader.negated_count")).alias("top_url_count"),
    )


def build_traffic_overview(
    spark: SparkSession, views: str, output: str, windows: Windows = TUMBLING_10S
) -> DataFrame:
    """Write the dashboard table partitioned by UTC hour, overwriting only hours in the input."""
    summary = overview(PAGE_VIEWS.read(spark, views), windows)
    by_hour = summary.withColumn("hour_start_ms", floor_to(WINDOW_START, HOUR_MS))
    # Each hour has a fixed number of windows, so each partition fits in one small file.
    return replace_partitions(
        by_hour.repartition("hour_start_ms"), output, ["hour_start_ms"]
    )


def traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table, with one row per 10-second window."""
    output = create_scratch_folder(spark, "overview")
    return build_traffic_overview(spark, PAGE_VIEWS.path_in(data_dir), output).drop(
        "hour_start_ms"
    )
