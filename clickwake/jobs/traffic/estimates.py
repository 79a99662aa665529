"""Sketch-based traffic estimates for time ranges too long to track every user or URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import HOUR_MS, MINUTE_MS, floor_to
from clickwake.jobs.traffic.streams import replay_views, stream_views_with_event_time
from clickwake.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    find_heavy_hitters,
    merge_sketches,
)
from clickwake.operators.windows import WINDOW_START, Windows, window_aggregate
from clickwake.sinks.tables import replace_table
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.storage import create_scratch_folder
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer


def estimate_unique_visitors(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    windows: Windows = Windows(15 * MINUTE_MS, 5 * MINUTE_MS),
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each window's view count and distinct visitor estimate, using a sketch per window."""
    job = StreamJob(spark, state, options)
    estimates = window_aggregate(
        stream_views_with_event_time(job, views, "user_id", disorder_ms),
        windows,
        [],
        F.count("*").alias("view_count"),
        estimate_distinct_count(distinct_sketch("user_id")).alias("visitor_estimate"),
    )
    job.run({"estimates": append_writer(estimates, output)})


def approx_unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors in 15-minute windows sliding every 5 minutes."""
    return spark.read.parquet(
        replay_views(spark, data_dir, estimate_unique_visitors, "user_id")
    )


def summarize_visitors(
    spark: SparkSession, views: str, output: str, period_ms: int = 15 * MINUTE_MS
) -> DataFrame:
    """Overwrite the output with a view count and visitor sketch per URL and period."""
    summaries = window_aggregate(
        PAGE_VIEWS.read(spark, views).where(all_not_null("user_id", "url")),
        Windows.tumbling(period_ms),
        ["url"],
        F.count("*").alias("view_count"),
        distinct_sketch("user_id").alias("visitors"),
    )
    return replace_table(summaries, output)


def roll_up_visitors(summaries: DataFrame) -> DataFrame:
    """Estimate hourly and all-time distinct visitors per URL using only stored summaries.

    Merging sketches acts as a set union, so a visitor seen in several periods is counted once.
    """
    visitors = estimate_distinct_count(merge_sketches("visitors"))
    hourly = summaries.groupBy(
        "url", floor_to(WINDOW_START, HOUR_MS).alias("hour_start_ms")
    ).agg(F.sum("view_count").alias("view_count"), visitors.alias("hour_visitors"))
    return hourly.join(
        summaries.groupBy("url").agg(visitors.alias("total_visitors")), "url"
    )


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 15-minute summaries into hourly and all-time visitor estimates per URL."""
    output = create_scratch_folder(spark, "summaries")
    return roll_up_visitors(
        summarize_visitors(spark, PAGE_VIEWS.path_in(data_dir), output)
    )


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs with at least 1% of an hour's views, without counting every URL."""
    views = PAGE_VIEWS.load(spark, data_dir).where(all_not_null("ts_ms"))
    by_hour = views.select(floor_to("ts_ms", HOUR_MS).alias("hour_start_ms"), "url")
    return find_heavy_hitters(by_hour, ["hour_start_ms"], "url", min_share=0.01).select(
        "hour_start_ms",
        "url",
        F.col("total").alias("hour_total"),
        F.col("estimate").alias("view_estimate"),
    )
