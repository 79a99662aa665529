"""Streaming jobs for windowed traffic metrics.

Each job appends a window once event time has passed its end by ``disorder_ms``, then evicts its
state. Views that arrive after that are dropped; :mod:`clickwake.jobs.lateness` keeps them instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import SECOND_MS
from clickwake.jobs.traffic.reports import (
    TUMBLING_5S,
    SLIDING_10S_EVERY_5S,
    SLIDING_10S_EVERY_2S,
    TUMBLING_10S,
    url_counts,
)
from clickwake.operators.ranking import window_top_n
from clickwake.operators.windows import (
    WINDOW_END,
    WINDOW_START,
    Windows,
    early_window_counts,
    window_counts,
    count_window_visitors,
)
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import MicroBatch, append_writer, foreach_batch_writer
from clickwake.streaming.replay import replay
from clickwake.streaming.state import key_groups


def stream_views_with_event_time(
    job: StreamJob, views: str, key_col: str, disorder_ms: int
) -> DataFrame:
    """Stream a key column of the views with event time. Null keys only advance the watermark."""
    stream = job.read(PAGE_VIEWS, views).select(key_col, "ts_ms")
    return job.with_event_time(stream, disorder_ms).where(all_not_null(key_col))


def replay_views(
    spark: SparkSession, data_dir: str, job_fn: Callable[..., None], key_col: str
) -> str:
    """Replay a key column of the stored views in event-time order and return the output path."""
    return replay(
        job_fn, PAGE_VIEWS.load(spark, data_dir).select(key_col, "ts_ms"), by="ts_ms"
    )


def count_user_windows(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    windows: Windows = TUMBLING_5S,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each user's number of views per window."""
    job = StreamJob(spark, state, options)
    counts = window_counts(
        stream_views_with_event_time(job, views, "user_id", disorder_ms),
        windows,
        ["user_id"],
    )
    job.run({"counts": append_writer(counts, output)})


def user_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per user and five-second window."""
    return spark.read.parquet(
        replay_views(spark, data_dir, count_user_windows, "user_id")
    )


def count_url_windows(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    windows: Windows = SLIDING_10S_EVERY_5S,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each URL's number of views per window."""
    job = StreamJob(spark, state, options)
    counts = url_counts(
        stream_views_with_event_time(job, views, "url", disorder_ms), windows
    )
    job.run({"counts": append_writer(counts, output)})


def url_sliding_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL and ten-second window, sliding every five seconds."""
    return spark.read.parquet(replay_views(spark, data_dir, count_url_windows, "url"))


def count_unique_visitors(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    windows: Windows = TUMBLING_10S,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append the exact number of distinct visitors per window."""
    job = StreamJob(spark, state, options)
    visitors = count_window_visitors(
        stream_views_with_event_time(job, views, "user_id", disorder_ms), windows
    )
    counts = visitors.select(WINDOW_START, WINDOW_END, "visitor_count")
    job.run({"visitors": append_writer(counts, output)})


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per ten-second window."""
    return spark.read.parquet(
        replay_views(spark, data_dir, count_unique_visitors, "user_id")
    )


def track_views_per_visitor(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    windows: Windows = SLIDING_10S_EVERY_2S,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append views, distinct visitors and their ratio per window, as a measure of engagement."""
    job = StreamJob(spark, state, options)
    stream = stream_views_with_event_time(job, views, "user_id", disorder_ms)
    n_shards = job.first_width() if key_groups(spark) else 0
    ratios = count_window_visitors(stream, windows, n_shares=n_shards)
    job.run({"ratios": append_writer(ratios, output)})


def views_per_visitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per visitor in ten-second windows, sliding every two seconds."""
    return spark.read.parquet(
        replay_views(spark, data_dir, track_views_per_visitor, "user_id")
    )


def rank_urls(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    places: int = 2,
    windows: Windows = SLIDING_10S_EVERY_5S,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each window's most viewed URLs to an append table."""
    job = StreamJob(spark, state, options)
    counts = url_counts(
        stream_views_with_event_time(job, views, "url", disorder_ms), windows
    )
    rankings = AppendTable(spark, output)

    def append_rankings(batch: MicroBatch) -> None:
        # All counts for a window are emitted in the same micro-batch, so ranking is stateless.
        rankings.append(window_top_n(batch.rows, "url", places), batch.id)

    job.run({"rankings": foreach_batch_writer(counts, append_rankings)})


def top_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most viewed URLs of each ten-second window, sliding every five seconds."""
    return AppendTable(spark, replay_views(spark, data_dir, rank_urls, "url")).read()


def publish_early_url_counts(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    tick_ms: int = SECOND_MS,
    windows: Windows = TUMBLING_10S,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each URL's running count every ``tick_ms``, for results before the window closes."""
    job = StreamJob(spark, state, options)
    stream = stream_views_with_event_time(job, views, "url", disorder_ms)
    job.run(
        {
            "ticks": append_writer(
                early_window_counts(stream, windows, ["url"], tick_ms), output
            )
        }
    )


def early_url_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each URL's running count at every second of a ten-second window, and its final count."""
    return spark.read.parquet(
        replay_views(spark, data_dir, publish_early_url_counts, "url")
    )
