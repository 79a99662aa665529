"""Monitor a streaming windowed count to check whether its watermark delay suits the traffic."""

from pyspark.sql import DataFrame, SparkSession

from clickwake.functions.time import SECOND_MS
from clickwake.jobs.traffic.reports import TUMBLING_10S, url_counts
from clickwake.jobs.traffic.streams import stream_views_with_event_time
from clickwake.operators.windows import Windows
from clickwake.session import default_settings
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.monitor import MONITOR_SETTINGS, WindowMonitor
from clickwake.streaming.replay import replay


def monitor_table(spark: SparkSession, output: str) -> WindowMonitor:
    """Return the metrics log that :func:`monitor_url_counts` writes to its output directory."""
    return WindowMonitor(spark, f"{output}/monitor")


def monitor_url_counts(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    windows: Windows = TUMBLING_10S,
    disorder_ms: int = 5 * SECOND_MS,
    options: RunOptions = RunOptions(),
) -> None:
    """Append view counts per URL and window to ``counts``, and batch metrics to ``monitor``."""
    job = StreamJob(spark, state, options)
    events = stream_views_with_event_time(job, views, "url", disorder_ms)
    monitor = monitor_table(spark, output)
    append_counts = AppendTable(spark, f"{output}/counts").append
    counts_writer = monitor.output(
        events, url_counts(events, windows), windows, append_counts
    )
    with default_settings(spark, MONITOR_SETTINGS):
        job.run({"counts": counts_writer}, watch=monitor.watch)


def live_watermark_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay views in arrival order; report watermark, lag, late drops and state size per batch."""
    views = PAGE_VIEWS.load(spark, data_dir).select("received_ms", "url", "ts_ms")
    return monitor_table(spark, replay(monitor_url_counts, views)).read()
