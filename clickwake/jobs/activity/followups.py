"""Delayed follow-up events for page views, scheduled by event, arrival or wall-clock time."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.time import SECOND_MS
from clickwake.operators.event_time import group_by_due_time, with_event_time
from clickwake.operators.routing import union_tagged
from clickwake.operators.timers import schedule_followups
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay

FOLLOWUP_MS = 10 * SECOND_MS


def processing_time_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's arrival and a follow-up ten seconds after each distinct arrival time."""
    return schedule_followups(
        PAGE_VIEWS.load(spark, data_dir), "view_id", "received_ms", FOLLOWUP_MS
    )


def follow_up_in_event_time(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    delay_ms: int = FOLLOWUP_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each view immediately, and a follow-up once event time advances by ``delay_ms``."""
    job = StreamJob(spark, state, options)
    view_times = job.read(PAGE_VIEWS, views).select("view_id", "ts_ms")
    stream = job.with_event_time(view_times, disorder_ms)
    job.run(
        {
            "log": append_writer(
                schedule_followups(stream, "view_id", "ts_ms", delay_ms), output
            )
        }
    )


def event_time_followups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay views and return them with a follow-up ten seconds after each distinct event time."""
    views = PAGE_VIEWS.load(spark, data_dir).select("view_id", "ts_ms")
    return spark.read.parquet(replay(follow_up_in_event_time, views, by="ts_ms"))


def follow_up_on_wall_clock(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    delay_ms: int = FOLLOWUP_MS,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each view with its processing time, and a follow-up ``delay_ms`` later.

    Both rows have the view's ``processed_ms`` and ``due_ms``; ``logged_ms`` is each row's write
    time. Pending follow-ups are checkpointed, so any that become due during downtime fire on
    restart. In drain mode, the job waits for all pending follow-ups.
    """
    job = StreamJob(spark, state, options)
    now_ms = F.unix_millis(F.current_timestamp())
    arrivals = job.read(PAGE_VIEWS, views).select(
        "view_id", now_ms.alias("processed_ms"), (now_ms + delay_ms).alias("due_ms")
    )
    watermarked = with_event_time(arrivals, "processed_ms", ticks=job.wall_clock())
    followups = (
        group_by_due_time(watermarked, arrivals.columns, "due_ms")
        .count()
        .select(*arrivals.columns)
    )
    event_log = union_tagged({"arrival": arrivals, "followup": followups}, "kind")
    writers = {"log": append_writer(event_log.withColumn("logged_ms", now_ms), output)}
    job.run(writers)
    if options.drain:
        time.sleep((delay_ms + 1) / SECOND_MS)
        job.run(writers)


def wall_clock_followups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay views and return them with follow-ups. Blocks for the ten-second wall-clock delay."""
    views = PAGE_VIEWS.load(spark, data_dir).select("view_id", "received_ms")
    return spark.read.parquet(replay(follow_up_on_wall_clock, views))
