"""Streaming per-user metrics. User state is never evicted, as that would change the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import SECOND_MS
from clickwake.jobs.activity.history import (
    REPORT_EVERY_VIEWS,
    REPORT_PERIOD_MS,
    format_mean_reports,
    filter_valid_views,
)
from clickwake.operators.running import argmax_sort_key, argmin_sort_key
from clickwake.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from clickwake.sources.tables import PAGE_VIEWS, VIEW_ARRIVAL_ORDER
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import MicroBatch, foreach_batch_writer, upsert_writer
from clickwake.streaming.replay import replay
from clickwake.streaming.totals import stream_every_nth_mean, stream_periodic_totals


def activity_tables(
    spark: SparkSession, output: str
) -> tuple[UpsertTable, SnapshotTable]:
    """Return the counts table and single-row leader table for :func:`track_most_active_user`."""
    return (
        UpsertTable(spark, f"{output}/counts", ["user_id"]),
        SnapshotTable(spark, f"{output}/leader"),
    )


def track_most_active_user(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Maintain per-user view counts in ``counts`` and the most active user in ``leader``.

    Ties are broken in favor of the user whose last view arrived most recently.
    """
    job = StreamJob(spark, state, options)
    counts_table, leader_table = activity_tables(spark, output)
    view_counts = (
        job.read(PAGE_VIEWS, views)
        .where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("view_count"),
            F.max(F.struct(*VIEW_ARRIVAL_ORDER)).alias("last_view"),
        )
    )

    def update_tables(batch: MicroBatch) -> None:
        counts_table.upsert(batch.rows, batch.id)
        # Counts only increase, so the leader is the previous one or a user updated in this batch.
        candidates = counts_table.written_by(batch.id)
        if (previous_leader := leader_table.read_before(batch.id)) is not None:
            candidates = candidates.unionByName(previous_leader)
        ranked = candidates.orderBy(F.desc("view_count"), F.desc("last_view"))
        leader_table.write(ranked.limit(1), batch.id)

    job.run({"counts": foreach_batch_writer(view_counts, update_tables, mode="update")})


def most_active_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay views and return the final per-user counts, flagging the most active user."""
    views = PAGE_VIEWS.load(spark, data_dir).select(*VIEW_ARRIVAL_ORDER, "user_id")
    counts_table, leader_table = activity_tables(
        spark, replay(track_most_active_user, views)
    )
    is_leader = F.col("user_id") == leader_table.read().select("user_id").scalar()
    return counts_table.read().select(
        "user_id", "view_count", is_leader.alias("is_leader")
    )


def track_time_extremes(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert each user's earliest and latest views by event time, and first URL by arrival."""
    job = StreamJob(spark, state, options)
    extremes = (
        filter_valid_views(job.read(PAGE_VIEWS, views))
        .groupBy("user_id")
        .agg(
            F.min_by("url", F.struct(*VIEW_ARRIVAL_ORDER)).alias("first_url"),
            F.min("ts_ms").alias("min_ts_ms"),
            F.min_by("url", argmin_sort_key("ts_ms", VIEW_ARRIVAL_ORDER)).alias(
                "min_url"
            ),
            F.max("ts_ms").alias("max_ts_ms"),
            F.max_by("url", argmax_sort_key("ts_ms", VIEW_ARRIVAL_ORDER)).alias(
                "max_url"
            ),
        )
    )
    job.run({"extremes": upsert_writer(extremes, output, ["user_id"])})


def user_time_extremes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay views and return each user's earliest, latest and first-received view."""
    output = replay(track_time_extremes, PAGE_VIEWS.load(spark, data_dir))
    return UpsertTable(spark, output, ["user_id"]).read()


def report_mean_times(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    every: int = REPORT_EVERY_VIEWS,
    options: RunOptions = RunOptions(),
) -> None:
    """Append each user's running mean event time at every n-th view."""
    job = StreamJob(spark, state, options)
    report_table = AppendTable(spark, output)
    stream = filter_valid_views(job.read(PAGE_VIEWS, views)).drop("url")

    def write_reports(means: DataFrame, batch_id: int) -> None:
        report_table.append(format_mean_reports(means), batch_id)

    job.run(
        stream_every_nth_mean(
            stream, ["user_id"], VIEW_ARRIVAL_ORDER, "ts_ms", every, write_reports
        )
    )


def fifth_view_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay views and return each user's running mean event time at every fifth view."""
    output = replay(report_mean_times, PAGE_VIEWS.load(spark, data_dir).drop("url"))
    return AppendTable(spark, output).read()


def report_user_totals(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    period_ms: int = REPORT_PERIOD_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
    slack_ms: int = 0,
) -> None:
    """Append periodic reports of each user's cumulative view count.

    A view schedules a report for ``period_ms`` later, unless one is already pending for that user.
    Active users are therefore reported at most once per period, and idle users are not reported.

    For large micro-batches, ``slack_ms`` buffers views in time buckets of that size. This does not
    delay reports, but a view less than ``slack_ms`` late may be counted instead of dropped.
    Enabling or disabling it requires a new state directory.
    """
    job = StreamJob(spark, state, options)
    report_table = AppendTable(spark, output)
    stream = job.read(PAGE_VIEWS, views).select("user_id", "ts_ms")
    events = filter_valid_views(job.with_event_time(stream, disorder_ms))
    totals = stream_periodic_totals(events, ["user_id"], "ts_ms", period_ms, slack_ms)

    def write_reports(batch: MicroBatch) -> None:
        report_table.append(
            batch.rows.withColumnRenamed("count", "view_count"), batch.id
        )

    job.run({"reports": foreach_batch_writer(totals, write_reports)})


def periodic_user_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay views and return the ten-second reports of cumulative view counts."""
    views = PAGE_VIEWS.load(spark, data_dir).select("user_id", "ts_ms")
    output = replay(report_user_totals, views, by="ts_ms", slack_ms=SECOND_MS)
    return AppendTable(spark, output).read()
