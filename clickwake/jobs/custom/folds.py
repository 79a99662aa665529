"""Custom aggregate and reduce functions on streams."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import SECOND_MS
from clickwake.operators.event_time import EVENT_TIME
from clickwake.operators.windows import WINDOW_START, Windows
from clickwake.sources.tables import LOGIN_EVENTS, PAGE_VIEWS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.reducing import reduce_running, reduce_windows
from clickwake.streaming.replay import replay
from clickwake.streaming.windows import accumulate_windows

AttemptStats = tuple[int, int, set[str]]


class LoginAttemptAggregator:
    """Counts login attempts, failed attempts and distinct users."""

    schema = (
        "ip_address string, window_start_ms bigint, window_end_ms bigint, attempt_count bigint, "
        "fail_count bigint, user_count bigint, closing_watermark_ms bigint"
    )

    def create(self) -> AttemptStats:
        return 0, 0, set()

    def add(self, state: AttemptStats, attempt: tuple) -> AttemptStats:
        return self.merge(
            state, (1, attempt.event_type == "fail", {attempt.user_id} - {None})
        )

    def merge(self, state: AttemptStats, other: AttemptStats) -> AttemptStats:
        state[2].update(other[2])
        return state[0] + other[0], state[1] + other[1], state[2]

    def result(self, state: AttemptStats) -> tuple[int, int, int]:
        attempt_count, fail_count, user_ids = state
        return attempt_count, fail_count, len(user_ids)

    def on_close(
        self,
        key: tuple,
        start_ms: int,
        end_ms: int,
        counts: tuple,
        watermark_ms: int | None,
    ) -> Iterator[tuple]:
        yield *key, start_ms, end_ms, *counts, watermark_ms


def tally_login_addresses(
    spark: SparkSession,
    logins: str,
    output: str,
    state: str,
    windows: Windows = Windows(10 * SECOND_MS, 2 * SECOND_MS),
    disorder_ms: int = 5 * SECOND_MS,
    options: RunOptions = RunOptions(),
) -> None:
    """Append login counts per IP address and window, with the watermark that closed the window."""
    job = StreamJob(spark, state, options)
    aggregator = LoginAttemptAggregator()
    attempts = job.read(LOGIN_EVENTS, logins).where(all_not_null("ip_address"))
    watermarked = job.with_event_time(
        attempts.drop("login_id", "received_ms"), disorder_ms
    )
    window_stats = accumulate_windows(
        watermarked,
        windows,
        ["ip_address"],
        aggregator,
        aggregator.on_close,
        aggregator.schema,
    )
    job.run({"windows": append_writer(window_stats, output)}, settle=True)


def custom_window_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, failures and users per IP in 10-second windows sliding every 2 seconds."""
    logins = LOGIN_EVENTS.load(spark, data_dir)
    return spark.read.parquet(replay(tally_login_addresses, logins, by="ts_ms"))


def join_stretches(earlier: dict, later: dict) -> dict:
    """Merge two adjacent view aggregates, counting a repeated URL at the boundary as a reload."""
    is_boundary_reload = earlier["last_url"] == later["first_url"]
    return {
        "first_url": earlier["first_url"],
        "last_url": later["last_url"],
        "views": earlier["views"] + later["views"],
        "reloads": earlier["reloads"] + is_boundary_reload + later["reloads"],
    }


def count_reloads(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    window_ms: int = 5 * SECOND_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append view and reload counts per user and window, with running totals at the window end."""
    job = StreamJob(spark, state, options)
    watermarked = job.with_event_time(job.read(PAGE_VIEWS, views), disorder_ms)
    view_record = F.expr(
        "struct(url AS first_url, url AS last_url, 1L AS views, 0L AS reloads)"
    )
    events = watermarked.where(all_not_null("user_id", "url")).select(
        "user_id", "ts_ms", "view_id", "url", EVENT_TIME
    )
    windows = Windows.tumbling(window_ms)
    order_cols = ["ts_ms", "view_id"]
    window_stats = reduce_windows(
        events, ["user_id"], order_cols, windows, join_stretches, record=view_record
    )
    counts = reduce_running(
        window_stats, ["user_id"], [WINDOW_START], join_stretches
    ).select(
        "user_id",
        WINDOW_START,
        F.col("record.views").alias("view_count"),
        F.col("record.reloads").alias("reload_count"),
        F.col("running.views").alias("total_views"),
        F.col("running.reloads").alias("total_reloads"),
    )
    job.run({"counts": append_writer(counts, output)})


def custom_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's views and reloads per 5-second window and cumulatively with one reducer."""
    return spark.read.parquet(
        replay(count_reloads, PAGE_VIEWS.load(spark, data_dir), by="ts_ms")
    )
