"""New and returning visitors per window, backfilled from history and then streamed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import SECOND_MS
from clickwake.operators.routing import union_tagged, split_tagged
from clickwake.operators.running import running_sums
from clickwake.operators.windows import WINDOW_START, Windows, window_counts
from clickwake.plans.lineage import temporary_tables
from clickwake.sinks.tables import AppendTable, replace_table
from clickwake.sources.tables import PAGE_VIEWS, Feed
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import MicroBatch, foreach_batch_writer
from clickwake.streaming.replay import replay

# 2025-03-15 00:00 UTC
CUTOVER_MS = 1_741_996_800_000

_KNOWN_USERS = Feed("known_users", "user_id string")


def _distinct_user_windows(views: DataFrame, windows: Windows) -> DataFrame:
    """Return each user once for every window in which they viewed a page."""
    counts = window_counts(views.where(all_not_null("user_id")), windows, ["user_id"])
    return counts.select("user_id", WINDOW_START)


def _first_window_per_user(user_windows: DataFrame) -> DataFrame:
    return user_windows.groupBy("user_id").agg(F.min(WINDOW_START).alias(WINDOW_START))


def _count_new_and_returning(
    user_windows: DataFrame, first_windows: DataFrame
) -> DataFrame:
    new_count, total_count = (
        F.count_if(F.col("side") == side) for side in ("first", "any")
    )
    per_window = union_tagged({"any": user_windows, "first": first_windows}).groupBy(
        WINDOW_START
    )
    return per_window.agg(
        new_count.alias("new_count"), (total_count - new_count).alias("returning_count")
    )


def _with_known_count(counts: DataFrame, previous_known_count: int) -> DataFrame:
    cumulative = running_sums(
        counts, [], [WINDOW_START], {"known_count": F.col("new_count")}
    )
    return cumulative.withColumn(
        "known_count", F.col("known_count") + previous_known_count
    )


def track_returning_visitors(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    history: str,
    handover_ms: int,
    window_ms: int = 10 * SECOND_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append new, returning and cumulative user counts per window, from ``history`` then ``views``.

    The first run backfills the windows before ``handover_ms`` in batch mode, and streams their
    users once to bootstrap Spark's state store. Later runs rely on that state and do not read the
    history again.
    """
    if handover_ms % window_ms:
        raise ValueError("the handover must be at the start of a window")
    job = StreamJob(spark, state, options)
    table = AppendTable(spark, output)
    windows = Windows.tumbling(window_ms)
    known_users_path = job.state_path("known-users")
    is_live = F.col("ts_ms") >= handover_ms

    if table.is_missing():
        with temporary_tables(spark, "visitor-history") as materialize_temp:
            history_windows = materialize_temp(
                _distinct_user_windows(
                    PAGE_VIEWS.read(spark, history).where(~is_live), windows
                )
            )
            first_windows = replace_table(
                _first_window_per_user(history_windows), known_users_path
            )
            table.append(
                _with_known_count(
                    materialize_temp(
                        _count_new_and_returning(history_windows, first_windows)
                    ),
                    0,
                ),
                version=0,
            )

    live_views = job.read(PAGE_VIEWS, views).where(is_live).select("user_id", "ts_ms")
    closed_windows = _distinct_user_windows(
        job.with_event_time(live_views, disorder_ms), windows
    )
    known_users = job.read(_KNOWN_USERS, known_users_path, throttled=False)
    deduplicated_users = (
        closed_windows.select("user_id").union(known_users).dropDuplicates()
    )
    streams_by_tag = {
        "closed": closed_windows,
        "known": known_users,
        "unseen": deduplicated_users,
    }

    def append_batch(batch: MicroBatch) -> None:
        user_windows, history_users, first_seen_users = split_tagged(
            batch.cached(batch.rows), streams_by_tag
        )
        if not user_windows.count():
            return
        new_users = _first_window_per_user(user_windows).join(
            first_seen_users.subtract(history_users), "user_id"
        )
        counts = batch.cached(_count_new_and_returning(user_windows, new_users))
        version = batch.id + 1
        previous_counts = table.written_by(table.versions(before=version)[-1])
        previous_known_count = previous_counts.agg(F.max("known_count")).first()[0] or 0
        table.append(_with_known_count(counts, previous_known_count), version)

    job.run(
        {"visitors": foreach_batch_writer(union_tagged(streams_by_tag), append_batch)}
    )


def returning_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, returning and known users per ten seconds, cutting over to streaming at midnight."""
    views = PAGE_VIEWS.load(spark, data_dir).select("user_id", "ts_ms")
    live_views = views.where(F.col("ts_ms") >= CUTOVER_MS)
    backfill_kwargs = {
        "history": PAGE_VIEWS.path_in(data_dir),
        "handover_ms": CUTOVER_MS,
    }
    return AppendTable(
        spark,
        replay(track_returning_visitors, live_views, by="ts_ms", **backfill_kwargs),
    ).read()
