"""Tests for key groups, which store multiple keys per state value during replay. Data is synthetic."""

import pytest

from clickwake.functions.time import MAX_MS, MIN_MS
from clickwake.jobs.activity.streams import (
    periodic_user_totals_stream,
    report_user_totals,
)
from clickwake.jobs.custom.folds import (
    count_reloads,
    custom_reduce_stream,
    custom_window_fold_stream,
)
from clickwake.jobs.custom.order_status import custom_clock_timer_stream
from clickwake.jobs.logins.failures import login_failure_alerts_stream
from clickwake.jobs.traffic.streams import (
    early_url_counts_stream,
    publish_early_url_counts,
    track_views_per_visitor,
    views_per_visitor_stream,
)
from clickwake.operators.windows import Windows, count_window_visitors
from clickwake.session import changed_settings
from clickwake.sinks.tables import AppendTable
from clickwake.sources import tables
from clickwake.streaming.job import StreamJob
from clickwake.streaming.state import KEY_GROUPS_SETTING
from tests.awkward_feeds import USERS
from tests.support import to_multiset, frame, write_feed

KEYS = [f"key-{i}" for i in range(2_000)]


@pytest.fixture
def replayed(spark, tmp_path, monkeypatch):
    """Provide a runner that returns a query's result and the state write count of matching operators."""
    progress_by_batch = {}
    original_run_queries = StreamJob._run_queries

    def record_progress(query):
        progress_by_batch.update(
            {(p.runId, p.batchId): p for p in query.recentProgress}
        )

    def run_replay(query, feed, rows, operators="transformWithState"):
        indexed_rows = [(i, i, *row) for i, row in enumerate(rows)]
        write_feed(tmp_path / f"{feed.name}.parquet", feed, indexed_rows)
        result_df = query(spark, str(tmp_path))
        state_ops = [
            op
            for progress in progress_by_batch.values()
            for op in progress.stateOperators
        ]
        matching_ops = [op for op in state_ops if op.operatorName.startswith(operators)]
        return result_df, sum(
            op.customMetrics["rocksdbPutCount"] for op in matching_ops
        )

    def run_queries_with_progress(job, outputs, trigger, watch):
        original_run_queries(job, outputs, trigger, record_progress)

    monkeypatch.setattr(StreamJob, "_run_queries", run_queries_with_progress)
    return run_replay


def test_replayed_reduce_writes_state_per_key_group(replayed):
    views = [
        (key, "/home", ts_ms) for key in KEYS for ts_ms in (1_000, 2_000, 3_000, 6_000)
    ]
    counts_df, state_writes = replayed(custom_reduce_stream, tables.PAGE_VIEWS, views)
    windows = [(0, 3, 2, 3, 2), (5_000, 1, 0, 4, 3)]
    assert to_multiset(counts_df) == to_multiset(
        (key, *window) for key in KEYS for window in windows
    )
    assert 0 < state_writes < len(KEYS) / 2


def test_restart_rejects_changed_key_group_count(spark, live):
    job = live(count_reloads, tables.PAGE_VIEWS)
    with changed_settings(spark, {KEY_GROUPS_SETTING: "2"}):
        job.run()
    for num_groups in ("0", "3"):
        raises_mismatch = pytest.raises(RuntimeError, match=f"{KEY_GROUPS_SETTING}=2")
        with changed_settings(spark, {KEY_GROUPS_SETTING: num_groups}), raises_mismatch:
            job.run()


def test_replayed_early_counts_do_not_store_state_per_tick(replayed):
    views = [("ann", key, ts_ms) for key in KEYS for ts_ms in (6_500, 7_500, 9_500)]
    counts_df, state_writes = replayed(
        early_url_counts_stream, tables.PAGE_VIEWS, views, operators=""
    )
    ticks = [(7_000, 1, False), (8_000, 2, False), (9_000, 2, False), (9_999, 3, True)]
    assert to_multiset(counts_df) == to_multiset(
        (key, 0, *tick) for key in KEYS for tick in ticks
    )
    assert 0 < state_writes < len(KEYS) / 2


def test_early_counts_include_late_views_in_later_ticks_and_evict_closed_windows(
    spark, live
):
    job = live(publish_early_url_counts, tables.PAGE_VIEWS)
    job.run([(1, 1, "ann", "/a", 7_500), (2, 2, "ann", None, 8_500)])
    job.run([(3, 3, "ann", "/a", 1_000), (4, 4, "ann", "/b", 10_500)])
    ticks_df = spark.read.parquet(job.output).select("url", "tick_ms", "view_count")
    assert to_multiset(ticks_df) == to_multiset(
        [("/a", 8_000, 1), ("/a", 9_000, 2), ("/a", 9_999, 2)]
    )
    assert job.remembered("ticks") == {"/b": {(10_000, 1_000): 1}}


def test_replayed_sliding_window_visitor_counts_write_state_per_shard(replayed):
    views = [(key, "/home", ts_ms) for key in KEYS for ts_ms in (1_000, 1_500, 3_000)]
    ratios_df, state_writes = replayed(
        views_per_visitor_stream, tables.PAGE_VIEWS, views, operators=""
    )
    ratio_by_window = {start: 3 for start in range(-6_000, 1, 2_000)} | {
        -8_000: 2,
        2_000: 1,
    }
    assert to_multiset(ratios_df) == to_multiset(
        (start, start + 10_000, n * len(KEYS), len(KEYS), n, float(n))
        for start, n in ratio_by_window.items()
    )
    assert 0 < state_writes < len(KEYS) / 2


def test_sharded_counts_match_batch_on_edge_cases_after_restart_with_more_partitions(
    spark, live
):
    windows = Windows(15, 6)
    timestamps = [
        None,
        *range(-20, 20),
        *range(MIN_MS, MIN_MS + 20),
        *range(MAX_MS - 20, MAX_MS + 1),
    ]
    views = [
        (1, 1, user, None, ms)
        for n, ms in enumerate(timestamps)
        for user in USERS[n % 7 :: 7]
    ]
    job = live(track_views_per_visitor, tables.PAGE_VIEWS, windows=windows)
    with changed_settings(spark, {KEY_GROUPS_SETTING: "2"}):
        job.run(views[:80])
        with changed_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
            job.run(views, drain=True)
    expected_df = count_window_visitors(
        frame(spark, tables.PAGE_VIEWS.schema, views[:80] + views), windows
    )
    assert to_multiset(spark.read.parquet(job.output)) == to_multiset(expected_df)


def test_sharded_counts_add_late_views_to_open_windows_and_evict_closed_windows(
    spark, live
):
    job = live(
        track_views_per_visitor, tables.PAGE_VIEWS, windows=Windows(4_000, 2_000)
    )
    with changed_settings(spark, {KEY_GROUPS_SETTING: "1"}):
        job.run([(1, 1, "ann", "/", 3_000), (2, 2, None, "/", 4_000)])
        job.run(
            [
                (3, 3, "ann", "/", 3_000),
                (4, 4, "bo", "/", 2_000),
                (5, 5, "cy", "/", 6_000),
            ]
        )
    closed_windows = [(0, 4_000, 1, 1, 1, 1.0), (2_000, 6_000, 3, 2, 1, 1.5)]
    assert to_multiset(spark.read.parquet(job.output)) == to_multiset(closed_windows)
    state_reader = spark.read.format("statestore").option("operatorId", 1)
    open_windows_df = state_reader.load(f"{job.state}/checkpoints/ratios").select(
        "key.window_start_ms"
    )
    assert to_multiset(open_windows_df) == to_multiset([(4_000,), (6_000,)])


def test_replayed_accumulators_write_state_per_key_group(replayed):
    logins = [
        (user, key, "fail", ts_ms)
        for key in KEYS
        for user, ts_ms in (("ann", 1), ("bo", 2))
    ]
    counts_df, state_writes = replayed(
        custom_window_fold_stream, tables.LOGIN_EVENTS, logins
    )
    windows = [
        (start, start + 10_000, 2, 2, 2, None) for start in range(-8_000, 1, 2_000)
    ]
    assert to_multiset(counts_df) == to_multiset(
        (key, *window) for key in KEYS for window in windows
    )
    assert 0 < state_writes < len(KEYS) / 2


def test_replayed_totals_write_state_per_key_group(replayed):
    views = [(key, "/home", ts_ms) for key in KEYS for ts_ms in (1_000, 11_000, 11_001)]
    totals_df, state_writes = replayed(
        periodic_user_totals_stream, tables.PAGE_VIEWS, views
    )
    assert to_multiset(totals_df) == to_multiset(
        (key, *report) for key in KEYS for report in ((11_000, 2), (21_001, 3))
    )
    assert 0 < state_writes < len(KEYS) / 2


def test_replayed_totals_buffer_views_with_few_state_writes(replayed):
    views = [(key, "/home", 1_000 + n) for n, key in enumerate(KEYS)]
    totals_df, state_writes = replayed(
        periodic_user_totals_stream, tables.PAGE_VIEWS, views, operators=""
    )
    assert to_multiset(totals_df) == to_multiset(
        (key, ts_ms + 10_000, 1) for key, _, ts_ms in views
    )
    assert 0 < state_writes < len(KEYS) / 2


def test_replayed_totals_exclude_nulls_and_count_duplicates_and_boundary_timestamps(
    replayed,
):
    timestamps = [
        None,
        MIN_MS,
        -10_001,
        -1,
        -1,
        0,
        10_000,
        10_000,
        10_001,
        MAX_MS - 1,
        MAX_MS,
    ]
    views = [(user, None, ts_ms) for user in ("", None) for ts_ms in timestamps]
    totals_df, _ = replayed(periodic_user_totals_stream, tables.PAGE_VIEWS, views)
    expected_reports = [
        (MIN_MS + 10_000, 1),
        (-1, 4),
        (10_000, 7),
        (20_001, 8),
        (MAX_MS, 10),
    ]
    assert to_multiset(totals_df) == to_multiset(
        ("", *report) for report in expected_reports
    )


def test_slack_does_not_delay_reports_and_views_beyond_it_are_dropped(spark, live):
    job = live(report_user_totals, tables.PAGE_VIEWS, disorder_ms=100, slack_ms=1_000)
    reports = AppendTable(spark, job.output)
    job.run(
        [
            (1, 1, "ann", "/", 1_250),
            (2, 2, "ann", "/", 11_250),
            (3, 3, "bo", "/", 11_350),
        ]
    )
    assert reports.read().isEmpty()
    job.run(
        [
            (2, 4, "ann", "/", 11_250),
            (5, 5, "ann", "/", 10_249),
            (6, 6, "bo", "/", 11_351),
        ]
    )
    assert to_multiset(reports.read()) == to_multiset([("ann", 11_250, 3)])


def test_timers_fire_independently_for_idle_users_in_same_key_group(spark, live):
    job = live(report_user_totals, tables.PAGE_VIEWS)
    reports = AppendTable(spark, job.output)
    with changed_settings(spark, {KEY_GROUPS_SETTING: "1"}):
        job.run(
            [
                (1, 1, "ann", "/", 1_000),
                (2, 2, "bo", "/", 5_000),
                (3, 3, "cy", "/", 12_000),
            ]
        )
        assert to_multiset(reports.read()) == to_multiset([("ann", 11_000, 1)])
        job.run([(4, 4, "cy", "/", 16_000)])
        assert to_multiset(reports.read()) == to_multiset(
            [("ann", 11_000, 1), ("bo", 15_000, 1)]
        )


def test_replayed_processing_time_timers_are_registered_per_key_group(replayed):
    events = [
        ("ann", key, *event)
        for key in KEYS
        for event in (("create", 1_000), ("pay", 5_000))
    ]
    status_df, state_writes = replayed(
        custom_clock_timer_stream, tables.ORDER_EVENTS, events
    )
    assert to_multiset(status_df.select("order_id", "event_type")) == to_multiset(
        (key, "pay") for key in KEYS
    )
    assert status_df.where("fired_ms < set_ms + 10000").isEmpty()
    assert 0 < state_writes < len(KEYS) / 2


def test_replayed_partial_matches_are_written_per_key_group(replayed):
    logins = [
        (key, None, "fail", ts_ms) for key in KEYS for ts_ms in (1_000, 2_000, 3_000)
    ]
    alerts_df, state_writes = replayed(
        login_failure_alerts_stream, tables.LOGIN_EVENTS, logins
    )
    spans_df = alerts_df.select("user_id", "first_ts_ms", "third_ts_ms")
    assert to_multiset(spans_df) == to_multiset((key, 1_000, 3_000) for key in KEYS)
    assert 0 < state_writes < len(KEYS) / 2


def test_replayed_login_attempts_are_buffered_in_single_state_store(replayed):
    logins = [("ann", None, "fail", ts_ms) for ts_ms in range(1_000, 1_300)]
    alerts_df, state_writes = replayed(
        login_failure_alerts_stream,
        tables.LOGIN_EVENTS,
        logins,
        operators="stateStoreSave",
    )
    spans_df = alerts_df.select("first_ts_ms", "third_ts_ms")
    assert to_multiset(spans_df) == to_multiset(
        (ts_ms, ts_ms + 2) for ts_ms in range(1_000, 1_298)
    )
    assert state_writes == 2 * len(
        logins
    ), "one write holds an attempt, and one releases it"
