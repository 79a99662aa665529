import time

import pytest
from pyspark.errors import StreamingQueryException

from clickwake.jobs.activity import followups, history, sql, streams
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import PAGE_VIEWS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    parametrize_sql_cases,
    wait_until,
    write_feed,
)


def view(view_id, user_id, ts_ms):
    return view_id, view_id, user_id, "/home", ts_ms


@parametrize_sql_cases(
    (followups.processing_time_followups, sql.ARRIVAL_TIME_FOLLOWUPS),
    (followups.event_time_followups_stream, sql.EVENT_TIME_FOLLOWUPS),
    (history.running_min_max, sql.RUNNING_TIME_EXTREMES),
    (history.running_leader, sql.RUNNING_LEADER),
    (history.fifth_view_average_backfill, sql.FIFTH_VIEW_MEANS),
    (history.periodic_totals_backfill, sql.PERIODIC_TOTALS),
    (streams.most_active_user_stream, sql.USER_VIEW_COUNTS),
    (streams.user_time_extremes_stream, sql.USER_TIME_EXTREMES),
    (streams.fifth_view_average_stream, sql.FIFTH_VIEW_MEANS),
    (streams.periodic_user_totals_stream, sql.PERIODIC_TOTALS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_leader_changes_on_tie_and_persists_while_inactive(spark, live):
    job = live(streams.track_most_active_user, PAGE_VIEWS)
    _, leader_table = streams.activity_tables(spark, job.output)
    job.run([view(1, "ann", 0), view(2, "ann", 0), view(3, "bo", 0)])
    assert leader_table.read().first().user_id == "ann"
    job.run([view(4, "bo", 0)])
    assert leader_table.read().first().user_id == "bo"
    job.run([view(5, "cy", 0)])
    assert leader_table.read().first().user_id == "bo"


def test_mean_is_exact_when_sum_exceeds_int64_across_restart(spark, live):
    max_int64 = 2**63 - 1
    job = live(streams.report_mean_times, PAGE_VIEWS, every=3)
    job.run(
        [
            view(1, "ann", max_int64),
            view(2, "ann", max_int64),
            view(3, "bo", -1),
            view(4, "bo", -1),
        ]
    )
    job.run([view(5, "ann", max_int64 - 1), view(6, "bo", -3)])
    reports_df = AppendTable(spark, job.output).read()
    assert to_multiset(reports_df) == to_multiset(
        [("ann", 3, 5, max_int64 - 1), ("bo", 3, 6, -1)]
    )


def test_inactive_user_is_reported_when_other_users_advance_watermark(spark, live):
    job = live(streams.report_user_totals, PAGE_VIEWS)
    reports_table = AppendTable(spark, job.output)
    job.run([view(1, "ann", 1_000), view(2, "bo", 11_000)])
    assert reports_table.read().isEmpty()
    job.run([view(3, "ann", 11_000), view(4, "bo", 11_001)])
    assert to_multiset(reports_table.read()) == to_multiset([("ann", 11_000, 2)])


def test_followup_fires_only_after_event_time_passes_due_time(spark, live):
    job = live(followups.follow_up_in_event_time, PAGE_VIEWS)
    job.run([view(1, "ann", 1_000), view(2, "bo", 1_000), view(3, "ann", 11_000)])
    assert to_multiset(spark.read.parquet(job.output).select("kind")) == {
        ("arrival",): 3
    }
    job.run([view(4, "ann", 11_001)])
    followups_df = spark.read.parquet(job.output).where("kind = 'followup'")
    assert to_multiset(followups_df) == to_multiset([("followup", None, 11_000)])


def test_wall_clock_followups_wait_until_due_and_survive_restart(spark, live):
    job = live(followups.follow_up_on_wall_clock, PAGE_VIEWS, delay_ms=1_500)
    job.run([view(1, "ann", None), view(2, None, 5)])
    assert to_multiset(spark.read.parquet(job.output).select("kind")) == {
        ("arrival",): 2
    }
    time.sleep(1.6)
    job.run()
    assert spark.read.parquet(job.output).count() == 4
    job.run([view(3, "bo", 0)], drain=True)
    followup_rows = spark.read.parquet(job.output).where("kind = 'followup'").collect()
    assert sorted(row.view_id for row in followup_rows) == [1, 2, 3]
    assert all(
        row.logged_ms >= row.due_ms == row.processed_ms + 1_500 for row in followup_rows
    )


def test_wall_clock_followup_fires_while_stream_is_idle(spark, live):
    job = live(followups.follow_up_on_wall_clock, PAGE_VIEWS, delay_ms=3_000)
    job.run([view(1, "ann", 0)])
    with job.running():
        wait_until(lambda: spark.read.parquet(job.output).count() == 2)


def test_wall_clock_job_recovers_from_failed_batch(spark, live):
    job = live(followups.follow_up_on_wall_clock, PAGE_VIEWS, delay_ms=100)
    path = job.inputs[0] / "views.parquet"
    path.write_text("This file is corrupted on purpose.")
    with pytest.raises(StreamingQueryException):
        job.run()
    write_feed(path, PAGE_VIEWS, [view(1, "ann", 0)])
    job.run(drain=True)
    assert to_multiset(spark.read.parquet(job.output).select("kind")) == to_multiset(
        [("arrival",), ("followup",)]
    )


def test_each_view_emits_one_arrival_and_one_wall_clock_followup(spark, awkward_dir):
    log_df = followups.wall_clock_followups_stream(spark, awkward_dir)
    expected_sql = (
        "SELECT unnest(['arrival', 'followup']) AS kind, view_id FROM page_views"
    )
    assert_matches_sql(log_df.select("kind", "view_id"), awkward_dir, expected_sql)
    assert log_df.where(
        "kind = 'followup' AND logged_ms < processed_ms + 10000"
    ).isEmpty()
