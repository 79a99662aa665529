from bisect import bisect_left, bisect_right

from clickwake.jobs.lateness import audits, counts, monitoring, repair, sql
from clickwake.jobs.sql_parts import floor_sql
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import CLICK_LINES, PAGE_VIEWS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    parametrize_sql_cases,
    write_feed,
)


@parametrize_sql_cases(
    (audits.lateness_audit, sql.LATENESS_AUDIT),
    (audits.union_watermark_trace, sql.FEED_WATERMARKS),
    (audits.watermark_delay_tradeoff, sql.DROPS_BY_WATERMARK_DELAY),
    (counts.late_window_updates, sql.WINDOW_FIRINGS),
    (counts.late_rows, sql.TOO_LATE_CLICKS),
    (counts.window_close_report, sql.WINDOW_CLOSINGS),
    (counts.late_click_counts_stream, sql.COUNTS_BY_LATENESS),
    (repair.late_count_repair, sql.REPAIRED_COUNTS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    statement = f"""SELECT {floor_sql("received_ms", 900_000)}, list_sort(list(received_ms - ts_ms))
                    FROM page_views WHERE ts_ms IS NOT NULL GROUP BY 1"""
    delays_by_window = dict(to_multiset(run_sql(data_dir, statement)).keys())
    estimates = audits.approx_arrival_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(delays_by_window)
    for window, view_count, *quantiles in estimates:
        delays = delays_by_window[window]
        assert view_count == len(delays)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1
            )
            assert (
                min(abs(rank - probability * view_count) for rank in ranks)
                <= 0.001 * view_count + 1
            )


def test_each_click_is_counted_routed_to_late_table_or_quarantined(spark, live):
    def make_lines(first_id, *timestamps):
        return [
            (n, n, "edge", f"ann /home {ts}")
            for n, ts in enumerate(timestamps, first_id)
        ]

    job = live(counts.count_late_clicks, CLICK_LINES)
    counts_table, too_late_table = counts.late_count_tables(spark, job.output)
    job.run(make_lines(1, 1_000, 11_999, 2_000, 12_000))
    job.run(make_lines(5, "soon"))
    job.run(make_lines(6, 3_000, 71_999, 4_000, 72_000, 5_000))
    assert to_multiset(counts_table.read().where("window_start_ms = 0")) == to_multiset(
        [("/home", 0, 2, 2, 4)]
    )
    assert to_multiset(too_late_table.read()) == to_multiset(
        [(10, "ann", "/home", 5_000, 0, 69_999)]
    )
    quarantine_df = AppendTable(spark, f"{job.output}/quarantine").read()
    assert to_multiset(quarantine_df.select("line_id", "parse_error")) == to_multiset(
        [(5, "bad_time")]
    )


def test_repair_is_idempotent(spark, awkward_dir, tmp_path):
    repair.publish_url_counts(spark, PAGE_VIEWS.path_in(awkward_dir), str(tmp_path))
    repair.repair_url_counts(spark, str(tmp_path))
    repaired_twice_df = repair.repair_url_counts(spark, str(tmp_path))
    assert_matches_sql(repaired_twice_df, awkward_dir, sql.REPAIRED_COUNTS)


def test_monitor_logs_watermark_dropped_late_rows_and_state_eviction(spark, live):
    job = live(monitoring.monitor_url_counts, PAGE_VIEWS)
    job.run([(1, 1, "ann", "/a", 1_000), (2, 2, "ann", "/b", 60_000)])
    late_views = [(5 + i, 3, "ann", "/late", 2_000) for i in range(100)]
    job.run([*late_views, (4, 4, "ann", "/b", 61_000)], drain=True)
    log = (
        monitoring.monitor_table(spark, job.output).read().orderBy("batch_id").collect()
    )
    assert [row.state_rows for row in log] == [2, 1, 1, 0]
    assert [row.input_rows for row in log] == [2, 0, 101, 0]
    assert [row.watermark_ms for row in log] == [None, 54_999, 54_999, None]
    assert [row.event_lag_ms for row in log] == [None, None, 6_001, None]
    assert [row.dropped_late_rows for row in log] == [0, 0, 100, 0]


def test_monitored_replay_logs_every_batch_and_ends_with_empty_state(
    spark, awkward_dir
):
    log = sorted(monitoring.live_watermark_monitor_stream(spark, awkward_dir).collect())
    assert [row.batch_id for row in log] == list(range(len(log)))
    watermarks = [row.watermark_ms for row in log if row.watermark_ms]
    assert watermarks == sorted(watermarks)
    assert max(row.state_rows for row in log) > log[-1].state_rows == 0


def test_overflowing_delay_is_clamped_to_max_long(spark, tmp_path):
    views = [(view_id, 100, "ann", "/", 90) for view_id in range(9)] + [
        (9, 100, "bo", "/", -(2**63))
    ]
    write_feed(PAGE_VIEWS.path_in(tmp_path), PAGE_VIEWS, views)
    quantiles_df = audits.approx_arrival_delay_quantiles(spark, str(tmp_path))
    assert to_multiset(quantiles_df) == to_multiset([(0, 10, 10, 10, 2**63 - 1)])
