import pytest

from clickwake.functions.time import HOUR_MS
from clickwake.jobs.sql_parts import windowed_sql
from clickwake.jobs.traffic import (
    estimates,
    landing_pages,
    reports,
    returning,
    served_leaderboard,
    sql,
    streams,
)
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import PAGE_VIEWS, TOPIC_RECORDS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    parametrize_sql_cases,
    write_feed,
)


def views(*clicks):
    return [(ts_ms, ts_ms, "ann", url, ts_ms) for url, ts_ms in clicks]


def close_to(count):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_sql_cases(
    (reports.url_bucket_counts, sql.URL_BUCKET_COUNTS),
    (reports.window_leaderboard, sql.LEADERBOARD),
    (reports.views_per_visitor_backfill, sql.VIEWS_PER_VISITOR),
    (reports.early_url_counts_backfill, sql.EARLY_URL_COUNTS),
    (reports.traffic_overview, sql.TRAFFIC_OVERVIEW),
    (served_leaderboard.topic_to_leaderboard_stream, sql.SERVED_LEADERBOARD),
    (landing_pages.landing_page_report, sql.LANDING_PAGES),
    (returning.returning_visitors_stream, sql.RETURNING_VISITORS),
    (streams.user_window_counts_stream, sql.USER_WINDOW_COUNTS),
    (streams.url_sliding_views_stream, sql.URL_SLIDING_COUNTS),
    (streams.unique_visitors_stream, sql.UNIQUE_VISITORS),
    (streams.views_per_visitor_stream, sql.VIEWS_PER_VISITOR),
    (streams.top_urls_stream, sql.TOP_URLS),
    (streams.early_url_counts_stream, sql.EARLY_URL_COUNTS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_sliding_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT window_start_ms, window_end_ms, count(*), count(DISTINCT user_id)
                FROM {windowed_sql("page_views", 900_000, 300_000, "user_id")} GROUP BY ALL"""
    expected = [
        (*window, close_to(n))
        for *window, n in sorted(to_multiset(run_sql(data_dir, exact_sql)))
    ]
    assert (
        sorted(to_multiset(estimates.approx_unique_visitors_stream(spark, data_dir)))
        == expected
    )


def test_visitor_rollup_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT DISTINCT url, window_start_ms, count(*) OVER hour,
                       count(DISTINCT user_id) OVER hour,
                       count(DISTINCT user_id) OVER (PARTITION BY url)
                FROM {windowed_sql("page_views", HOUR_MS, HOUR_MS, "user_id", "url")}
                WINDOW hour AS (PARTITION BY url, window_start_ms)"""
    rows = sorted(to_multiset(run_sql(data_dir, exact_sql)))
    expected = [(*row[:3], *map(close_to, row[3:])) for row in rows]
    assert (
        sorted(to_multiset(estimates.approx_visitor_rollup(spark, data_dir)))
        == expected
    )


def test_hot_urls_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    exact_sql = f"""SELECT window_start_ms, url, count(*),
                       (sum(count(*)) OVER (PARTITION BY window_start_ms))::BIGINT
                FROM {windowed_sql("page_views", HOUR_MS, HOUR_MS, "url")} GROUP BY 1, 2"""
    hot_urls = {
        row[:2]: row for row in estimates.approx_hot_urls(spark, data_dir).collect()
    }
    for hour, url, count, total in to_multiset(run_sql(data_dir, exact_sql)):
        if row := hot_urls.pop((hour, url), None):
            assert row.hour_total == total
            assert count >= 0.005 * total >= abs(row.view_estimate - count)
        else:
            assert count < 0.01 * total
    assert not hot_urls


def test_overview_rebuild_overwrites_only_hours_present_in_input(spark, tmp_path):
    both_hours_path = write_feed(
        tmp_path / "both", PAGE_VIEWS, views(("/a", 0), ("/a", HOUR_MS))
    )
    second_hour_path = write_feed(
        tmp_path / "second", PAGE_VIEWS, views(("/b", HOUR_MS + 10_000))
    )
    reports.build_traffic_overview(spark, both_hours_path, str(tmp_path / "output"))
    overview_df = reports.build_traffic_overview(
        spark, second_hour_path, str(tmp_path / "output")
    )
    top_urls_df = overview_df.select("window_start_ms", "top_url")
    assert to_multiset(top_urls_df) == to_multiset(
        [(0, "/a"), (HOUR_MS + 10_000, "/b")]
    )


def test_window_is_appended_when_watermark_reaches_window_end(spark, live):
    job = live(streams.count_user_windows, PAGE_VIEWS, disorder_ms=2_000)
    job.run(views(("/a", 1_000), ("/a", 6_999)))
    assert spark.read.parquet(job.output).isEmpty()
    job.run(views(("/a", 4_999), ("/a", 7_000)))
    job.run(views(("/too-late", 3_000)))
    assert to_multiset(spark.read.parquet(job.output)) == to_multiset(
        [("ann", 0, 5_000, 2)]
    )


def test_early_counts_are_appended_while_window_is_open(spark, live):
    job = live(streams.publish_early_url_counts, PAGE_VIEWS)
    job.run(views(("/a", 10_500), ("/a", 12_000), ("/b", 13_000)))
    early_counts_df = spark.read.parquet(job.output).select(
        "url", "tick_ms", "view_count", "is_final"
    )
    assert to_multiset(early_counts_df) == to_multiset(
        [("/a", 11_000, 1, False), ("/a", 12_000, 2, False)]
    )


def test_top_n_is_configurable(spark, live):
    job = live(streams.rank_urls, PAGE_VIEWS, places=3, windows=reports.TUMBLING_10S)
    job.run(views(("/d", 1), ("/d", 2), ("/c", 3), ("/b", 4), ("/a", 5)), drain=True)
    ranking_df = AppendTable(spark, job.output).read().select("place", "url")
    assert to_multiset(ranking_df) == to_multiset([(1, "/d"), (2, "/a"), (3, "/b")])


def test_late_clicks_update_served_leaderboard(spark, live):
    job = live(
        served_leaderboard.serve_leaderboard,
        TOPIC_RECORDS,
        windows=reports.TUMBLING_10S,
    )
    first_record = ("clicks", 0, 1, 1, b"ann,/a,1000")
    job.run([first_record, ("clicks", 0, 2, 2, b"ann,/z,900000")])
    job.run(
        [
            first_record,
            ("clicks", 0, 3, 3, b"bo,/b,2000"),
            ("clicks", 0, 4, 4, b"bo,/b,2000"),
        ]
    )
    assert to_multiset(
        served_leaderboard.leaderboard_table(spark, job.output).read()
    ) == to_multiset([(0, 1, "/b", 2), (0, 2, "/a", 1), (900_000, 1, "/z", 1)])


def test_visitor_state_is_bootstrapped_from_history_once(spark, live, tmp_path):
    def make_user_views(*visits):
        return [(ts_ms, ts_ms, user_id, "/", ts_ms) for user_id, ts_ms in visits]

    history_path = write_feed(
        tmp_path / "history", PAGE_VIEWS, make_user_views(("ann", 0), ("bo", 9_999))
    )
    job = live(
        returning.track_returning_visitors,
        PAGE_VIEWS,
        history=history_path,
        handover_ms=10_000,
    )
    job.run(make_user_views(("ann", 10_000), ("cy", 10_001), ("cy", 20_000)))
    job.settings["history"] = str(tmp_path / "nowhere")
    job.run(make_user_views(("bo", 20_001), ("di", 30_000)))
    windows_df = AppendTable(spark, job.output).read()
    assert to_multiset(windows_df) == to_multiset(
        [(0, 2, 0, 2), (10_000, 1, 1, 3), (20_000, 0, 2, 3)]
    )
