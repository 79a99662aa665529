"""End-to-end query tests on small inputs with hand-computed expected results.

All accounts, addresses and payments are synthetic, and some lines are intentionally truncated.
"""

from datetime import UTC, datetime

import pytest

from clickwake.jobs.actions import journeys, rules
from clickwake.jobs.activity import history
from clickwake.jobs.ingest.clicks import merge_click_feeds
from clickwake.jobs.lateness import audits
from clickwake.jobs.lateness.counts import report_window_closings
from clickwake.jobs.logins import failures, incidents
from clickwake.jobs.orders import clicks, timeouts
from clickwake.jobs.payments import reconciliation, settlement
from clickwake.jobs.shaping.fields import scalar_functions
from clickwake.jobs.traffic.landing_pages import landing_page_report
from clickwake.jobs.words import counts
from clickwake.sources import tables
from tests.support import to_multiset, write_feed

FEEDS = {
    feed.name: feed for feed in vars(tables).values() if isinstance(feed, tables.Feed)
}


@pytest.fixture
def shop(tmp_path):
    """Return a feed writer that assigns each row an id (1, 2, ...) and an arrival time (10 * id)."""

    def write_feeds(**rows_by_feed):
        for name, rows in rows_by_feed.items():
            row_tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
            numbered_rows = [
                (row_id, 10 * row_id, *fields)
                for row_id, fields in enumerate(row_tuples, 1)
            ]
            write_feed(FEEDS[name].path_in(tmp_path), FEEDS[name], numbered_rows)
        return str(tmp_path)

    return write_feeds


def attempts(user_id, outcome_codes, start_ms=1_000):
    outcomes = {"f": "fail", "s": "success", "-": None}
    return [
        (user_id, "10.0.0.1", outcomes[code], start_ms + 1_000 * i)
        for i, code in enumerate(outcome_codes)
    ]


def test_detects_consecutive_login_failures(spark, shop):
    input_dir = shop(login_events=attempts("ann", "ffff") + attempts("bo", "fsff-f"))
    alerts_df = failures.login_failure_alerts_backfill(spark, input_dir)
    assert to_multiset(alerts_df.select("first_ts_ms", "third_ts_ms")) == to_multiset(
        [(1000, 3000), (2000, 4000)]
    )
    assert to_multiset(failures.login_failure_runs(spark, input_dir)) == to_multiset(
        [("ann", 1, 1000, 4000, 4, 2)]
    )


def test_flags_orders_within_fifteen_minutes_of_login_alert(spark, shop):
    orders = [
        ("ann", f"o{ms}", "create", ms)
        for ms in (2_999, 3_000, 4_000, 903_000, 904_000)
    ]
    input_dir = shop(login_events=attempts("ann", "ffff"), order_events=orders)
    flagged_df = incidents.orders_after_login_alerts(spark, input_dir).drop(
        "order_id", "user_id"
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(2, 1, 3_000), (3, 2, 4_000), (4, 1, 4_000)]
    )


ORDERS = [
    ("ann", "a", "create", 5_000),
    ("ann", "b", "create", 6_000),
    ("ann", "a", "edit", 10_000),
    ("ann", "a", "pay", 60_000),
    ("bo", "c", "create", 600_000),
    ("bo", "c", "pay", 1_200_000),
    ("bo", "d", "create", 0),
    ("bo", "d", "pay", 900_000),
]


def test_unpaid_orders_click_join_and_page_conversion(spark, shop):
    views = [
        ("ann", "/x", 0),
        ("ann", "/y", 1_000),
        ("ann", "/y", 16_000),
        ("ann", "/z", 16_001),
    ]
    input_dir = shop(order_events=ORDERS, page_views=views)
    assert to_multiset(timeouts.unpaid_orders(spark, input_dir)) == to_multiset(
        [(2, "b", "ann", 906_000, None), (7, "d", "bo", 900_000, 900_000)]
    )
    joined_df = clicks.order_click_join_backfill(spark, input_dir).select(
        "order_id", "view_id"
    )
    assert to_multiset(joined_df) == to_multiset(
        [("a", 1), ("a", 2), ("b", 2), ("b", 3)]
    )
    conversion_df = clicks.page_order_conversion(spark, input_dir)
    assert to_multiset(conversion_df) == to_multiset(
        [("/x", 1, 1, 1, 1.0), ("/y", 3, 2, 1, 0.5)]
    )


def test_payment_settlement_and_reconciliation_statuses(spark, shop):
    app_lines = ["a app 6500", "b app 2000", "c app 1000", "cut app"]
    provider_lines = [
        "a gate success 11500",
        "c gate success 6001",
        "d gate success 4000",
    ]
    input_dir = shop(
        order_events=ORDERS,
        app_payment_lines=app_lines,
        provider_payment_lines=provider_lines,
    )
    assert to_multiset(
        settlement.order_settlement_audit(spark, input_dir).drop("create_event_id")
    ) == to_multiset(
        [("a", 1, "settled"), ("b", 0, "abandoned"), ("c", 1, "unconfirmed")]
        + [("d", 1, "charged_unpaid")]
    )
    input_paths = (
        FEEDS[f"{source}_payment_lines"].path_in(input_dir)
        for source in ("app", "provider")
    )
    assert to_multiset(
        reconciliation.reconcile_orders(spark, *input_paths, f"{input_dir}/out")
    ) == to_multiset(
        [
            ("a", "matched", 1, 1, 6_500, 11_500),
            ("b", "app_only", 1, 0, 2_000, None),
            ("c", "too_far_apart", 1, 1, 1_000, 6_001),
            ("d", "provider_only", 0, 1, None, 4_000),
        ]
    )
    quarantine_df = spark.read.parquet(f"{input_dir}/out/quarantine")
    assert to_multiset(quarantine_df) == to_multiset(
        [("app", 4, 40, "cut app", "too_few_fields")]
    )


def test_rule_hit_report_and_next_action_model(spark, shop):
    actions = [
        ("ann", action)
        for action in ("login", "pay", "login", "add", None, "login", "pay")
    ]
    input_dir = shop(
        user_actions=actions, action_rules=[("pay", "login"), ("login", "pay")]
    )
    hits_df = rules.rule_hit_report(spark, input_dir)
    assert to_multiset(hits_df) == to_multiset(
        [(1, 10, 20, 1, 0, 0), (2, 20, None, 6, 2, 1)]
    )
    assert to_multiset(journeys.next_action_model(spark, input_dir)) == to_multiset(
        [
            ("login", "pay", 2, 2 / 3, 4 / 3, True),
            ("login", "add", 1, 1 / 3, 4 / 3, False),
            ("pay", "login", 1, 1.0, 4.0, True),
        ]
    )


def test_audits_report_watermarks_and_late_events(spark, shop):
    views = [
        ("monitor", "/", 9_000),
        *(("ann", "/", ms) for ms in (14_000, 8_999, 9_000)),
    ]
    input_dir = shop(page_views=views)
    assert to_multiset(audits.lateness_audit(spark, input_dir)) == to_multiset(
        [
            (1, 9_000, None, False, None, False, None, False),
            (2, 14_000, 3_999, False, 8_999, False, 8_999, False),
            (3, 8_999, 8_999, True, 13_999, True, 8_999, True),
            (4, 9_000, 8_999, False, 13_999, True, 8_999, False),
        ]
    )
    assert to_multiset(
        audits.watermark_delay_tradeoff(spark, input_dir)
    ) == to_multiset(
        [
            (0, 4, 2, 0.5, 1),
            (2_000, 4, 2, 0.5, 1),
            (5_000, 4, 0, 0.0, 0),
            (62_000, 4, 0, 0.0, 0),
        ]
    )


def test_slowest_feed_bounds_watermark_and_malformed_lines_are_quarantined(
    spark, shop, live
):
    lines = [
        ("web", "a,/,900"),
        ("app", "a,/,500"),
        ("web", "a,/,soon"),
        ("web", "a,/,100"),
    ]
    input_dir = shop(click_lines=lines)
    assert to_multiset(
        audits.union_watermark_trace(spark, input_dir).drop("feed", "ts_ms")
    ) == to_multiset([(1, None, None, None), (2, 899, None, None), (4, 899, 499, 499)])
    bad_line = (3, 30, "web", "a,/,soon")
    report_window_closings(
        spark, tables.CLICK_LINES.path_in(input_dir), f"{input_dir}/out"
    )
    assert to_multiset(
        spark.read.parquet(f"{input_dir}/out/quarantine")
    ) == to_multiset([(*bad_line, "bad_time")])
    job = live(merge_click_feeds, tables.CLICK_LINES, tables.CLICK_LINES)
    job.run([bad_line], [(2, 20, "app", "a,/,500")])
    assert to_multiset(spark.read.parquet(f"{job.output}/quarantine")) == to_multiset(
        [(*bad_line, "bad_time")]
    )


def test_running_aggregates_per_user(spark, shop):
    view_times = [
        ("bo", 2000),
        ("ann", 3000),
        ("ann", 2500),
        ("bo", 2500),
        ("bo", 3000),
        ("bo", 1000),
    ]
    input_dir = shop(
        page_views=[
            (user_id, f"/{ms}", ms) for user_id, ms in [*view_times, ("bo", 3303)]
        ]
    )
    assert to_multiset(
        history.running_min_max(spark, input_dir).where("view_id in (3, 6)")
    ) == to_multiset([(3, "ann", "/3000", 2500, 3000), (6, "bo", "/2000", 1000, 3000)])
    leaders = sorted(history.running_leader(spark, input_dir).collect())
    assert [
        f"{row[-2]}{row[-1]}" for row in leaders
    ] == "bo1 ann1 ann2 bo2 bo3 bo4 bo5".split()
    assert [
        row[-1]
        for row in history.fifth_view_average_backfill(spark, input_dir).collect()
    ] == [2360]


def test_derived_fields(spark, shop):
    input_dir = shop(
        page_views=[(None, " /p/é/p ?sku=07", 2_510), ("guest", "/basket", None)]
    )
    first_arrival, second_arrival = (
        datetime.fromtimestamp(s, UTC) for s in (0.01, 0.02)
    )
    assert to_multiset(scalar_functions(spark, input_dir).toArrow()) == to_multiset(
        [
            (1, "/p/é/p", True, "null =>  /p/é/p ?sku=07", 24, 7, first_arrival)
            + (0, -2, -500, 2_510, ["p", "é"], 0),
            (2, "/basket", False, "guest => /basket", 16, None, second_arrival)
            + (None, None, None, 20, ["basket"], 2),
        ]
    )


def test_sessions_end_after_exactly_thirty_minutes_of_inactivity(spark, shop):
    views = [
        ("ann", "/a", 0),
        ("ann", "/b", 1_799_999),
        ("ann", "/a", 3_599_999),
        ("bo", "/c", 0),
    ]
    orders = [("ann", "x", "create", 3_599_999), ("bo", "y", "create", 1_800_000)]
    report_df = landing_page_report(spark, shop(page_views=views, order_events=orders))
    assert to_multiset(report_df) == to_multiset(
        [("/a", 2, 1, 1, 3, 899_999.5), ("/c", 1, 1, 0, 1, 0.0)]
    )


@pytest.mark.parametrize("query", [counts.word_count_files, counts.word_count_stream])
def test_leading_zero_width_space_is_not_treated_as_bom(spark, shop, query):
    input_dir = shop(text_lines=["\ufeffa b"] * 4)
    assert to_multiset(query(spark, input_dir)) == to_multiset(
        [("\ufeffa", 4), ("b", 4)]
    )
