"""Tests for micro-batch cost and hot key salting. Data is synthetic."""

import pickle

import pytest
from pyspark.sql import functions as F

from clickwake.jobs.activity.streams import report_user_totals
from clickwake.jobs.orders.clicks import join_orders_to_views, pair_orders_with_clicks
from clickwake.jobs.orders.timeouts import watch_order_timeouts
from clickwake.jobs.payments.settlement import join_order_payments
from clickwake.jobs.traffic.served_leaderboard import serve_leaderboard
from clickwake.sources import tables
from clickwake.streaming import state
from tests.support import to_multiset, frame

EIGHT_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "false",
}


def view(view_id, user, ts_ms):
    return view_id, view_id, user, "/home", ts_ms


def make_failed_login(event_id, user, ts_ms):
    return event_id, event_id, user, None, "fail", ts_ms


def create(event_id, order_id, ts_ms, user="ann"):
    return event_id, event_id, user, order_id, "create", ts_ms


def message(offset, url, ts_ms):
    return "clicks", 0, offset, offset, f"ann,{url},{ts_ms}".encode()


def max_state_partition_fraction(job, join_side, condition):
    """Return the largest fraction of matching join state rows stored in a single partition."""
    state_df = job.saved_state("pairs", "symmetricHashJoin", joinSide=join_side).where(
        condition
    )
    partition_sizes = to_multiset(state_df.select("partition_id")).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_interval_join_preserves_all_matches_when_salting_changes(spark, live):
    job = live(pair_orders_with_clicks, tables.ORDER_EVENTS, tables.PAGE_VIEWS)
    views = [view(n, "bot", 1_000 + 10 * n) for n in range(4_500)]
    events = [create(n, "a", 1_000 + 1_000 * n, "bot") for n in range(45)]
    job.run(events[:1], views[:10])
    job.run(events[1:15], views[10:1_500])
    job.run(events[15:], views[1_500:])
    input_dfs = (
        feed.read(spark, str(input_dir))
        for feed, input_dir in zip(job.feeds, job.inputs)
    )
    assert to_multiset(spark.read.parquet(job.output).toArrow()) == to_multiset(
        join_orders_to_views(*input_dfs).toArrow()
    )
    assert (
        max_state_partition_fraction(
            job, "right", F.col("value.view_ts_ms").between(30_000, 44_999)
        )
        < 0.7
    )


def test_unbounded_join_replicates_earlier_rows_across_salts_when_key_becomes_hot(
    spark, live
):
    job = live(join_order_payments, tables.ORDER_EVENTS, tables.PROVIDER_PAYMENT_LINES)
    lines = [(n, n, f"probe gate success {n}") for n in range(3_000)]
    job.run([create(1, "probe", 0)], [lines[0], (-1, 0, "cut on purpose")])
    job.run([create(2, "probe", 0)], lines[1:])
    job.run([create(3, "probe", 0), create(1, "probe", 0)], [])
    pairs_df = spark.read.parquet(f"{job.output}/pairs").select("event_id", "line_id")
    assert to_multiset(pairs_df) == to_multiset(
        (event_id, n) for event_id in (1, 2, 3) for n in range(3_000)
    )
    assert max_state_partition_fraction(job, "right", F.lit(True)) < 0.7
    assert to_multiset(
        spark.read.parquet(f"{job.output}/quarantine").select("line_id")
    ) == to_multiset([(-1,)])
