"""Tests that reprocessing a micro-batch after a post-write crash does not duplicate output."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from clickwake.jobs.actions.rules import action_rule_alerts_stream
from clickwake.jobs.actions.sql import RULE_ALERTS
from clickwake.jobs.activity.sql import (
    FIFTH_VIEW_MEANS,
    PERIODIC_TOTALS,
    USER_VIEW_COUNTS,
)
from clickwake.jobs.activity.streams import (
    fifth_view_average_stream,
    most_active_user_stream,
    periodic_user_totals_stream,
)
from clickwake.jobs.lateness.counts import late_click_counts_stream
from clickwake.jobs.lateness.sql import COUNTS_BY_LATENESS
from clickwake.jobs.orders.sql import ORDER_DECISIONS
from clickwake.jobs.orders.timeouts import order_timeout_stream
from clickwake.jobs.traffic.served_leaderboard import topic_to_leaderboard_stream
from clickwake.jobs.traffic.sql import SERVED_LEADERBOARD
from clickwake.streaming.job import StreamJob
from tests.support import assert_matches_sql, parametrize_sql_cases


@pytest.fixture
def crashes(monkeypatch):
    """Fail each micro-batch once between its last write and Spark's commit, then restart the job.

    A replay has at most four batches, but each restart of a drain adds one, so failures are capped.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_run = StreamJob.run
    crashed_batch_ids = set()

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id < 6 and batch_id not in crashed_batch_ids:
                crashed_batch_ids.add(batch_id)
                raise RuntimeError("crash for the test")

        return original_foreach_batch(writer, process_then_crash)

    def run_with_restarts(job, outputs):
        while True:
            try:
                return original_run(job, outputs)
            except StreamingQueryException as error:
                if "crash for the test" not in str(error):
                    raise

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(StreamJob, "run", run_with_restarts)
    return crashed_batch_ids


@parametrize_sql_cases(
    (action_rule_alerts_stream, RULE_ALERTS),
    (fifth_view_average_stream, FIFTH_VIEW_MEANS),
    (late_click_counts_stream, COUNTS_BY_LATENESS),
    (most_active_user_stream, USER_VIEW_COUNTS),
    (order_timeout_stream, ORDER_DECISIONS),
    (periodic_user_totals_stream, PERIODIC_TOTALS),
    (topic_to_leaderboard_stream, SERVED_LEADERBOARD),
)
def test_crash_recovery_does_not_change_result(
    spark, awkward_dir, crashes, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)
    assert len(crashes) >= 2
