import pytest
from pyspark.sql import functions as F

from clickwake.jobs.counters.totals import track_counter_totals
from clickwake.jobs.custom.per_window import TUMBLING_10S
from clickwake.jobs.custom.sql import LONGEST_PAUSES
from clickwake.jobs.ingest.clicks import merge_click_feeds
from clickwake.jobs.logins.failures import alert_on_login_failures
from clickwake.jobs.logins.sql import FAILURE_ALERTS
from clickwake.jobs.traffic.streams import count_user_windows
from clickwake.session import changed_settings
from clickwake.sinks.tables import AppendTable, UpsertTable
from clickwake.sources import tables
from clickwake.storage import exists
from clickwake.streaming.replay import replay
from tests.support import assert_matches_sql, to_multiset, wait_until


def view(ts_ms):
    return ts_ms, ts_ms, "ann", "/home", ts_ms


def test_drain_processes_all_rate_limited_input_and_rejects_restart(spark, live):
    job = live(count_user_windows, tables.PAGE_VIEWS)
    for ts_ms in (1_000, 2_000, 6_000):
        job.add([view(ts_ms)])
    job.run(files_per_batch=1, drain=True)
    counts_df = spark.read.parquet(job.output)
    assert to_multiset(counts_df) == to_multiset(
        [("ann", 0, 5_000, 2), ("ann", 5_000, 10_000, 1)]
    )
    with pytest.raises(RuntimeError, match="drained"):
        job.run()
    with pytest.raises(RuntimeError, match="drained"):
        job.run([view(7_000)], drain=True)


def test_incomplete_drain_completes_on_retry(spark, live):
    job = live(count_user_windows, tables.PAGE_VIEWS)
    with changed_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        job.run([view(1_000)], drain=True)
    assert spark.read.parquet(job.output).isEmpty()
    job.run(drain=True)
    assert to_multiset(spark.read.parquet(job.output)) == to_multiset(
        [("ann", 0, 5_000, 1)]
    )


def test_long_running_job_processes_new_input_and_restores_session_config(spark, live):
    job = live(track_counter_totals, tables.COUNTER_UPDATES)
    original_conf = spark.conf.getAll
    with job.running() as query:
        for i in range(2):
            job.add([(i, i, "a", 5)])
            wait_until(lambda: sum(p.numInputRows for p in query.recentProgress) > i)
    assert to_multiset(
        UpsertTable(spark, job.output, ["counter_key"]).read()
    ) == to_multiset([("a", 10, 5, 5)])
    assert spark.conf.getAll == original_conf


def test_merged_stream_watermark_follows_slower_feed(live, last_runs):
    job = live(merge_click_feeds, tables.CLICK_LINES, tables.CLICK_LINES)
    job.run(
        [(1, 1, "web", "ann,/a,9001")], [(2, 2, "app", "bo,/a,2001")], files_per_batch=1
    )
    job.run([(3, 3, "web", "ann,/a,9002")])
    watermarks = {progress.eventTime.get("watermark") for *_, progress in last_runs}
    assert watermarks == {"1970-01-01T00:00:02.000Z", None}


@pytest.mark.parametrize("parts", [1, 4])
def test_replay_result_is_independent_of_batch_count(spark, awkward_dir, parts):
    logins_df = tables.LOGIN_EVENTS.load(spark, awkward_dir)
    output = replay(alert_on_login_failures, logins_df, by="ts_ms", parts=parts)
    assert_matches_sql(AppendTable(spark, output).read(), awkward_dir, FAILURE_ALERTS)


def test_replay_scans_history_once_and_deletes_staged_input(spark):
    rows_read = spark.sparkContext.accumulator(0)
    input_snapshots = []

    @F.udf("bigint")
    def count_reads(value):
        rows_read.add(1)
        return value

    def record_input(spark, input_path, output, state, options):
        input_snapshots.append((input_path, spark.read.parquet(input_path).count()))

    history_df = spark.range(1_000, numPartitions=2).select(
        F.col("id").alias("received_ms")
    )
    replay(
        record_input,
        history_df.withColumn("payload", count_reads("received_ms")),
        parts=10,
    )
    assert [num_rows for _, num_rows in input_snapshots] == pytest.approx(
        range(100, 1_001, 100), abs=3
    )
    assert rows_read.value == 1_000
    assert not exists(spark, input_snapshots[0][0])
