from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from clickwake.functions.time import DAY_MS
from clickwake.jobs.ingest import clicks, sql, topics
from clickwake.jobs.traffic.served_leaderboard import (
    leaderboard_table,
    serve_leaderboard,
)
from clickwake.sources.tables import CLICK_LINES, TOPIC_RECORDS
from clickwake.sources.topics import from_kafka, open_broker
from tests.support import (
    assert_matches_sql,
    to_multiset,
    frame,
    parametrize_sql_cases,
    write_feed,
)


@parametrize_sql_cases(
    (clicks.parse_click_lines, sql.PARSED_CLICK_LINES),
    (clicks.click_feed_union_stream, sql.MERGED_CLICKS),
    (topics.topic_consume_stream, sql.TOPIC_MESSAGES),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_rerun_overwrites_both_tables_and_strict_mode_failure_preserves_them(
    spark, tmp_path
):
    # The second line is intentionally truncated.
    lines = [(1, 1, "web", "ann|/home|5"), (2, 2, "web", "bo|/ho")]
    input_path = write_feed(tmp_path / "mixed.parquet", CLICK_LINES, lines)
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        clicks.import_click_lines(spark, input_path, output_dir, default_separator="|")
    with pytest.raises(SparkRuntimeException, match=r"too_few_fields\): bo\|/ho"):
        clicks.import_click_lines(
            spark, input_path, output_dir, default_separator="|", strict=True
        )
    assert to_multiset(spark.read.parquet(f"{output_dir}/clicks")) == to_multiset(
        [(1, 1, "web", "ann", "/home", 5)]
    )
    assert to_multiset(spark.read.parquet(f"{output_dir}/quarantine")) == to_multiset(
        [(*lines[1], "too_few_fields")]
    )


def test_new_consumer_starts_after_latest_offset_and_resumes_on_restart(spark, live):
    job = live(topics.consume_topic, TOPIC_RECORDS)
    old_record = ("clicks", 0, 7, 1, b"old")
    new_record = ("clicks", 0, 8, 2, b"new")
    job.run([old_record])
    job.run(
        [
            old_record,
            new_record,
            ("clicks", 1, 0, 2, b"new shard"),
            ("other", 0, 9, 2, b"other topic"),
        ]
    )
    job.run([new_record, ("clicks", 0, 9, 3, None)])
    assert to_multiset(spark.read.parquet(job.output)) == to_multiset(
        [(0, 8, 2, "new"), (1, 0, 2, "new shard"), (0, 9, 3, None)]
    )


def test_new_record_is_ingested_exactly_once_regardless_of_lateness(
    spark, live, tmp_path
):
    job = live(topics.consume_topic, TOPIC_RECORDS)
    recent_record = ("clicks", 0, 0, 8 * DAY_MS, b"ann,/a,0")
    late_record = ("clicks", 1, 0, 1, b"bo,/b,0")
    leaderboard_dir = str(tmp_path / "board")
    state_dir = str(tmp_path / "board-state")
    job.run()
    for records in ([recent_record], [late_record, recent_record], [late_record]):
        job.run(records)
        serve_leaderboard(spark, str(job.inputs[0]), leaderboard_dir, state_dir)
    assert to_multiset(
        spark.read.parquet(job.output).select("shard_no")
    ) == to_multiset([(0,), (1,)])
    first_window_df = (
        leaderboard_table(spark, leaderboard_dir).read().where("window_start_ms = 0")
    )
    assert to_multiset(first_window_df) == to_multiset(
        [(0, 1, "/a", 1), (0, 2, "/b", 1)]
    )


def test_kafka_source_is_configured_and_mapped_to_topic_records(spark):
    options = open_broker("kafka://broker:9092").reader_options(
        "clicks", "team", from_start=False
    )
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("clicks", "latest")
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = frame(
        spark, schema, [(b"x", "clicks", 2, 9, datetime.fromtimestamp(3, UTC))]
    )
    assert to_multiset(from_kafka(kafka_df)) == to_multiset(
        [("clicks", 2, 9, 3_000, b"x")]
    )
