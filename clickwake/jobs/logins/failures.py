"""Detect consecutive login failures in batch and streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.operators.patterns import (
    Pattern,
    match_adjacent,
    repeat_condition,
    find_consecutive_runs,
)
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import LOGIN_ARRIVAL_ORDER, LOGIN_EVENTS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.replay import replay
from clickwake.streaming.sequences import stream_adjacent_matches

LOGIN_ORDER = ("ts_ms", "login_id")

# Three consecutive failures trigger an alert.
ALERT_STEPS = ("first", "second", "third")


def is_failure() -> Column:
    """Return a predicate for failed logins. Only the exact event type ``fail`` matches."""
    return F.col("event_type") == "fail"


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    """Return the login attempts with a non-null user ID and event time."""
    return logins.where(all_not_null("user_id", "ts_ms")).drop("received_ms")


def match_login_sequences(logins: DataFrame, pattern: Pattern) -> DataFrame:
    """Match ``pattern`` against each user's consecutive login attempts in event-time order."""
    return match_adjacent(
        filter_valid_logins(logins), ["user_id"], LOGIN_ORDER, pattern
    )


def detect_consecutive_failures(logins: DataFrame) -> DataFrame:
    """Find each sequence of three consecutive failures. Matches overlap, so four give two alerts."""
    return match_login_sequences(logins, repeat_condition(is_failure(), ALERT_STEPS))


def _format_alerts(matches: DataFrame) -> DataFrame:
    failure_columns = [
        F.col(f"{step}.{name}").alias(f"{step}_{name}")
        for step in ALERT_STEPS
        for name in ("login_id", "ts_ms")
    ]
    return matches.select("user_id", *failure_columns)


def login_failure_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for three consecutive failures, including late-arriving attempts."""
    return _format_alerts(
        detect_consecutive_failures(LOGIN_EVENTS.load(spark, data_dir))
    )


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two failures directly followed by a success, which may indicate a guessed password."""
    is_success = F.col("event_type") == "success"
    pattern = {"first": is_failure(), "second": is_failure(), "success": is_success}
    return match_login_sequences(LOGIN_EVENTS.load(spark, data_dir), pattern).select(
        "user_id",
        *(F.col(f"{step}.login_id").alias(f"{step}_login_id") for step in pattern),
        F.col("first.ts_ms").alias("first_ts_ms"),
        F.col("success.ts_ms").alias("success_ts_ms"),
        F.col("success.ip_address").alias("success_ip"),
    )


def login_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of three or more consecutive failures, rather than one per alert."""
    logins = filter_valid_logins(LOGIN_EVENTS.load(spark, data_dir))
    runs = find_consecutive_runs(logins, ["user_id"], LOGIN_ORDER, is_failure())
    return runs.where(F.col("length") >= len(ALERT_STEPS)).select(
        "user_id",
        F.col("first.login_id").alias("first_login_id"),
        F.col("first.ts_ms").alias("first_ts_ms"),
        F.col("last.ts_ms").alias("last_ts_ms"),
        F.col("length").alias("failure_count"),
        (F.col("length") - len(ALERT_STEPS) + 1).alias("alert_count"),
    )


def alert_on_login_failures(
    spark: SparkSession,
    logins: str,
    output: str,
    state: str,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append an alert for each sequence of three consecutive failures in event-time order."""
    job = StreamJob(spark, state, options)
    alerts = AppendTable(spark, output)
    attempts = job.with_event_time(
        job.read(LOGIN_EVENTS, logins).drop("ip_address"), disorder_ms
    )
    pattern = repeat_condition(is_failure(), ALERT_STEPS)

    def append_alerts(matches: DataFrame, batch_id: int) -> None:
        alerts.append(_format_alerts(matches), batch_id)

    valid_attempts = filter_valid_logins(attempts)
    job.run(
        stream_adjacent_matches(
            valid_attempts, ["user_id"], LOGIN_ORDER, pattern, append_alerts
        )
    )


def login_failure_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's alerts for three consecutive failures in event-time order."""
    output = replay(
        alert_on_login_failures, LOGIN_EVENTS.load(spark, data_dir), by="ts_ms"
    )
    return AppendTable(spark, output).read()


def alert_on_arriving_failures(
    spark: SparkSession,
    logins: str,
    output: str,
    state: str,
    failures: int = len(ALERT_STEPS),
    options: RunOptions = RunOptions(),
) -> None:
    """Append an alert as soon as consecutive failures arrive, without waiting for a watermark.

    Matches ``failures`` consecutive failures in arrival order. This is equivalent to a per-user
    state machine whose failure counter saturates at that threshold and resets on any other event.
    """
    job = StreamJob(spark, state, options)
    alerts = AppendTable(spark, output)
    attempts = (
        job.read(LOGIN_EVENTS, logins).where(all_not_null("user_id")).drop("ts_ms")
    )
    steps = [f"failure_{index}" for index in range(failures)]

    def append_alerts(matches: DataFrame, batch_id: int) -> None:
        last_failures = matches.select("user_id", f"{steps[-1]}.*")
        alerts.append(
            last_failures.select("login_id", "user_id", "ip_address", "received_ms"),
            batch_id,
        )

    pattern = repeat_condition(is_failure(), steps)
    job.run(
        stream_adjacent_matches(
            attempts, ["user_id"], LOGIN_ARRIVAL_ORDER, pattern, append_alerts
        )
    )


def login_state_machine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt that is a user's third or later consecutive failure in arrival order."""
    output = replay(alert_on_arriving_failures, LOGIN_EVENTS.load(spark, data_dir))
    return AppendTable(spark, output).read()
