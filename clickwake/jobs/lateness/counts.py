"""Windowed counts that explicitly accept late clicks, route them to a side output, or drop them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.time import MIN_MS, MINUTE_MS, SECOND_MS
from clickwake.operators.lateness import (
    LATE,
    ON_TIME,
    TOO_LATE,
    LatenessPolicy,
    classify_lateness,
    compute_closing_watermarks,
    watermark_after,
    compute_window_firings,
)
from clickwake.operators.windows import WINDOW_START, window_counts
from clickwake.plans.lineage import materialize
from clickwake.sinks.tables import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    replace_table,
)
from clickwake.sources.lines import malformed, parse_clicks, filter_valid_records
from clickwake.sources.tables import CLICK_LINES, LINE_ARRIVAL_ORDER
from clickwake.storage import create_scratch_folder
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import MicroBatch, foreach_batch_writer
from clickwake.streaming.replay import replay
from clickwake.streaming.totals import sum_by_key

# Ten-second windows with a two-second watermark delay and one minute of allowed lateness.
DEFAULT_LATENESS_POLICY = LatenessPolicy(
    10 * SECOND_MS, 2 * SECOND_MS, allowed_lateness_ms=MINUTE_MS
)

COUNT_KEYS = ("url", WINDOW_START)


def _parse_feed_clicks(lines: DataFrame, feed: str) -> DataFrame:
    return parse_clicks(lines.where(F.col("feed") == feed))


def _classify_edge_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = filter_valid_records(
        _parse_feed_clicks(CLICK_LINES.load(spark, data_dir), "edge")
    )
    return classify_lateness(
        materialize(clicks, "clicks"), LINE_ARRIVAL_ORDER, DEFAULT_LATENESS_POLICY
    )


def late_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``edge`` feed's window counts emitted at window close and for each late click."""
    firings = compute_window_firings(
        _classify_edge_clicks(spark, data_dir), ["url"], LINE_ARRIVAL_ORDER
    )
    return firings.select(*COUNT_KEYS, "firing", "line_id", "view_count")


def filter_too_late_clicks(classified: DataFrame) -> DataFrame:
    """Return the clicks that exceeded the allowed lateness, with their watermark on arrival."""
    too_late_clicks = classified.where(F.col("lateness") == TOO_LATE)
    return too_late_clicks.select(
        "line_id", "user_id", "url", "ts_ms", WINDOW_START, "watermark_ms"
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``edge`` clicks that exceeded the one-minute allowed lateness."""
    return filter_too_late_clicks(_classify_edge_clicks(spark, data_dir))


def report_window_closings(
    spark: SparkSession,
    lines: str,
    output: str,
    disorder_ms: int = 5 * SECOND_MS,
    window_ms: int = 10 * SECOND_MS,
    feed: str = "web",
) -> DataFrame:
    """Write the per-user counts a streaming job would emit, with each window's closing watermark.

    Clicks that arrived after their window closed are dropped. Results go to ``report`` and
    malformed lines to ``quarantine``, overwriting any previous run.
    """
    policy = LatenessPolicy(window_ms, disorder_ms)
    parsed = materialize(
        _parse_feed_clicks(CLICK_LINES.read(spark, lines), feed), "clicks"
    )
    replace_table(malformed(parsed), f"{output}/quarantine")
    clicks = filter_valid_records(parsed).select(
        *LINE_ARRIVAL_ORDER, "user_id", "ts_ms"
    )
    on_time_clicks = classify_lateness(clicks, LINE_ARRIVAL_ORDER, policy).where(
        F.col("lateness") == ON_TIME
    )
    counts = window_counts(on_time_clicks, policy.windows, ["user_id"])
    report = counts.join(
        compute_closing_watermarks(clicks, LINE_ARRIVAL_ORDER, policy), WINDOW_START
    )
    return replace_table(
        report.select(*counts.columns, "closing_watermark_ms"), f"{output}/report"
    )


def window_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``web`` clicks per user and ten-second window with a five-second watermark delay."""
    output = create_scratch_folder(spark, "closings")
    return report_window_closings(spark, CLICK_LINES.path_in(data_dir), output)


def late_count_tables(
    spark: SparkSession, output: str
) -> tuple[UpsertTable, AppendTable]:
    """Return the ``counts`` and ``too_late`` tables written by :func:`count_late_clicks`."""
    return (
        UpsertTable(spark, f"{output}/counts", COUNT_KEYS),
        AppendTable(spark, f"{output}/too_late"),
    )


def count_late_clicks(
    spark: SparkSession,
    lines: str,
    output: str,
    state: str,
    feed: str = "edge",
    policy: LatenessPolicy = DEFAULT_LATENESS_POLICY,
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert click counts per URL and window into ``counts``; send too-late clicks to ``too_late``.

    Spark would silently drop too-late clicks, and which ones would depend on micro-batch
    boundaries. The job instead persists its own watermark and classifies each click against it.
    Malformed lines go to ``quarantine``.
    """
    job = StreamJob(spark, state, options)
    counts, too_late = late_count_tables(spark, output)
    quarantine = AppendTable(spark, f"{output}/quarantine")
    watermark_table = SnapshotTable(spark, job.state_path("watermark"))

    def process_batch(batch: MicroBatch) -> None:
        parsed = batch.cached(batch.rows)
        quarantine.append(malformed(parsed), batch.id)

        previous_snapshot = watermark_table.read_before(batch.id)
        previous_watermark_ms = (
            None
            if previous_snapshot is None
            else previous_snapshot.first().watermark_ms
        )
        classified = classify_lateness(
            filter_valid_records(parsed),
            LINE_ARRIVAL_ORDER,
            policy,
            previous_watermark_ms,
        )
        classified = batch.cached(classified)
        too_late.append(filter_too_late_clicks(classified), batch.id)

        batch_counts = _count_accepted_clicks(classified)
        previous_counts = counts.read_before(
            batch.id, among=batch_counts.select(*COUNT_KEYS)
        )
        if previous_counts is not None and previous_watermark_ms is not None:
            # Older windows are final, so filtering them out lets the lookup skip most of the table.
            cutoff_ms = (
                previous_watermark_ms - policy.allowed_lateness_ms - policy.window_ms
            )
            previous_counts = previous_counts.where(
                F.col(WINDOW_START) >= max(cutoff_ms, MIN_MS)
            )
        counts.upsert(sum_by_key(COUNT_KEYS, batch_counts, previous_counts), batch.id)

        new_watermark = F.greatest(
            F.max(watermark_after("ts_ms", policy.disorder_ms)),
            F.lit(previous_watermark_ms),
        )
        watermark_table.write(parsed.agg(new_watermark.alias("watermark_ms")), batch.id)

    job.run(
        {
            "counts": foreach_batch_writer(
                _parse_feed_clicks(job.read(CLICK_LINES, lines), feed), process_batch
            )
        }
    )


def _count_accepted_clicks(classified: DataFrame) -> DataFrame:
    lateness = F.col("lateness")
    return (
        classified.where(lateness != TOO_LATE)
        .groupBy(*COUNT_KEYS)
        .agg(
            F.count_if(lateness == ON_TIME).alias("on_time_count"),
            F.count_if(lateness == LATE).alias("late_count"),
            F.count("*").alias("view_count"),
        )
    )


def late_click_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and too-late ``edge`` clicks per URL and window."""
    edge_lines = CLICK_LINES.load(spark, data_dir).where(F.col("feed") == "edge")
    counts, too_late = late_count_tables(spark, replay(count_late_clicks, edge_lines))
    too_late_counts = (
        too_late.read().groupBy(*COUNT_KEYS).agg(F.count("*").alias("too_late_count"))
    )
    return (
        counts.read()
        .join(too_late_counts, list(COUNT_KEYS), "full")
        .select(
            *COUNT_KEYS, "on_time_count", "late_count", "too_late_count", "view_count"
        )
        .fillna(0)
    )
