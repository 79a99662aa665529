"""Build a leaderboard from raw topic messages and update it when late clicks arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.jobs.traffic.reports import SLIDING_10S_EVERY_5S, url_counts
from clickwake.operators.ranking import window_top_n
from clickwake.operators.windows import WINDOW_END, WINDOW_START, Windows
from clickwake.sinks.tables import UpsertTable
from clickwake.sources.lines import (
    CLICK_FIELDS,
    malformed,
    parse_delimited,
    filter_valid_records,
)
from clickwake.sources.tables import TOPIC_RECORDS
from clickwake.sources.topics import Broker, open_broker, decode_text_messages
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import MicroBatch, append_writer, foreach_batch_writer
from clickwake.streaming.replay import replay


def leaderboard_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table that :func:`serve_leaderboard` maintains under ``output``."""
    return UpsertTable(spark, f"{output}/leaderboard", [WINDOW_START, "place"])


def serve_leaderboard(
    spark: SparkSession,
    source: Broker | str,
    output: str,
    state: str,
    topic: str = "clicks",
    places: int = 2,
    windows: Windows = SLIDING_10S_EVERY_5S,
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert each window's top URLs into ``leaderboard``; send malformed rows to ``quarantine``.

    There is no watermark: a click updates its windows however late it is, and only the updated
    windows are re-ranked. Counts are held in Spark's state store and only increase, so the new top
    URLs of a window are among its previous top URLs and those whose count just changed.
    """
    job = StreamJob(spark, state, options)
    records = open_broker(source).subscribe(job, topic, "leaderboard", from_start=True)
    lines = decode_text_messages(records).withColumnRenamed("message", "line")
    parsed = parse_delimited(lines, CLICK_FIELDS, ",")
    leaderboard = leaderboard_table(spark, output)

    def upsert_batch(batch: MicroBatch) -> None:
        candidates = batch.cached(
            window_top_n(batch.rows, "url", places).drop(WINDOW_END)
        )
        # Filtering on this range lets the scan prune files and row groups outside it.
        min_start_ms, max_start_ms = candidates.agg(
            F.min(WINDOW_START), F.max(WINDOW_START)
        ).first()
        previous_top = leaderboard.read_before(
            batch.id, among=candidates.select(WINDOW_START)
        )
        if previous_top is not None:
            candidates = candidates.union(
                previous_top.where(
                    F.col(WINDOW_START).between(min_start_ms, max_start_ms)
                )
            )
        counts = candidates.groupBy(WINDOW_START, "url").agg(
            F.max("view_count").alias("view_count")
        )
        ranked = window_top_n(
            counts.withColumn(WINDOW_END, windows.end_ms()), "url", places
        )
        leaderboard.upsert(ranked.drop(WINDOW_END), batch.id)

    job.run(
        {
            "leaderboard": foreach_batch_writer(
                url_counts(filter_valid_records(parsed), windows),
                upsert_batch,
                "update",
            ),
            "quarantine": append_writer(malformed(parsed), f"{output}/quarantine"),
        }
    )


def topic_to_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard's top two URLs per sliding window, after replaying the whole click topic."""
    output = replay(serve_leaderboard, TOPIC_RECORDS.load(spark, data_dir))
    return leaderboard_table(spark, output).read()
