"""Parse raw click lines from stored files and from two streaming feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.plans.lineage import cached
from clickwake.sinks.tables import replace_table
from clickwake.sources.lines import (
    CLICK_SEPARATORS,
    malformed,
    parse_clicks,
    filter_valid_records,
)
from clickwake.sources.tables import CLICK_LINES
from clickwake.storage import create_scratch_folder
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay

CLICK_COLUMNS = ("line_id", "feed", "user_id", "url", "ts_ms")


def import_click_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    separators: Mapping[str, str] = CLICK_SEPARATORS,
    default_separator: str = ",",
    strict: bool = False,
) -> None:
    """Parse click lines into ``clicks`` and ``quarantine`` tables, overwriting previous output.

    The quarantine stores each malformed line with its parse error. With ``strict``, a malformed
    line fails the job before either table is written.
    """
    parsed = parse_clicks(
        CLICK_LINES.read(spark, lines), separators, default_separator, strict
    )
    with cached(parsed):
        if strict:
            parsed.count()
        replace_table(filter_valid_records(parsed), f"{output}/clicks")
        replace_table(malformed(parsed), f"{output}/quarantine")


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored click line with either its parsed fields or its parse error."""
    output = create_scratch_folder(spark, "clicks")
    import_click_lines(spark, CLICK_LINES.path_in(data_dir), output)
    clicks, quarantine = (
        spark.read.parquet(f"{output}/{t}") for t in ("clicks", "quarantine")
    )
    combined = clicks.unionByName(quarantine, allowMissingColumns=True)
    return combined.select(*CLICK_COLUMNS, "parse_error")


def merge_click_feeds(
    spark: SparkSession,
    web_lines: str,
    app_lines: str,
    output: str,
    state: str,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append clicks from two raw feeds to ``clicks``, and malformed lines to ``quarantine``.

    Each feed has its own watermark, so the merged stream's watermark follows the slower feed.
    No operator here depends on the watermark, so late clicks are never dropped.
    """
    job = StreamJob(spark, state, options)
    web, app = (
        parse_clicks(job.read(CLICK_LINES, path)) for path in (web_lines, app_lines)
    )
    web_clicks, app_clicks = (
        job.with_event_time(filter_valid_records(df), disorder_ms) for df in (web, app)
    )
    merged = web_clicks.unionByName(app_clicks).select(*CLICK_COLUMNS)
    job.run(
        {
            "clicks": append_writer(merged, f"{output}/clicks"),
            "quarantine": append_writer(
                malformed(web.unionByName(app)), f"{output}/quarantine"
            ),
        }
    )


def click_feed_union_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of clicks from the stored ``web`` and ``app`` feeds."""
    lines = CLICK_LINES.load(spark, data_dir)
    output = replay(
        merge_click_feeds, *(lines.where(F.col("feed") == f) for f in ("web", "app"))
    )
    return spark.read.parquet(f"{output}/clicks")
