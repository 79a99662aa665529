"""Audit out-of-order click data to help choose a watermark policy and delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import null_as_false, all_not_null
from clickwake.functions.time import MINUTE_MS, SECOND_MS, diff_millis, add_millis
from clickwake.operators.lateness import watermark_after, with_watermarks
from clickwake.operators.windows import WINDOW_START, Windows, window_aggregate
from clickwake.plans.lineage import materialize
from clickwake.sources.lines import parse_clicks, filter_valid_records
from clickwake.sources.tables import (
    CLICK_LINES,
    LINE_ARRIVAL_ORDER,
    MONITOR,
    PAGE_VIEWS,
    VIEW_ARRIVAL_ORDER,
)


def _load_timestamped_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return PAGE_VIEWS.load(spark, data_dir).where(all_not_null("ts_ms"))


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's watermark on arrival and a late flag under three watermark policies.

    ``bounded`` uses a five-second delay, ``ordered`` uses no delay, and ``marker`` advances only on
    events from the monitoring account.
    """
    policies = {
        "bounded": watermark_after("ts_ms", 5 * SECOND_MS),
        "ordered": watermark_after("ts_ms"),
        "marker": F.when(F.col("user_id") == MONITOR, watermark_after("ts_ms")),
    }
    columns = ["view_id", "ts_ms"]
    for name in policies:
        columns.append(F.col(name).alias(f"{name}_wm_ms"))
        columns.append(
            null_as_false(F.col("ts_ms") <= F.col(name)).alias(f"{name}_late")
        )
    return with_watermarks(
        _load_timestamped_views(spark, data_dir), VIEW_ARRIVAL_ORDER, policies
    ).select(*columns)


def union_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-feed and merged watermarks for each ``web`` and ``app`` click.

    The merged watermark is the minimum of the two, showing how a stalled feed holds back event time.
    """
    feeds = ("web", "app")
    lines = CLICK_LINES.load(spark, data_dir).where(F.col("feed").isin(*feeds))
    policies = {
        f"{feed}_wm_ms": F.when(F.col("feed") == feed, watermark_after("ts_ms"))
        for feed in feeds
    }
    clicks = filter_valid_records(parse_clicks(lines)).select(
        *LINE_ARRIVAL_ORDER, "feed", "ts_ms"
    )
    watermarked = with_watermarks(
        materialize(clicks, "clicks"), LINE_ARRIVAL_ORDER, policies
    )
    merged_watermark = F.when(
        F.isnotnull("web_wm_ms") & F.isnotnull("app_wm_ms"), F.least(*policies)
    )
    return watermarked.select(
        "line_id", "feed", "ts_ms", *policies, merged_watermark.alias("merged_wm_ms")
    )


def count_drops_by_watermark_delay(
    views: DataFrame, window_ms: int, delays_ms: Sequence[int]
) -> DataFrame:
    """Count dropped views and affected windows for each watermark delay in a single replay."""
    windows = Windows.tumbling(window_ms)
    watermarked = with_watermarks(
        views, VIEW_ARRIVAL_ORDER, {"undelayed": watermark_after("ts_ms")}
    )
    drop_counts = {
        delay: F.count_if(add_millis("undelayed", -delay) >= windows.last_ms())
        for delay in delays_ms
    }
    per_window = window_aggregate(
        watermarked,
        windows,
        [],
        F.count("*").alias("views"),
        *(count.alias(f"lost_{delay}") for delay, count in drop_counts.items()),
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).cast("bigint").alias("delay_ms"),
            F.zeroifnull(F.sum("views")).alias("view_count"),
            F.zeroifnull(F.sum(f"lost_{delay}")).alias("dropped_count"),
            (F.sum(f"lost_{delay}") / F.sum("views")).alias("dropped_share"),
            F.count_if(F.col(f"lost_{delay}") > 0).alias("window_count"),
        )
        for delay in drop_counts
    ]
    return per_window.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drops in ten-second windows for watermark delays of 0, 2, 5 and 62 seconds."""
    delays_ms = [seconds * SECOND_MS for seconds in (0, 2, 5, 62)]
    return count_drops_by_watermark_delay(
        _load_timestamped_views(spark, data_dir), 10 * SECOND_MS, delays_ms
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 view arrival delay per 15-minute window."""
    percentiles = (50, 90, 99)
    delay = diff_millis("received_ms", "ts_ms")
    quantiles = F.percentile_approx(delay, [p / 100 for p in percentiles], 10_000)
    per_window = window_aggregate(
        _load_timestamped_views(spark, data_dir),
        Windows.tumbling(15 * MINUTE_MS),
        [],
        F.count("*").alias("view_count"),
        quantiles.alias("quantiles"),
        time="received_ms",
    )
    percentile_columns = [
        F.col("quantiles")[index].alias(f"p{p}_ms")
        for index, p in enumerate(percentiles)
    ]
    return per_window.select(WINDOW_START, "view_count", *percentile_columns)
