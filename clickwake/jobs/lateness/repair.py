"""Publish counts that exclude too-late views, then backfill those views from the side output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.jobs.lateness.counts import COUNT_KEYS, DEFAULT_LATENESS_POLICY
from clickwake.operators.lateness import TOO_LATE, LatenessPolicy, classify_lateness
from clickwake.plans.lineage import materialize
from clickwake.sinks.tables import UpsertTable, replace_table
from clickwake.sources.tables import PAGE_VIEWS, VIEW_ARRIVAL_ORDER
from clickwake.storage import create_scratch_folder


def _counts_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/counts", COUNT_KEYS)


def publish_url_counts(
    spark: SparkSession,
    views: str,
    output: str,
    policy: LatenessPolicy = DEFAULT_LATENESS_POLICY,
) -> None:
    """Write the ``counts`` a streaming job would have emitted, and the ``too_late`` side output."""
    classified = classify_lateness(
        PAGE_VIEWS.read(spark, views), VIEW_ARRIVAL_ORDER, policy
    )
    details = F.struct(*VIEW_ARRIVAL_ORDER, "user_id", "ts_ms", "watermark_ms")
    too_late_details = F.when(F.col("lateness") == TOO_LATE, details).alias("diverted")
    # One replay feeds both outputs: accepted views are aggregated, too-late views keep a row each.
    groups = (
        classified.where(all_not_null("url"))
        .groupBy(*COUNT_KEYS, too_late_details)
        .count()
    )
    groups = materialize(groups, "groups")
    published_counts = groups.where(F.isnull("diverted")).select(
        *COUNT_KEYS,
        F.col("count").alias("published_count"),
        F.lit(0).cast("bigint").alias("added_count"),
        F.col("count").alias("view_count"),
    )
    _counts_table(spark, output).replace(published_counts)
    too_late_views = groups.where(F.isnotnull("diverted")).select(
        *COUNT_KEYS, "diverted.*"
    )
    replace_table(too_late_views, f"{output}/too_late")


def repair_url_counts(spark: SparkSession, output: str) -> DataFrame:
    """Merge the ``too_late`` views into ``counts`` and return the updated table.

    The repair is idempotent because ``added_count`` is recomputed from the full side output rather
    than incremented.
    """
    counts = _counts_table(spark, output)
    too_late_views = spark.read.parquet(f"{output}/too_late")
    corrections = (
        too_late_views.groupBy(*COUNT_KEYS)
        .agg(F.count("*").alias("added_count"))
        .join(
            counts.read().select(*COUNT_KEYS, "published_count"),
            list(COUNT_KEYS),
            "left",
        )
        .select(*COUNT_KEYS, "published_count", "added_count")
        .fillna({"published_count": 0})
        .withColumn("view_count", F.col("published_count") + F.col("added_count"))
    )
    counts.upsert(corrections)
    return counts.read()


def late_count_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published, backfilled and total view counts per URL and ten-second window."""
    output = create_scratch_folder(spark, "repair")
    publish_url_counts(spark, PAGE_VIEWS.path_in(data_dir), output)
    return repair_url_counts(spark, output)
