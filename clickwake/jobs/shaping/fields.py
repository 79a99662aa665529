"""Filter clicks and derive columns. The transformations accept batch or streaming input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import null_as_false, integer_divide
from clickwake.functions.text import to_display_string
from clickwake.functions.time import SECOND_MS, floor_to
from clickwake.functions.urls import path_segments, extract_product_sku, url_path
from clickwake.operators.routing import replicate_by_rule
from clickwake.sources.tables import GUEST, MONITOR, PAGE_VIEWS

PAGE_WEIGHTS = {"/home": 1, "/basket": 2}


def filter_views_by_url_keyword(views: DataFrame, keyword: str) -> DataFrame:
    """Return views whose URL contains ``keyword``, with ``hits`` set to 1 for aggregation."""
    hits = F.lit(1).cast("bigint").alias("hits")
    return views.where(F.col("url").contains(keyword)).select(
        "view_id", "user_id", "url", hits
    )


def replicate_views_by_user(
    views: DataFrame, copies_by_user: Mapping[str, int]
) -> DataFrame:
    """Emit each listed user's views the given number of times and drop all other views."""
    rules = [
        (F.col("user_id") == user, copies) for user, copies in copies_by_user.items()
    ]
    return replicate_by_rule(views.select("view_id", "user_id"), rules)


def derive_view_fields(views: DataFrame) -> DataFrame:
    """Derive the string, numeric, timestamp, array and lookup columns used in reports."""
    path = url_path("url")
    caption = F.concat(
        to_display_string("user_id"), F.lit(" => "), to_display_string("url")
    )
    delay_ms = F.col("received_ms").cast("decimal(20, 0)") - F.col("ts_ms")
    weights = F.map_from_arrays(
        F.lit(list(PAGE_WEIGHTS)), F.lit(list(PAGE_WEIGHTS.values()))
    )
    return views.select(
        "view_id",
        path.alias("url_path"),
        (~null_as_false(F.col("user_id").isin(GUEST, MONITOR))).alias("is_other_user"),
        caption.alias("caption"),
        F.octet_length(caption).alias("caption_bytes"),
        extract_product_sku("url").alias("sku"),
        F.timestamp_millis("received_ms").alias("received_at"),
        floor_to("ts_ms", 10 * SECOND_MS).alias("bucket_start_ms"),
        integer_divide(delay_ms, F.lit(SECOND_MS)).alias("delay_s"),
        (delay_ms % SECOND_MS).cast("bigint").alias("delay_rest_ms"),
        F.greatest("received_ms", "ts_ms").alias("later_ms"),
        path_segments(path).alias("segments"),
        F.coalesce(weights[path], F.lit(0)).alias("page_weight"),
    )


def home_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views whose URL contains ``home``."""
    return filter_views_by_url_keyword(PAGE_VIEWS.load(spark, data_dir), "home")


def emit_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the guest account's views once and the monitoring account's views twice."""
    return replicate_views_by_user(
        PAGE_VIEWS.load(spark, data_dir), {GUEST: 1, MONITOR: 2}
    )


def scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived columns for every stored view."""
    return derive_view_fields(PAGE_VIEWS.load(spark, data_dir))
