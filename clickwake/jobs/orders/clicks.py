"""Join orders to the same user's page views shortly before and after order creation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.time import SECOND_MS
from clickwake.jobs.orders.timeouts import compute_order_outcomes
from clickwake.operators.event_time import deduplicate_rows
from clickwake.operators.joins import interval_join, possible_partners
from clickwake.operators.lookups import count_events_in_range
from clickwake.operators.timeline import Timeline, running_max
from clickwake.plans.lineage import materialize
from clickwake.plans.skew import NO_SALTING, Salting
from clickwake.sources.tables import ORDER_EVENTS, PAGE_VIEWS
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay
from clickwake.streaming.salting import salting_by_time, stored_input

BEFORE_ORDER_MS = 5 * SECOND_MS
AFTER_ORDER_MS = 10 * SECOND_MS


def join_orders_to_views(
    events: DataFrame,
    views: DataFrame,
    before_ms: int = BEFORE_ORDER_MS,
    after_ms: int = AFTER_ORDER_MS,
    salting: Salting = NO_SALTING,
) -> DataFrame:
    """Interval-join order create events to views by user. Accepts batch or streaming DataFrames."""
    create_events = events.where(F.col("event_type") == "create").drop(
        "received_ms", "event_type"
    )
    pairs = interval_join(
        deduplicate_rows(create_events, ["event_id"]).withColumnRenamed(
            "ts_ms", "order_ts_ms"
        ),
        views.drop("received_ms").withColumnRenamed("ts_ms", "view_ts_ms"),
        ["user_id"],
        ("order_ts_ms", "view_ts_ms"),
        (-before_ms, after_ms),
        salting,
    )
    order_columns = "event_id", "order_id", "user_id", "order_ts_ms"
    return pairs.select(*order_columns, "view_id", "url", "view_ts_ms")


def order_click_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the interval join of orders and views from historical data."""
    return join_orders_to_views(
        ORDER_EVENTS.load(spark, data_dir), PAGE_VIEWS.load(spark, data_dir)
    )


def pair_orders_with_clicks(
    spark: SparkSession,
    events: str,
    views: str,
    output: str,
    state: str,
    before_ms: int = BEFORE_ORDER_MS,
    after_ms: int = AFTER_ORDER_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append order-view pairs from a stream-stream join, evicting rows that can no longer match."""
    job = StreamJob(spark, state, options)
    stored_inputs = stored_input(job, ORDER_EVENTS, events), stored_input(
        job, PAGE_VIEWS, views
    )
    pairs = join_orders_to_views(
        job.with_event_time(job.read(ORDER_EVENTS, events), disorder_ms),
        job.with_event_time(job.read(PAGE_VIEWS, views), disorder_ms),
        before_ms,
        after_ms,
        salting_by_time(job, stored_inputs, ["user_id"], reach_ms=max(after_ms, 0)),
    )
    job.run({"pairs": append_writer(pairs, output)})


def order_click_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its user's views from five seconds before it to ten seconds after."""
    inputs = ORDER_EVENTS.load(spark, data_dir), PAGE_VIEWS.load(spark, data_dir)
    return spark.read.parquet(replay(pair_orders_with_clicks, *inputs, by="ts_ms"))


def conversion_by_page(
    events: DataFrame,
    views: DataFrame,
    before_ms: int = BEFORE_ORDER_MS,
    after_ms: int = AFTER_ORDER_MS,
) -> DataFrame:
    """Count, per URL, the orders placed around its views and how many were paid on time.

    Avoids materializing order-view pairs. Each view matches a contiguous range of its user's
    orders, and later views match later ranges. A URL's distinct order count is therefore the sum
    of the range lengths, excluding any overlap with the user's previous view of that URL.
    """
    orders = materialize(
        compute_order_outcomes(events).drop("order_id", "pay_ts_ms"), "orders"
    )
    valid_views = views.select("user_id", "url", "ts_ms").dropna()
    candidate_views = possible_partners(
        orders,
        valid_views,
        ["user_id"],
        ("create_ts_ms", "ts_ms"),
        (-before_ms, after_ms),
    )
    count_conditions = {"order_count": F.lit(True), "paid_count": F.col("is_paid")}
    order_ranges = count_events_in_range(
        materialize(
            candidate_views.groupBy(*valid_views.columns).count(), "candidates"
        ),
        orders,
        ["user_id"],
        times=("ts_ms", "create_ts_ms"),
        span_ms=(-after_ms, before_ms),
        counts=count_conditions,
    )
    order_ranges = materialize(order_ranges.where(F.col("order_count") > 0), "ranges")

    range_ends = {
        name: F.col(f"{name}_before") + F.col(name) for name in count_conditions
    }
    previous_ends = {
        f"{name}_covered": running_max(end) for name, end in range_ends.items()
    }
    distinct_counts = [
        F.sum(end - F.greatest(f"{name}_before", f"{name}_covered")).alias(name)
        for name, end in range_ends.items()
    ]
    return (
        Timeline.of(order_ranges, ["user_id", "url"], ["ts_ms"])
        .before(**previous_ends)
        .rows()
        .groupBy("url")
        .agg(
            F.sum(F.col("count") * F.col("order_count")).alias("pair_count"),
            *distinct_counts,
        )
        .withColumn("paid_share", F.col("paid_count") / F.col("order_count"))
    )


def page_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per URL, the count of orders placed around its views and the share paid on time."""
    return conversion_by_page(
        ORDER_EVENTS.load(spark, data_dir), PAGE_VIEWS.load(spark, data_dir)
    )
