"""Correlate failed-login alerts to find linked accounts and suspicious orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.time import MINUTE_MS
from clickwake.jobs.logins.failures import ALERT_STEPS, detect_consecutive_failures
from clickwake.operators.components import connected_components
from clickwake.operators.event_time import deduplicate_rows
from clickwake.operators.lookups import count_events_in_range
from clickwake.plans.lineage import materialize
from clickwake.plans.skew import join_with_aggregate
from clickwake.sources.tables import LOGIN_EVENTS, ORDER_EVENTS

POST_ALERT_WINDOW_MS = 15 * MINUTE_MS


def find_attack_clusters(logins: DataFrame) -> DataFrame:
    """Cluster users whose alerts share an IP address, directly or transitively.

    The cluster ID is its minimum user ID. Each user is linked only to an IP's anchor (its minimum
    user ID), so an IP that attacks many accounts adds one edge per account, not one per pair.
    """
    ip_addresses = F.array_distinct(
        F.array(*(f"{step}.ip_address" for step in ALERT_STEPS))
    )
    alert_ips = detect_consecutive_failures(logins).select(
        "user_id", F.explode(ip_addresses).alias("ip_address")
    )
    user_ips = materialize(alert_ips.distinct(), "links")
    anchors = (
        user_ips.dropna().groupBy("ip_address").agg(F.min("user_id").alias("anchor"))
    )
    edges = join_with_aggregate(user_ips, anchors, "ip_address", "inner").select(
        "user_id", "anchor"
    )
    components = connected_components(edges)

    # Each IP belongs to one cluster, so counting IPs by anchor avoids double counting.
    ip_counts = anchors.groupBy(F.col("anchor").alias("user_id")).count()
    members = (
        user_ips.select("user_id")
        .distinct()
        .join(components.toDF("user_id", "root"), "user_id", "left")
        .join(ip_counts, "user_id", "left")
        .withColumn("cluster_id", F.coalesce("root", "user_id"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("user_count"),
        F.zeroifnull(F.sum("count")).alias("address_count"),
    )
    clustered = join_with_aggregate(
        members.select("user_id", "cluster_id"), cluster_sizes, "cluster_id", "inner"
    )
    return clustered.select("user_id", *cluster_sizes.columns)


def login_attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack cluster ID and cluster size for each user with an alert."""
    return find_attack_clusters(LOGIN_EVENTS.load(spark, data_dir))


def find_suspicious_orders(
    logins: DataFrame, order_events: DataFrame, within_ms: int = POST_ALERT_WINDOW_MS
) -> DataFrame:
    """Find orders created less than ``within_ms`` after an alert on the same account."""
    alerts = detect_consecutive_failures(logins).select(
        "user_id", F.col("third.ts_ms").alias("alert_ms")
    )
    orders = (
        order_events.where(F.col("event_type") == "create")
        .where(all_not_null("user_id", "ts_ms"))
        .select(
            F.col("event_id").alias("create_event_id"), "order_id", "user_id", "ts_ms"
        )
    )
    orders_with_counts = count_events_in_range(
        materialize(deduplicate_rows(orders, ["create_event_id"]), "orders"),
        materialize(alerts, "alerts"),
        ["user_id"],
        times=("ts_ms", "alert_ms"),
        span_ms=(1 - within_ms, 0),
        counts={"alert_count": F.lit(True)},
    )
    return orders_with_counts.where(F.col("alert_count") > 0).select(
        "create_event_id",
        "order_id",
        "user_id",
        "alert_count",
        F.col("latest_event_ms").alias("last_alert_ms"),
    )


def orders_after_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed within 15 minutes of an alert, which may indicate account takeover."""
    return find_suspicious_orders(
        LOGIN_EVENTS.load(spark, data_dir), ORDER_EVENTS.load(spark, data_dir)
    )
