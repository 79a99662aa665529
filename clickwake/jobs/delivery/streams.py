"""Streaming jobs that write to a topic, an archive, a key-value store or a custom client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.text import encode_utf8, to_display_string
from clickwake.functions.time import MINUTE_MS, floor_to
from clickwake.sinks.archive import BUCKET, GIB, TextArchive
from clickwake.sinks.connectors import Destination
from clickwake.sinks.delivery import BatchingPolicy
from clickwake.sinks.file_store import FileStore
from clickwake.sinks.targets import HASH_FIELD_SCHEMA, MESSAGE_SCHEMA
from clickwake.sources.tables import CLICK_LINES, PAGE_VIEWS, VIEW_ARRIVAL_ORDER
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import delivery_writer, foreach_batch_writer
from clickwake.streaming.replay import replay


def publish_lines(
    spark: SparkSession,
    lines: str,
    destination: Destination,
    state: str,
    topic: str = "clicks",
    options: RunOptions = RunOptions(),
) -> None:
    """Publish each raw line, unchanged and unparsed, as a UTF-8 message without a key."""
    job = StreamJob(spark, state, options)
    messages = job.read(CLICK_LINES, lines).select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_utf8("line").alias("value"),
    )
    job.run({"messages": delivery_writer(messages, destination)})


def topic_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored lines to the click topic and return its messages."""
    topic = FileStore(spark, replay(publish_lines, CLICK_LINES.load(spark, data_dir)))
    return topic.read(spark, MESSAGE_SCHEMA).select(
        "topic",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message"),
        F.octet_length("value").alias("byte_count"),
    )


def archive_clicks(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    bucket_ms: int = 15 * MINUTE_MS,
    max_file_lines: int = 10_000_000,
    max_file_bytes: int = GIB,
    options: RunOptions = RunOptions(),
) -> None:
    """Archive each view exactly once as a line of text, partitioned by arrival time."""
    job = StreamJob(spark, state, options)
    archive = TextArchive(output, max_file_lines, max_file_bytes)
    line = F.concat(
        *(F.lit("Event(user="), to_display_string("user_id")),
        *(F.lit(", url="), to_display_string("url")),
        *(F.lit(", timestamp="), to_display_string("ts_ms"), F.lit(")")),
    )
    bucket = floor_to("received_ms", bucket_ms)
    lines = job.read(PAGE_VIEWS, views).select(bucket.alias(BUCKET), line.alias("line"))
    job.run(
        {
            "archive": foreach_batch_writer(
                lines, lambda batch: archive.append(batch.rows, batch.id)
            )
        }
    )


def click_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored views and return the archived lines."""
    return TextArchive(replay(archive_clicks, PAGE_VIEWS.load(spark, data_dir))).read(
        spark
    )


def track_last_urls(
    spark: SparkSession,
    views: str,
    destination: Destination,
    state: str,
    hash_name: str = "clicks",
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert each user's latest URL by arrival order into a hash in a key-value store.

    Each micro-batch writes one value per user, so retries are idempotent, and a file that arrives
    out of order cannot overwrite a newer URL.
    """
    job = StreamJob(spark, state, options)
    last_urls = (
        job.read(PAGE_VIEWS, views)
        .where(all_not_null("user_id", "url"))
        .groupBy(F.col("user_id").alias("field"))
        .agg(F.max_by("url", F.struct(*VIEW_ARRIVAL_ORDER)).alias("value"))
        .select(F.lit(hash_name).alias("hash_name"), "field", "value")
    )
    job.run({"urls": delivery_writer(last_urls, destination, mode="update")})


def last_url_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored views and return each user's latest URL from the key-value store."""
    store = FileStore(spark, replay(track_last_urls, PAGE_VIEWS.load(spark, data_dir)))
    fields = store.read_latest(spark, HASH_FIELD_SCHEMA, ["hash_name", "field"])
    return fields.toDF("hash_name", "user_id", "url")


def deliver_clicks(
    spark: SparkSession,
    views: str,
    destination: Destination,
    state: str,
    grouping: BatchingPolicy = BatchingPolicy(size=10),
    options: RunOptions = RunOptions(),
) -> None:
    """Send views to a client in batches.

    Each task flushes its final partial batch before the micro-batch commits, so no rows stay
    buffered across a checkpoint and a restart loses no data.
    """
    job = StreamJob(spark, state, options)
    job.run(
        {"clicks": delivery_writer(job.read(PAGE_VIEWS, views), destination, grouping)}
    )


def buffered_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all stored views in batches of ten and return each view with its delivery batch."""
    store = FileStore(spark, replay(deliver_clicks, PAGE_VIEWS.load(spark, data_dir)))
    return store.read(spark, PAGE_VIEWS.schema).drop("received_ms")
