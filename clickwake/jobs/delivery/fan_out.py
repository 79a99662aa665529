"""Fan out one read of the click topic to four sinks that are consistent after crash recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.time import MINUTE_MS, floor_to
from clickwake.operators.routing import union_tagged
from clickwake.sinks.archive import BUCKET, TextArchive
from clickwake.sinks.connectors import Destination, write_to
from clickwake.sinks.file_store import FileStore
from clickwake.sinks.tables import AppendTable
from clickwake.sources.lines import (
    CLICK_FIELDS,
    malformed,
    parse_delimited,
    filter_valid_records,
)
from clickwake.sources.tables import TOPIC_RECORDS
from clickwake.sources.topics import Broker, open_broker, decode_text_messages
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import MicroBatch, foreach_batch_writer
from clickwake.streaming.replay import replay

# Schemas for the three targets. Each row has a key so that targets can write it idempotently.
CLICK_ROW_SCHEMA = "click_id string, user_id string, url string, ts_ms bigint"
CLICK_DOCUMENT_SCHEMA = "click_id string, body string"
LAST_URL_SCHEMA = (
    "user_id string, url string, "
    "version struct<received_ms: bigint, shard_no: bigint, record_offset: bigint>"
)


def fan_out_clicks(
    spark: SparkSession,
    source: Broker | str,
    output: str,
    state: str,
    topic: str = "clicks",
    table: Destination | None = None,
    index: Destination | None = None,
    key_values: Destination | None = None,
    bucket_ms: int = 15 * MINUTE_MS,
    options: RunOptions = RunOptions(),
) -> None:
    """Write clicks to an archive, table and index, and each user's last URL to a key-value store.

    ``output`` holds the ``archive``, the ``quarantine``, and a file store for each omitted target.
    If a sink fails, the next run replays the micro-batch for all four. This is idempotent: files
    are overwritten, and other targets must upsert rows by ``click_id`` and keep the URL with the
    highest ``version``.
    """
    job = StreamJob(spark, state, options)
    archive = TextArchive(f"{output}/archive")
    quarantine = AppendTable(spark, f"{output}/quarantine")
    records = open_broker(source).subscribe(job, topic, "stores", from_start=True)
    lines = decode_text_messages(records).withColumnRenamed("message", "line")

    click_id = F.concat_ws("-", "shard_no", "record_offset").alias("click_id")
    body = F.to_json(F.struct(*CLICK_FIELDS, "ts_ms"))
    version = F.struct("received_ms", "shard_no", "record_offset")
    last_url_aggs = F.max_by("url", version).alias("url"), F.max(version).alias(
        "version"
    )

    def write_batch(batch: MicroBatch) -> None:
        parsed = batch.cached(batch.rows)
        quarantine.append(malformed(parsed), batch.id)
        clicks = filter_valid_records(parsed)
        bucket = floor_to("received_ms", bucket_ms).alias(BUCKET)
        archive.append(clicks.select(bucket, body.alias("line")), batch.id)
        for destination, df in (
            (
                table or f"{output}/table",
                clicks.select(click_id, *CLICK_FIELDS, "ts_ms"),
            ),
            (index or f"{output}/index", clicks.select(click_id, body.alias("body"))),
            (
                key_values or f"{output}/key_values",
                clicks.groupBy("user_id").agg(*last_url_aggs),
            ),
        ):
            write_to(df, destination, batch_id=batch.id)

    job.run(
        {
            "stores": foreach_batch_writer(
                parse_delimited(lines, CLICK_FIELDS, ","), write_batch
            )
        }
    )


def compare_stores(spark: SparkSession, output: str) -> DataFrame:
    """Count each user's clicks in the stores that ``fan-out-clicks`` writes under ``output``."""

    def extract_user_ids(df: DataFrame, json_col: str) -> DataFrame:
        return df.select(
            F.from_json(json_col, "user_id string")["user_id"].alias("user_id")
        )

    def read_store(name: str, schema: str) -> DataFrame:
        return FileStore(spark, f"{output}/{name}").read(spark, schema)

    clicks_by_store = {
        "archive": extract_user_ids(
            TextArchive(f"{output}/archive").read(spark), "line"
        ),
        "table": read_store("table", CLICK_ROW_SCHEMA).select("user_id"),
        "index": extract_user_ids(read_store("index", CLICK_DOCUMENT_SCHEMA), "body"),
    }
    combined = union_tagged(
        {**clicks_by_store, "key_values": read_store("key_values", LAST_URL_SCHEMA)}
    )
    counts = (
        F.count_if(F.col("side") == name).alias(f"{name}_count")
        for name in clicks_by_store
    )
    return combined.groupBy("user_id").agg(
        *counts, F.max_by("url", "version").alias("last_url")
    )


def topic_to_stores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole click topic and return a per-user summary of the four stores."""
    return compare_stores(
        spark, replay(fan_out_clicks, TOPIC_RECORDS.load(spark, data_dir))
    )
