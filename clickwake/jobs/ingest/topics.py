"""Ingest a topic's messages into a table."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from clickwake.sources.tables import TOPIC_RECORDS
from clickwake.sources.topics import Broker, open_broker, decode_text_messages
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay


def consume_topic(
    spark: SparkSession,
    source: Broker | str,
    output: str,
    state: str,
    topic: str = "clicks",
    group: str = "clickwake",
    options: RunOptions = RunOptions(),
) -> None:
    """Append a topic's messages to a table as text, writing each record exactly once.

    Each consumer group tracks its own offsets and needs its own output. A new group starts after
    the latest record, and later runs resume from the checkpoint.
    """
    job = StreamJob(
        spark, f"{state}/{quote(group, safe='')}/{quote(topic, safe='')}", options
    )
    records = open_broker(source).subscribe(job, topic, group, from_start=False)
    job.run({"messages": append_writer(decode_text_messages(records), output)})


def topic_consume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages ingested by a consumer that subscribed to the click topic while empty."""
    output = replay(
        consume_topic, TOPIC_RECORDS.load(spark, data_dir), start_empty=True
    )
    return spark.read.parquet(output)
