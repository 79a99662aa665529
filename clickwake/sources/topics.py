"""Read message topics as streams with the ``TOPIC_RECORDS`` schema.

A consumer with no stored offsets starts after the latest record, unless ``from_start`` is set.
Subsequent runs resume from the job's checkpoint.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.text import decode_utf8
from clickwake.operators.event_time import deduplicate_rows
from clickwake.sinks.tables import SnapshotTable
from clickwake.sources.tables import TOPIC_RECORDS
from clickwake.storage import make_folder
from clickwake.streaming.job import StreamJob


class Broker(Protocol):
    """Interface for reading topics from a message broker."""

    def subscribe(
        self, job: StreamJob, topic: str, group_id: str, from_start: bool
    ) -> DataFrame:
        """Return the topic's records as a stream."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. Spark's Kafka connector must be on the classpath."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, job: StreamJob, topic: str, group_id: str, from_start: bool
    ) -> DataFrame:
        options = self.reader_options(topic, group_id, from_start)
        return from_kafka(
            job.spark.readStream.format("kafka").options(**options).load()
        )

    def reader_options(
        self, topic: str, group_id: str, from_start: bool
    ) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "groupIdPrefix": group_id,
            "startingOffsets": "earliest" if from_start else "latest",
            **self.options,
        }


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``TOPIC_RECORDS`` schema."""
    return records_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("shard_no"),
        F.col("offset").alias("record_offset"),
        F.unix_millis("timestamp").alias("received_ms"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FileBroker:
    """A broker backed by a folder in which records arrive as Parquet files."""

    folder: str

    def subscribe(
        self, job: StreamJob, topic: str, group_id: str, from_start: bool
    ) -> DataFrame:
        in_topic = F.col("topic") == topic
        records_df = job.read(TOPIC_RECORDS, make_folder(job.spark, self.folder)).where(
            in_topic
        )
        if from_start:
            return records_df
        start_offsets = SnapshotTable(job.spark, job.state_path("start-offsets"))
        if start_offsets.is_missing():
            existing_df = TOPIC_RECORDS.read(job.spark, self.folder)
            max_offset = F.max("record_offset").alias("_newest")
            start_offsets.write(
                existing_df.where(in_topic).groupBy("shard_no").agg(max_offset),
                version=0,
            )
        is_new = F.col("_newest").isNull() | (F.col("record_offset") > F.col("_newest"))
        return (
            records_df.join(start_offsets.read(), "shard_no", "left")
            .where(is_new)
            .select(*records_df.columns)
        )


def open_broker(source: Broker | str) -> Broker:
    """Resolve a broker from an instance, ``kafka://host:port``, or a :class:`FileBroker` folder."""
    if not isinstance(source, str):
        return source
    if source.startswith("kafka://"):
        return KafkaBroker(source.removeprefix("kafka://"))
    return FileBroker(source)


def decode_text_messages(records_df: DataFrame) -> DataFrame:
    """Deduplicate one topic's records and decode each UTF-8 payload into a ``message`` column.

    Duplicates can only be identified by shard and offset, so a stream keeps every pair in state.
    """
    return deduplicate_rows(records_df, ["shard_no", "record_offset"]).select(
        "shard_no",
        "record_offset",
        "received_ms",
        decode_utf8("payload").alias("message"),
    )
