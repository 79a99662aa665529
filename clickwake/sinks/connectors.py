"""Sinks backed by native Spark connectors, which run no Python on the executors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clickwake.sinks.delivery import BatchingPolicy, Target, deliver
from clickwake.sinks.file_store import FileStore


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> "Connector":
        """Create a sink for ``MESSAGE_SCHEMA`` rows. Needs the Kafka connector on the classpath."""
        return cls("kafka", {"kafka.bootstrap.servers": bootstrap_servers, **options})

    @classmethod
    def jdbc(
        cls, url: str, table: str, batch_size: int = 1_000, **options: str
    ) -> "Connector":
        """Create a sink for batched inserts. Each task is one transaction, retried in full."""
        return cls(
            "jdbc",
            {"url": url, "dbtable": table, "batchsize": str(batch_size), **options},
        )


Destination = Target | Connector | str


def write_to(
    df: DataFrame,
    destination: Destination,
    policy: BatchingPolicy = BatchingPolicy(),
    batch_id: int | None = None,
) -> None:
    """Write a DataFrame to a target, a connector, or a :class:`FileStore` folder."""
    destination = _resolve_destination(df.sparkSession, destination)
    if isinstance(destination, Connector):
        df.write.format(destination.source).options(**destination.options).mode(
            "append"
        ).save()
    else:
        deliver(df, destination, policy, batch_id)


def _resolve_destination(
    spark: SparkSession, destination: Destination
) -> Target | Connector:
    if not isinstance(destination, str):
        return destination
    if destination.startswith("kafka://"):
        return Connector.kafka(destination.removeprefix("kafka://"))
    return FileStore(spark, destination)
