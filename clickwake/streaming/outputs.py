"""Streaming sinks. Each function returns a writer to pass to ``StreamJob.run``."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickwake.session import changed_settings
from clickwake.sinks.connectors import Destination, write_to
from clickwake.sinks.delivery import BatchingPolicy
from clickwake.sinks.tables import UpsertTable

# A stateful stream runs without AQE and exchange reuse. Queries on its micro-batches can use them
# to split skewed joins, write fewer files and reuse shuffles.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.exchange.reuse": "true",
}

# Callback that receives a micro-batch's results and batch id, e.g. ``AppendTable.append``.
Publish = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch as a static DataFrame. A retried batch has the same id and rows."""

    id: int
    rows: DataFrame
    cleanup: ExitStack

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the end of the batch."""
        self.cleanup.callback(df.unpersist)
        return df.persist()


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[MicroBatch], None], mode: str = "append"
) -> DataStreamWriter:
    """Call ``process_batch`` for every micro-batch. It must be idempotent for the latest batch."""

    def run_batch(df: DataFrame, batch_id: int) -> None:
        with changed_settings(df.sparkSession, _BATCH_SETTINGS), ExitStack() as cleanup:
            process_batch(MicroBatch(batch_id, df, cleanup))

    return stream.writeStream.outputMode(mode).foreachBatch(run_batch)


def append_writer(
    stream: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append to a Parquet table exactly once. Read it with ``spark.read.parquet``."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def upsert_writer(
    aggregate: DataFrame, path: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert a running aggregate into an :class:`~clickwake.sinks.tables.UpsertTable`."""
    table = UpsertTable(aggregate.sparkSession, path, keys)
    return foreach_batch_writer(
        aggregate, lambda batch: table.upsert(batch.rows, batch.id), "update"
    )


def delivery_writer(
    stream: DataFrame,
    destination: Destination,
    batching: BatchingPolicy = BatchingPolicy(),
    mode: str = "append",
) -> DataStreamWriter:
    """Write to an external system: exactly once after a clean stop, at least once after a crash."""
    return foreach_batch_writer(
        stream, lambda batch: write_to(batch.rows, destination, batching), mode
    )
