"""Parallel, batched writes to external systems.

A *target* defines how to connect to the system. Each non-empty task opens one connection, sends
its batches and closes it. Delivery is at-least-once, because Spark retries a failed task or
micro-batch in full.
"""

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import chain, count
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

Send = Callable[[pa.RecordBatch], None]


class Target(Protocol):
    """An external system. It is pickled and sent to executors, so it must not hold a connection."""

    def connect(self, writer_id: str) -> AbstractContextManager[Send]:
        """Open a connection and yield a function that sends one batch.

        A send that raises is retried, so it should be atomic. The writer ID is stable across task
        retries, and later deliveries have higher IDs.
        """


@dataclass(frozen=True)
class BatchingPolicy:
    """Batching and retry settings. A task's last batch may be smaller than ``size``.

    If ``linger_ms`` is set, a partial batch is also flushed after waiting that long for more rows.
    """

    size: int = 1_000
    linger_ms: int | None = None
    retries: int = 0
    first_backoff_ms: int = 100

    def __post_init__(self):
        if self.size < 1:
            raise ValueError("a group must hold at least one row")


def deliver(
    df: DataFrame,
    target: Target,
    policy: BatchingPolicy = BatchingPolicy(),
    batch_id: int | None = None,
) -> None:
    """Send all rows of a DataFrame to a target.

    If ``batch_id`` is given, replaying the same micro-batch reuses the same writer IDs.
    """
    unique_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    delivery_id = unique_id if batch_id is None else f"{batch_id:020d}"

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer_id = f"{delivery_id}-{TaskContext.get().partitionId():06d}"
        send_batches(batches, target, writer_id, policy)
        yield from ()

    df.mapInArrow(send_partition, "unused boolean").write.format("noop").mode(
        "append"
    ).save()


def send_batches(
    batches: Iterator[pa.RecordBatch],
    target: Target,
    writer_id: str,
    policy: BatchingPolicy,
) -> None:
    """Rebatch one partition's rows and send them to the target."""
    output_batches = _rebatch(batches, policy)
    first_batch = next(output_batches, None)
    if first_batch is None:
        return
    with target.connect(writer_id) as send:
        for batch in chain([first_batch], output_batches):
            _send_with_retries(send, batch, policy)


def _rebatch(
    batches: Iterator[pa.RecordBatch], policy: BatchingPolicy
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_at = None, 0.0
    # Read on a background thread, so that this thread can still flush while the input is blocked.
    with ThreadPoolExecutor(max_workers=1) as reader:
        while True:
            future = reader.submit(next, batches, None)
            if buffer and policy.linger_ms is not None:
                timeout = buffered_at + policy.linger_ms / 1000 - time.monotonic()
                if timeout <= 0 or wait([future], timeout).not_done:
                    yield buffer
                    buffer = None
            if (batch := future.result()) is None:
                break
            rows = pa.concat_batches([buffer, batch]) if buffer else batch
            n_to_flush = len(rows) - len(rows) % policy.size
            if n_to_flush or not buffer:
                buffered_at = time.monotonic()
            yield from (
                rows.slice(start, policy.size)
                for start in range(0, n_to_flush, policy.size)
            )
            buffer = rows.slice(n_to_flush)
    if buffer:
        yield buffer


def _send_with_retries(
    send: Send, batch: pa.RecordBatch, policy: BatchingPolicy
) -> None:
    for attempt in count():
        try:
            return send(batch)
        except Exception as error:
            if attempt >= policy.retries:
                raise
            logger.warning(
                "sending %d rows failed and will be retried: %s", len(batch), error
            )
            time.sleep(policy.first_backoff_ms * 2**attempt / 1000)
