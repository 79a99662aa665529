import sqlite3
import threading
from contextlib import contextmanager, nullcontext
from functools import partial
from unittest.mock import MagicMock, call

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickwake.sinks import targets
from clickwake.sinks.connectors import Connector, write_to
from clickwake.sinks.delivery import BatchingPolicy, send_batches
from clickwake.sinks.file_store import FileStore
from tests.support import to_multiset, frame


def batch(*ids):
    return pa.record_batch([pa.array(ids, pa.int64())], ["id"])


class RecordingTarget:
    """Fake target that records opens, closes and delivered batches, and fails the first `refusals` sends."""

    def __init__(self, refusals=0):
        self.refusals = refusals
        self.events = []
        self.has_group = threading.Event()

    @contextmanager
    def connect(self, writer_id):
        self.events.append("open")
        try:
            yield self.send
        finally:
            self.events.append("close")

    def send(self, records):
        if self.refusals:
            self.refusals -= 1
            raise ConnectionError("refused")
        self.events.append(records["id"].to_pylist())
        self.has_group.set()


def test_rebatches_input_and_reuses_one_connection():
    target = RecordingTarget()
    send_batches(
        iter([batch(1, 2), batch(), batch(3, 4, 5, 6), batch(7)]),
        target,
        "w",
        BatchingPolicy(3),
    )
    assert target.events == ["open", [1, 2, 3], [4, 5, 6], [7], "close"]


def test_empty_partition_does_not_open_connection():
    target = RecordingTarget()
    send_batches(iter([batch()]), target, "w", BatchingPolicy())
    assert target.events == []


def test_flushes_partial_batch_when_input_stalls():
    target = RecordingTarget()

    def generate_stalled_input():
        yield batch(1)
        assert target.has_group.wait(timeout=30)
        yield batch(2)

    send_batches(
        generate_stalled_input(), target, "w", BatchingPolicy(size=10, linger_ms=20)
    )
    assert target.events == ["open", [1], [2], "close"]


def test_retries_failed_sends_and_raises_when_retries_are_exhausted():
    policy = BatchingPolicy(retries=5, first_backoff_ms=0)
    flaky_target = RecordingTarget(refusals=5)
    failing_target = RecordingTarget(refusals=6)
    send_batches(iter([batch(1)]), flaky_target, "w", policy)
    with pytest.raises(ConnectionError):
        send_batches(iter([batch(1)]), failing_target, "w", policy)
    assert (flaky_target.events, failing_target.events) == (
        ["open", [1], "close"],
        ["open", "close"],
    )


def test_retry_after_failed_commit_writes_rows_exactly_once(tmp_path):
    class FailOnceConnection(sqlite3.Connection):
        has_failed = False

        def commit(self):
            if not self.has_failed:
                FailOnceConnection.has_failed = True
                raise sqlite3.OperationalError("lost the lock")
            super().commit()

    connection = sqlite3.connect(tmp_path / "db")
    connection.execute("CREATE TABLE t (id)")
    table = targets.SqlTable(
        partial(sqlite3.connect, tmp_path / "db", factory=FailOnceConnection), "t"
    )
    send_batches(
        iter([batch(1, 2, 3)]),
        table,
        "w",
        BatchingPolicy(2, retries=1, first_backoff_ms=0),
    )
    assert connection.execute("SELECT * FROM t").fetchall() == [(1,), (2,), (3,)]
    connection.close()


def test_retry_reconnects_after_connection_loss():
    broken_conn, new_conn = MagicMock(), MagicMock()
    broken_conn.commit.side_effect = broken_conn.close.side_effect = ConnectionError
    table = targets.SqlTable(iter([broken_conn, new_conn]).__next__, "t")
    send_batches(
        iter([batch(1, 2)]),
        table,
        "w",
        BatchingPolicy(1, retries=1, first_backoff_ms=0),
    )
    assert (
        broken_conn.commit.call_count,
        new_conn.commit.call_count,
        new_conn.close.call_count,
    ) == (1, 2, 1)


@pytest.mark.parametrize("leaves_rows", [False, True])
def test_failed_flush_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch, leaves_rows
):
    original_write_batch = pq.ParquetWriter.write_batch

    def fail_once(writer, record_batch):
        monkeypatch.undo()
        if leaves_rows:
            original_write_batch(writer, record_batch)
        raise OSError("disk hiccup")

    monkeypatch.setattr(pq.ParquetWriter, "write_batch", fail_once)
    store = FileStore(spark, str(tmp_path))
    policy = BatchingPolicy(retries=1, first_backoff_ms=0)
    with pytest.raises(OSError, match="start over") if leaves_rows else nullcontext():
        send_batches(iter([batch(*range(70_000))]), store, "w", policy)
    assert store.read(spark, "id bigint").count() == (0 if leaves_rows else 70_000)


def test_file_store_writes_are_idempotent_across_task_retries(spark, tmp_path):
    def generate_failing_input():
        yield batch(1, 2)
        raise OSError("executor lost")

    store = FileStore(spark, str(tmp_path / "with space"))
    with pytest.raises(OSError):
        send_batches(generate_failing_input(), store, "w", BatchingPolicy(2))
    assert store.read(spark, "id bigint").isEmpty()
    for _ in range(2):
        send_batches(iter([batch(1, 2, 3)]), store, "w", BatchingPolicy(2))
    assert to_multiset(store.read(spark, "id bigint").drop("group_id")) == to_multiset(
        [(1, 2), (2, 2), (3, 1)]
    )


def capture_client_calls(target_type, client, *row):
    record_batch = pa.record_batch(
        [[value] for value in row], [f"c{i}" for i in range(len(row))]
    )
    send_batches(
        iter([record_batch]), target_type(lambda: client), "w", BatchingPolicy()
    )
    assert client.mock_calls[-1] == call.close()
    return client.mock_calls


def test_targets_make_expected_client_calls():
    calls = capture_client_calls(
        targets.KafkaTopics, MagicMock(), "clicks", None, b"line"
    )
    expected_send = call.send("clicks", key=None, value=b"line")
    assert calls[:3] == [expected_send, call.flush(), call.send().get()]
    calls = capture_client_calls(
        targets.RedisHashes, MagicMock(), "clicks", "ann", "/home"
    )
    assert calls[1:3] == [
        call.pipeline().hset("clicks", "ann", "/home"),
        call.pipeline().execute(),
    ]
    calls = capture_client_calls(
        targets.WideColumnTables, MagicMock(), "t", b"row", b"info", b"word", b"1"
    )
    assert call.table().batch().__enter__().put(b"row", {b"info:word": b"1"}) in calls


def test_bulk_indexing_errors_fail_delivery():
    client = MagicMock(**{"bulk.return_value": {"errors": True}})
    with pytest.raises(RuntimeError, match="rejected"):
        capture_client_calls(targets.SearchIndexes, client, "clicks", "{}")
    client.bulk.assert_called_once_with(
        operations=[{"index": {"_index": "clicks"}}, "{}"]
    )


def test_jdbc_connector_appends_to_embedded_database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:shop;create=true"
    df = frame(
        spark, "user_id string, url string", [("ann", None), ("", " /'quoted' ")]
    )
    write_to(df, Connector.jdbc(url, "clicks", batch_size=1))
    assert to_multiset(spark.read.jdbc(url, "clicks")) == to_multiset(df)
