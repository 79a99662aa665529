"""Sink targets for external data stores, and their input schemas.

This package does not depend on any client library. Each target takes ``open_client``, a picklable
factory that returns a connected client, for example ``partial(redis.Redis, host="cache")``.
"""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa

from clickwake.functions.rows import batch_rows
from clickwake.sinks.delivery import Send

MESSAGE_SCHEMA = "topic string, key binary, value binary"
HASH_FIELD_SCHEMA = "hash_name string, field string, value string"
DOCUMENT_SCHEMA = "index_name string, body string"
CELL_SCHEMA = (
    "table_name string, row_key binary, family binary, qualifier binary, value binary"
)


@dataclass(frozen=True)
class ClientTarget:
    """A target that opens one client per task and reconnects after a failed send."""

    open_client: Callable[[], Any]

    @contextmanager
    def connect(self, writer_id: str) -> Iterator[Send]:
        client = None

        def send(batch: pa.RecordBatch) -> None:
            nonlocal client
            if client is None:
                client = self.open_client()
            try:
                self.send(client, batch)
            except Exception:
                failed_client, client = client, None
                with suppress(Exception):
                    failed_client.close()
                raise

        try:
            yield send
        finally:
            if client is not None:
                client.close()

    def send(self, client: Any, batch: pa.RecordBatch) -> None:
        """Write one record batch, raising an exception on failure."""
        raise NotImplementedError


@dataclass(frozen=True)
class SqlTable(ClientTarget):
    """Inserts each record batch in one transaction, over any DB-API connection.

    Table and column names are interpolated unescaped. Values are always bound as parameters.
    """

    table: str
    placeholder: str = "?"

    def send(self, client: Any, batch: pa.RecordBatch) -> None:
        columns = batch.schema.names
        placeholders = ", ".join([self.placeholder] * len(columns))
        statement = (
            f"INSERT INTO {self.table} ({', '.join(columns)}) VALUES ({placeholders})"
        )
        try:
            with closing(client.cursor()) as cursor:
                cursor.executemany(statement, list(batch_rows(batch)))
            client.commit()
        except Exception:
            client.rollback()
            raise


class KafkaTopics(ClientTarget):
    """Publishes rows of ``MESSAGE_SCHEMA`` through a ``kafka-python`` producer."""

    def send(self, client: Any, batch: pa.RecordBatch) -> None:
        futures = [
            client.send(topic, key=key, value=value)
            for topic, key, value in batch_rows(batch)
        ]
        client.flush()
        for future in futures:
            future.get()


class RedisHashes(ClientTarget):
    """Writes rows of ``HASH_FIELD_SCHEMA`` through a ``redis`` client."""

    def send(self, client: Any, batch: pa.RecordBatch) -> None:
        transaction = client.pipeline()
        for hash_name, field, value in batch_rows(batch):
            transaction.hset(hash_name, field, value)
        transaction.execute()


class SearchIndexes(ClientTarget):
    """Indexes rows of ``DOCUMENT_SCHEMA`` through an ``elasticsearch`` client.

    Documents have no id, so retrying a partially indexed batch creates duplicates.
    """

    def send(self, client: Any, batch: pa.RecordBatch) -> None:
        operations = []
        for index_name, body in batch_rows(batch):
            operations += [{"index": {"_index": index_name}}, body]
        if client.bulk(operations=operations)["errors"]:
            raise RuntimeError("the search index rejected documents")


class WideColumnTables(ClientTarget):
    """Writes rows of ``CELL_SCHEMA`` to HBase through a ``happybase`` connection."""

    def send(self, client: Any, batch: pa.RecordBatch) -> None:
        for table_name, cells in groupby(batch_rows(batch), itemgetter(0)):
            with client.table(table_name).batch() as puts:
                for _, row_key, family, qualifier, value in cells:
                    puts.put(row_key, {family + b":" + qualifier: value})
