"""A file-backed delivery target for dry runs and environments without an external store."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.session import is_local
from clickwake.sinks.delivery import Send
from clickwake.storage import make_folder, resolve_arrow_path, qualify_path

logger = logging.getLogger(__name__)

_ROWS_PER_FLUSH = 65_536


class FileStore:
    """Stores one Parquet file per writer in a shared folder.

    A file is committed when its connection closes cleanly, and a retried task overwrites its own
    file. :meth:`read` emulates an append-only system such as a topic or an index, and
    :meth:`read_latest` emulates a store that upserts by key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, make_folder(spark, folder))
        if self.folder.startswith("file:") and not is_local(spark):
            logger.warning(
                "%s must be mounted on every executor, or rows are lost", self.folder
            )

    @contextmanager
    def connect(self, writer_id: str) -> Iterator[Send]:
        fs, folder = resolve_arrow_path(self.folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        try:
            with fs.open_output_stream(temp_path) as stream, _GroupLog(
                stream
            ) as writer:
                yield writer.add
        except BaseException:
            fs.delete_file(temp_path)
            raise
        fs.move(temp_path, f"{folder}/{writer_id}.parquet")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return every delivered row, with the ``group_id`` and ``group_size`` of its batch."""
        reader = spark.read.schema(f"{schema}, group_no bigint, group_size int")
        writer_id = F.substring_index("_metadata.file_name", ".", 1)
        group_id = F.concat_ws("-", writer_id, F.lpad("group_no", 12, "0"))
        df = reader.parquet(self.folder)
        return df.select(*df.columns[:-2], group_id.alias("group_id"), "group_size")

    def read_latest(
        self, spark: SparkSession, schema: str, keys: Sequence[str]
    ) -> DataFrame:
        """Return the most recently delivered row for each key."""
        df = self.read(spark, schema)
        latest = F.max_by(F.struct(*df.columns[:-2]), "group_id").alias("_row")
        return df.groupBy(*keys).agg(latest).select("_row.*")


class _GroupLog:
    """Buffers small batches and writes them to one Parquet stream as larger row groups."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._writer: pq.ParquetWriter | None = None
        self._groups: list[pa.RecordBatch] = []
        self._buffered_rows = 0
        self._flushed_groups = 0
        self._flushed_rows = 0

    def __enter__(self) -> "_GroupLog":
        return self

    def __exit__(self, *_) -> None:
        self._flush()
        if self._writer:
            self._writer.close()
            if self._writer.writer.metadata.num_rows != self._flushed_rows:
                raise OSError(
                    "a failed write left rows behind, so the task must start over"
                )

    def add(self, batch: pa.RecordBatch) -> None:
        # Flush first: if the flush fails, the batch is not yet buffered and can be retried safely.
        if self._buffered_rows >= _ROWS_PER_FLUSH:
            self._flush()
        self._groups.append(batch)
        self._buffered_rows += len(batch)

    def _flush(self) -> None:
        if not self._groups:
            return
        batch_sizes = np.array([len(batch) for batch in self._groups], np.int32)
        batch_numbers = self._flushed_groups + np.arange(
            len(batch_sizes), dtype=np.int64
        )
        rows = (
            pa.concat_batches(self._groups)
            .append_column("group_no", pa.array(np.repeat(batch_numbers, batch_sizes)))
            .append_column("group_size", pa.array(np.repeat(batch_sizes, batch_sizes)))
        )
        self._writer = self._writer or pq.ParquetWriter(self._stream, rows.schema)
        self._writer.write_batch(rows)
        self._flushed_groups += len(batch_sizes)
        self._flushed_rows += len(rows)
        self._groups, self._buffered_rows = [], 0
