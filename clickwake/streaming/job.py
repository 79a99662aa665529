"""Shared streaming job infrastructure: input sources, the state folder and the query lifecycle."""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from clickwake.functions.time import SECOND_MS
from clickwake.operators.event_time import (
    EARLIEST_MS,
    END_OF_TIME_MS,
    LATEST_MS,
    with_event_time,
)
from clickwake.session import changed_settings, default_settings, get_shuffle_partitions
from clickwake.sources.tables import Feed
from clickwake.storage import (
    HighWaterMark,
    create_text,
    exists,
    make_folder,
    qualify_path,
    read_text,
)
from clickwake.streaming.state import KEY_GROUPS_SETTING, key_groups

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state on disk instead of the heap, and changelog checkpointing uploads only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1

# Writers by name. The name determines the checkpoint location, so it must be stable across runs.
Outputs = Mapping[str, DataStreamWriter]
QueryObserver = Callable[[StreamingQuery], None]


@dataclass(frozen=True)
class RunOptions:
    """Run options for a streaming job. By default it processes all available input and stops.

    Attributes:
        every_seconds: Keep running, with this processing-time trigger interval.
        files_per_batch: Read at most this many files of each input per micro-batch.
        drain: Treat the input as complete: close all windows and fire all timers. Irreversible.
    """

    every_seconds: float | None = None
    files_per_batch: int | None = None
    drain: bool = False

    def __post_init__(self):
        if self.drain and self.every_seconds is not None:
            raise ValueError("a job cannot both drain and keep running")


class StreamJob:
    """One run of a streaming job. Reusing the ``state`` folder resumes from its checkpoints."""

    def __init__(
        self, spark: SparkSession, state: str, options: RunOptions = RunOptions()
    ):
        self.spark = spark
        self.options = options
        self._state = qualify_path(spark, state)
        self._input_folders: list[str] = []
        self._newest_times: dict[str, HighWaterMark] = {}

    def state_path(self, name: str) -> str:
        """Return a path under the state folder, for data that persists across runs."""
        return f"{self._state}/{name}"

    def first_width(self) -> int:
        """Return the first run's shuffle partition count, for state whose layout depends on it."""
        metadata_path = self.state_path("width")
        if not exists(self.spark, metadata_path):
            create_text(
                self.spark, metadata_path, str(get_shuffle_partitions(self.spark))
            )
        return int(read_text(self.spark, metadata_path))

    def read(self, feed: Feed, folder: str, throttled: bool = True) -> DataFrame:
        """Stream the Parquet files that arrive in a folder."""
        self._input_folders.append(folder)
        return self._reader(throttled).schema(feed.schema).parquet(folder)

    def read_lines(self, folder: str) -> DataFrame:
        """Stream the text files that arrive in a folder, one ``line`` per row."""
        self._input_folders.append(folder)
        return self._reader(throttled=True).text(folder).toDF("line")

    def with_event_time(
        self, df: DataFrame, disorder_ms: int, time_col: str = "ts_ms"
    ) -> DataFrame:
        """Add a watermark that advances past all event times when the job is drained.

        With multiple watermarked streams, Spark checkpoints only the minimum watermark. The job
        therefore persists each stream's maximum event time and replays it as a tick on restart.
        """
        name = f"input-{len(self._newest_times)}"
        self._newest_times[name] = HighWaterMark(
            self.spark, self.state_path(f"newest-times/{name}")
        )
        raw_ticks_df = self.spark.readStream.text(
            make_folder(self.spark, self._tick_folder(name))
        )
        # Event time is part of state keys, which must not become nullable when a tick arrives.
        tick_ms = F.coalesce(F.col("value").cast("bigint"), F.lit(EARLIEST_MS))
        ticks_df = raw_ticks_df.select(tick_ms.alias("tick_ms"))
        observed_df = df.observe(name, F.max(time_col).alias("newest_ms"))
        return with_event_time(observed_df, time_col, disorder_ms, ticks_df)

    def wall_clock(self) -> DataFrame:
        """Stream the current time as ``tick_ms``, once per trigger even if no input arrives."""
        rate_reader = self.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        now_ms = F.unix_millis(F.current_timestamp())
        return (
            rate_reader.option("numPartitions", 1)
            .load()
            .select(now_ms.alias("tick_ms"))
        )

    def run(
        self, outputs: Outputs, watch: QueryObserver | None = None, settle: bool = False
    ) -> None:
        """Run the named outputs concurrently until they finish or one of them fails.

        ``watch`` is called with each query about once a second, and after it terminates. With
        ``settle``, a drain first emits everything that the input's own watermark can finalize.
        """
        self._check_key_groups()
        was_drained = self._was_drained()
        if len(self._newest_times) > 1 and not was_drained:
            for name, max_event_time in self._newest_times.items():
                if max_event_time.value is not None:
                    self._tick(
                        name, min(max(max_event_time.value, EARLIEST_MS), LATEST_MS)
                    )
        if self._newest_times and self.options.drain:
            if not was_drained:
                input_digest = self._input_digest()
                # Process the backlog first, or the final watermark would cause it to be dropped.
                if settle or self.options.files_per_batch:
                    self._run_queries(outputs, self._trigger(), watch)
                create_text(self.spark, self.state_path("drained"), input_digest)
            # Write new ticks on every attempt, as a restarted query stays idle without new input.
            for name in self._newest_times:
                self._tick(name, END_OF_TIME_MS)
        self._run_queries(outputs, self._trigger(), watch)

    def run_on_wall_clock(self, outputs: Outputs, max_timer_ms: int) -> None:
        """Like :meth:`run`, for outputs that use both event time and processing-time timers.

        These queries never go idle, so the job runs one micro-batch unless ``every_seconds`` is
        set. A drain then waits for pending timers and fires them in a second micro-batch. It does
        not advance the watermark, so the job can still be resumed.
        """
        self._check_key_groups()
        trigger = (
            self._trigger()
            if self.options.every_seconds is not None
            else {"once": True}
        )
        for delay_ms in (0, max_timer_ms) if self.options.drain else (0,):
            sleep(delay_ms / SECOND_MS)
            # A restarted query does not fire timers until it receives input.
            for name in self._newest_times:
                self._tick(name, EARLIEST_MS)
            self._run_queries(outputs, trigger, None)

    def _check_key_groups(self) -> None:
        """Raise if the number of key groups has changed, as keys would lose their state."""
        metadata_path = self.state_path("key-groups")
        configured_groups = key_groups(self.spark)
        if exists(self.spark, metadata_path):
            saved_groups = int(read_text(self.spark, metadata_path))
        elif configured_groups and not exists(
            self.spark, self.state_path("checkpoints")
        ):
            create_text(self.spark, metadata_path, str(configured_groups))
            saved_groups = configured_groups
        else:
            saved_groups = 0
        if saved_groups != configured_groups:
            raise RuntimeError(
                f"{self._state} needs {KEY_GROUPS_SETTING}={saved_groups}, not {configured_groups}"
            )

    def _was_drained(self) -> bool:
        """Return whether a drain has started. If so, raise unless resuming it on the same input."""
        marker_path = self.state_path("drained")
        if not exists(self.spark, marker_path):
            return False
        if (
            not self.options.drain
            or read_text(self.spark, marker_path) != self._input_digest()
        ):
            raise RuntimeError(
                f"{self._state} was drained and would drop all new input as late"
            )
        return True

    def _input_digest(self) -> str:
        files = self.spark.read.text(self._input_folders).inputFiles()
        return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()

    def _tick_folder(self, name: str) -> str:
        return self.state_path(f"ticks/{name}")

    def _tick(self, name: str, time_ms: int) -> None:
        create_text(
            self.spark, f"{self._tick_folder(name)}/{uuid.uuid4().hex}", f"{time_ms}\n"
        )

    def _reader(self, throttled: bool) -> DataStreamReader:
        reader = self.spark.readStream
        limit = self.options.files_per_batch
        return (
            reader.option("maxFilesPerTrigger", limit)
            if throttled and limit
            else reader
        )

    def _run_queries(
        self, outputs: Outputs, trigger: dict, watch: QueryObserver | None
    ) -> None:
        active_queries: list[StreamingQuery] = []
        try:
            with self._start_settings():
                for name, writer in outputs.items():
                    checkpoint_path = self.state_path(f"checkpoints/{name}")
                    writer = writer.option("checkpointLocation", checkpoint_path)
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                for query in list(active_queries):
                    if query.awaitTermination(_POLL_SECONDS):
                        active_queries.remove(query)
                    if len(self._newest_times) > 1:
                        self._note_newest_times(query)
                    if watch:
                        watch(query)
        finally:
            for query in active_queries:
                query.stop()

    def _note_newest_times(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            for name in self._newest_times.keys() & progress.observedMetrics.keys():
                self._newest_times[name].advance(
                    progress.observedMetrics[name]["newest_ms"]
                )

    @contextmanager
    def _start_settings(self) -> Iterator[None]:
        """Apply session settings only during startup, as a query copies them when it starts."""
        overrides = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark)),
            # When a stream branches, exchange reuse hides the watermark from the second branch.
            "spark.sql.exchange.reuse": "false",
        }
        with changed_settings(self.spark, overrides), default_settings(
            self.spark, _STATE_SETTINGS
        ):
            yield

    def _trigger(self) -> dict[str, bool | str]:
        if self.options.every_seconds is None:
            return {"availableNow": True}
        return {
            "processingTime": f"{int(self.options.every_seconds * 1000)} milliseconds"
        }
