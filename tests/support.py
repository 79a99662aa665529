"""Helpers for building inputs and comparing results."""

import math
import os
import pickle
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickwake.plans.lineage import create_local_relation
from clickwake.streaming.job import RunOptions

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.utf8(),
    "binary": pa.binary(),
}


def frame(spark, schema, rows):
    """Create a DataFrame from tuples, or from scalar values for a single-column schema."""
    return create_local_relation(
        spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
    )


def write_feed(path, feed, rows):
    """Write tuples to a single Parquet file using the feed's schema and return its path."""
    fields = [field.split() for field in feed.schema.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def _comparable(value):
    if isinstance(value, dict):
        return tuple(map(_comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    if isinstance(value, float) and math.isfinite(value):
        return float(f"{value:.12g}")
    return value.replace(tzinfo=None) if hasattr(value, "tzinfo") else value


def to_multiset(rows):
    """Convert tuples, an Arrow table or a DataFrame to a multiset for unordered comparison."""
    if hasattr(rows, "collect"):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(map(_comparable, rows))


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def parametrize_sql_cases(*cases):
    """Parametrize a test with (query function, reference SQL) pairs."""
    test_ids = [query.__name__ for query, _ in cases]
    return pytest.mark.parametrize(("query", "statement"), cases, ids=test_ids)


def assert_matches_sql(result, data_dir, statement):
    """Assert that column names and rows match the reference SQL result, which must be non-empty."""
    expected = run_sql(data_dir, statement)
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    assert expected.num_rows > 0


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def wait_until(condition, timeout_seconds=120):
    """Poll until the condition is true, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


class StreamingJobHarness:
    """Manage a streaming job and its test directories. Each :meth:`run` call restarts the job."""

    def __init__(self, spark, base_dir, job, feeds, settings):
        self.spark = spark
        self.job = job
        self.feeds = feeds
        self.settings = settings
        self.inputs = [base_dir / f"input-{i}" for i in range(len(feeds))]
        self.output = str(base_dir / "output")
        self.state = str(base_dir / "state")
        self._file_times = count(int(time.time()) - 3600)
        for path in self.inputs:
            path.mkdir()

    def add(self, *rows_by_input):
        """Write a new Parquet file to each input directory for which rows are provided."""
        for feed, input_dir, rows in zip(self.feeds, self.inputs, rows_by_input):
            if rows:
                mtime = next(self._file_times)
                temp_path = write_feed(input_dir / "_draft", feed, rows)
                os.utime(temp_path, (mtime, mtime))
                os.rename(temp_path, input_dir / f"{mtime}.parquet")

    def run(self, *rows_by_input, **options):
        """Add input files and run the job until all available data is processed."""
        self.add(*rows_by_input)
        paths = *map(str, self.inputs), self.output, self.state
        self.job(self.spark, *paths, options=RunOptions(**options), **self.settings)

    @contextmanager
    def running(self):
        """Run a single-output job in a background thread and yield its streaming query."""
        with ThreadPoolExecutor() as pool:
            future = pool.submit(self.run, every_seconds=0.2)
            try:
                wait_until(lambda: self.spark.streams.active or future.done())
                yield self.spark.streams.active[0]
            finally:
                for query in self.spark.streams.active:
                    query.stop()
                future.result()

    def saved_state(self, output_name, operator_prefix, **options):
        """Read an output's state store for the first operator whose name has the given prefix."""
        checkpoint = f"{self.state}/checkpoints/{output_name}"
        reader_for = self.spark.read.format
        operators = reader_for("state-metadata").load(checkpoint).collect()
        operator_id = next(
            row.operatorId
            for row in operators
            if row.operatorName.startswith(operator_prefix)
        )
        return (
            reader_for("statestore")
            .options(operatorId=operator_id, **options)
            .load(checkpoint)
        )

    def remembered(self, output_name):
        """Return an output's deserialized ``transformWithState`` state by key."""
        state_rows = self.saved_state(
            output_name, "transformWithState", stateVarName="saved"
        ).collect()
        return {row.key[0]: pickle.loads(row.value.memory) for row in state_rows}
