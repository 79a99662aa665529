"""Tests for user-defined accumulators over sliding windows. Data is synthetic."""

import uuid

import pytest
from pyspark.sql import functions as F

from clickwake.functions.time import MAX_MS, MIN_MS
from clickwake.operators.windows import WINDOW_START, Windows
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.streaming.job import StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.windows import accumulate_windows
from tests.support import to_multiset, frame


@pytest.mark.parametrize("windows", [Windows(10, 2), Windows(15, 6)])
def test_each_row_is_accumulated_once_and_included_in_all_its_windows(
    spark, live, windows
):
    class TrackingAccumulator:
        """Accumulator that tags each ``add`` call with a unique ID and mutates state in place."""

        def create(self):
            return []

        def add(self, state, row):
            return self.merge(state, [(row.view_id, uuid.uuid4().hex)])

        def merge(self, state, other):
            state.extend(other)
            return state

        def result(self, state):
            return state

    def on_close(key, start_ms, end_ms, add_calls, watermark_ms):
        return [(start_ms, *call) for call in add_calls]

    def track_add_calls(spark, views, output, state, options):
        job = StreamJob(spark, state, options)
        views_df = job.with_event_time(job.read(PAGE_VIEWS, views), 100)
        schema = f"{WINDOW_START} bigint, view_id bigint, mark string"
        closed_windows_df = accumulate_windows(
            views_df, windows, ["user_id"], TrackingAccumulator(), on_close, schema
        )
        job.run({"windows": append_writer(closed_windows_df, output)})

    timestamps = [
        *range(-20, 20),
        *range(MIN_MS, MIN_MS + 20),
        *range(MAX_MS - 20, MAX_MS + 1),
    ]
    views = [
        (n, n, "ann", "/", ts_ms)
        for n, ts_ms in enumerate([*range(-20, 20), *timestamps])
    ]
    job = live(track_add_calls, PAGE_VIEWS)
    job.run(views[:40])
    job.run(views[40:], drain=True)
    actual_df = spark.read.parquet(job.output)
    expected_df = windows.assign(frame(spark, PAGE_VIEWS.schema, views))
    assert to_multiset(actual_df.drop("mark")) == to_multiset(
        expected_df.select(WINDOW_START, "view_id")
    )
    assert len(to_multiset(actual_df.select("mark"))) == len(views)
