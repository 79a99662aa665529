"""Tests for user-defined streaming reduce functions and their shuffled columns. Data is synthetic."""

import pytest

from clickwake.jobs.custom.folds import count_reloads, custom_reduce_stream
from clickwake.operators.event_time import EVENT_TIME
from clickwake.operators.windows import WINDOW_START, Windows
from clickwake.session import changed_settings
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.streaming.job import StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.reducing import reduce_running, reduce_windows
from clickwake.streaming.state import DUPLICATE_COUNT, KEY_GROUPS_SETTING
from tests.support import to_multiset, write_feed


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the column names of each shuffle in a job's latest micro-batch, in execution order."""
    shuffle_columns, original_run = [], StreamJob.run

    def iter_shuffle_columns(node):
        for i in range(node.children().size()):
            yield from iter_shuffle_columns(node.children().apply(i))
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())

    def record_shuffles(query):
        if not query.isActive:
            shuffle_columns[:] = iter_shuffle_columns(
                query._jsq.streamingQuery().lastExecution().executedPlan()
            )

    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda job, outputs: original_run(job, outputs, record_shuffles),
    )
    return shuffle_columns


def make_url_concat_job(reduce_fn):
    """Build a job that concatenates page view URLs, aliased as ``record``, using ``reduce_fn``."""

    def concat_urls(spark, views, output, state, options):
        job = StreamJob(spark, state, options)
        views_df = job.with_event_time(job.read(PAGE_VIEWS, views), 0)
        records_df = views_df.select(
            "user_id", "ts_ms", "view_id", views_df.url.alias("record"), EVENT_TIME
        )
        job.run({"urls": append_writer(reduce_fn(records_df, str.__add__), output)})

    return concat_urls


def test_reload_counts_do_not_shuffle_derivable_columns(live, shuffles):
    live(count_reloads, PAGE_VIEWS).run([(1, 1, "ann", "/", 1_000)])
    buffer_columns, ordered_row_columns, _, closed_window_columns, _ = shuffles
    assert "record" not in buffer_columns
    assert ordered_row_columns == [
        "user_id",
        "ts_ms",
        "view_id",
        "url",
        DUPLICATE_COUNT,
    ]
    assert closed_window_columns == ["user_id", WINDOW_START, "record"]


def test_windows_are_assigned_after_shuffle(spark, live, shuffles):
    def windowed_reduce(records_df, combine):
        return reduce_windows(
            records_df, ["user_id"], ["ts_ms"], Windows(4_000, 2_000), combine
        )

    job = live(make_url_concat_job(windowed_reduce), PAGE_VIEWS)
    job.run([(n, n, "ann", url, 1_500 * n) for n, url in enumerate("abcd")], drain=True)
    expected = [(-2_000, "ab"), (0, "abc"), (2_000, "cd"), (4_000, "d")]
    assert to_multiset(spark.read.parquet(job.output).drop("user_id")) == to_multiset(
        expected
    )
    _, ordered_row_columns, _ = shuffles
    assert WINDOW_START not in ordered_row_columns


@pytest.mark.parametrize("groups", ["0", "2"])
def test_running_reduce_preserves_order_with_nulls_and_duplicates(spark, live, groups):
    def running_reduce(records_df, combine):
        return reduce_running(records_df, ["user_id"], ["ts_ms", "view_id"], combine)

    tied_views = [(None, "a"), (-1, "b"), (5, "c"), (5, "c"), (6, "")]
    users = ["ann", None]
    timestamps = range(0, 4_000_000, 400_000)
    ordered_views = [
        (n, url and f"/{url}{ts_ms}", ts_ms)
        for ts_ms in timestamps
        for n, url in tied_views
    ]
    views = [
        (n, 0, user, url, ts_ms) for n, url, ts_ms in ordered_views for user in users
    ]
    job = live(make_url_concat_job(running_reduce), PAGE_VIEWS)
    with changed_settings(spark, {KEY_GROUPS_SETTING: groups}):
        job.run(views[:40][::-1])
        job.run(views[40:][::-1], drain=True)
    urls = [url for _, url, _ in ordered_views]
    expected = [
        (user, "".join(urls[: n + 1])) for user in users for n in range(len(urls))
    ]
    assert to_multiset(
        spark.read.parquet(job.output).select("user_id", "running")
    ) == to_multiset(expected)


def test_reload_counts_exclude_nulls_and_include_empty_strings_and_duplicates(
    spark, tmp_path
):
    views = [(2, 0, "", "", 1_000), (2, 0, "", "", 1_000), (1, 0, "", "/", 1_000)]
    views += [(3, 0, "", None, 2_000), (4, 0, None, "", 3_000), (5, 0, "", "", None)]
    views += [(6, 0, "", "", 60_000), (7, 0, "", "/", -1)]
    write_feed(PAGE_VIEWS.path_in(tmp_path), PAGE_VIEWS, views)
    expected = [("", -5_000, 1, 0, 1, 0), ("", 0, 3, 1, 4, 2), ("", 60_000, 1, 0, 5, 3)]
    assert to_multiset(custom_reduce_stream(spark, str(tmp_path))) == to_multiset(
        expected
    )
