import json
import sqlite3
from collections import Counter
from contextlib import closing
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickwake.jobs.delivery import exports, fan_out, sql, streams
from clickwake.sinks.archive import TextArchive
from clickwake.sinks.file_store import FileStore
from clickwake.sinks.targets import CELL_SCHEMA, HASH_FIELD_SCHEMA, SqlTable
from clickwake.sources.tables import PAGE_VIEWS, TEXT_LINES, TOPIC_RECORDS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    parametrize_sql_cases,
    write_feed,
)


def execute(db_path, statement):
    with closing(sqlite3.connect(db_path)) as connection:
        return connection.execute(statement).fetchall()


@parametrize_sql_cases(
    (exports.click_table_load, sql.CLICK_TABLE),
    (fan_out.topic_to_stores_stream, sql.CLICK_COUNTS_BY_STORE),
    (exports.word_cell_export, sql.WORD_CELLS),
    (streams.topic_publish_stream, sql.PUBLISHED_MESSAGES),
    (streams.click_archive_stream, sql.ARCHIVED_LINES),
    (streams.last_url_upsert_stream, sql.LAST_URLS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_document_export_preserves_user_and_url(spark, data_dir):
    documents_df = exports.click_document_export(spark, data_dir)
    expected_sql = """SELECT 'clicks' AS index_name, user_id AS field_name, url AS field_value
                  FROM page_views WHERE user_id IS NOT NULL"""
    assert_matches_sql(documents_df.drop("body"), data_dir, expected_sql)
    assert all(
        json.loads(doc.body) == {doc.field_name: doc.field_value}
        for doc in documents_df.collect()
    )


def test_delivers_batches_of_ten_with_at_most_one_partial_batch_per_writer(
    spark, data_dir
):
    delivered_df = streams.buffered_delivery_stream(spark, data_dir)
    expected_sql = "SELECT view_id, user_id, url, ts_ms FROM page_views"
    assert_matches_sql(
        delivered_df.drop("group_id", "group_size"), data_dir, expected_sql
    )
    group_counts = to_multiset(delivered_df.select("group_id", "group_size"))
    assert all(size == row_count <= 10 for (_, size), row_count in group_counts.items())
    partial_batch_counts = Counter(
        group_id.rpartition("-")[0] for group_id, size in group_counts if size < 10
    )
    assert all(count == 1 for count in partial_batch_counts.values())


def test_table_load_round_trips_through_sqlite(spark, awkward_dir, tmp_path):
    db_path = tmp_path / "shop.db"
    execute(db_path, "CREATE TABLE clicks (user_id TEXT, url TEXT)")
    connect = partial(sqlite3.connect, db_path, timeout=60)
    exports.load_click_table(spark, PAGE_VIEWS.path_in(awkward_dir), connect)
    expected = run_sql(awkward_dir, sql.CLICK_TABLE)
    assert to_multiset(execute(db_path, "SELECT * FROM clicks")) == to_multiset(
        expected
    )


def test_export_is_incremental_when_state_dir_is_set(spark, tmp_path):
    (views_dir := tmp_path / "views").mkdir()
    for view_id in (1, 2):
        write_feed(
            views_dir / f"{view_id}.parquet",
            PAGE_VIEWS,
            [(view_id, 0, "ann", f"/{view_id}", 0)],
        )
        exports.load_click_table(
            spark, str(views_dir), str(tmp_path), state=str(tmp_path / "state")
        )
    urls_df = (
        FileStore(spark, f"{tmp_path}/clicks").read(spark, "url string").select("url")
    )
    assert to_multiset(urls_df) == to_multiset([("/1",), ("/2",)])


def test_cell_export_is_idempotent(spark, tmp_path):
    input_path = write_feed(
        tmp_path / "lines.parquet", TEXT_LINES, [(1, 1, " to be  to")]
    )
    store = FileStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        exports.export_word_cells(spark, input_path, store)
    cells_df = store.read_latest(spark, CELL_SCHEMA, ["qualifier"]).select(
        "qualifier", "value"
    )
    assert to_multiset(cells_df) == to_multiset([(b"to", b"1"), (b"be", b"1")])


def test_failed_delivery_is_retried_after_restart(spark, tmp_path):
    db_path = tmp_path / "shop.db"
    views_dir = tmp_path / "views"
    views_dir.mkdir()
    rows = [(i, i, "ann", "/home", i) for i in range(25)]
    write_feed(views_dir / "1.parquet", PAGE_VIEWS, rows)
    target = SqlTable(partial(sqlite3.connect, db_path), "clicks")
    deliver = partial(
        streams.deliver_clicks, spark, str(views_dir), target, str(tmp_path / "state")
    )
    with pytest.raises(StreamingQueryException, match="no such table"):
        deliver()
    execute(db_path, "CREATE TABLE clicks (view_id, received_ms, user_id, url, ts_ms)")
    deliver()
    deliver()
    assert to_multiset(execute(db_path, "SELECT * FROM clicks")) == to_multiset(rows)


def test_out_of_order_file_does_not_overwrite_latest_url(spark, live):
    job = live(streams.track_last_urls, PAGE_VIEWS)
    job.run([(2, 20, "ann", "/new", 0), (3, 20, "bo", "/old", 0)])
    job.run([(1, 10, "ann", "/old", 0), (4, 20, "bo", "/new", 0)])
    latest_df = FileStore(spark, job.output).read_latest(
        spark, HASH_FIELD_SCHEMA, ["field"]
    )
    assert to_multiset(latest_df) == to_multiset(
        [("clicks", "ann", "/new"), ("clicks", "bo", "/new")]
    )


def test_archive_files_respect_max_file_bytes(spark, live):
    job = live(streams.archive_clicks, PAGE_VIEWS, max_file_bytes=400)
    job.run([(i, i * 50_000, "ann", "/" + "\xe9" * i, 0) for i in range(30)])
    files = list(Path(job.output).glob("bucket_start_ms=*/*/part-*.txt"))
    assert len(files) > 2
    assert max(path.stat().st_size for path in files) <= 400
    buckets_df = TextArchive(job.output).read(spark).select("bucket_start_ms")
    assert to_multiset(buckets_df) == {(0,): 18, (900_000,): 12}


def test_stores_are_consistent_after_sink_outage(spark, live):
    def raise_connection_error():
        raise ConnectionError("the index is down")

    # Synthetic messages; the last one is intentionally truncated.
    payloads = [b"ann,/a,1", b"ann,/b,2", b"ann,/"]
    records = [
        ("clicks", 0, offset, 5, payload) for offset, payload in enumerate(payloads)
    ]
    job = live(
        fan_out.fan_out_clicks,
        TOPIC_RECORDS,
        index=SqlTable(raise_connection_error, "index"),
    )
    with pytest.raises(StreamingQueryException, match="the index is down"):
        job.run(records[1:])
    job.settings.clear()
    job.run(records[:2])
    assert to_multiset(fan_out.compare_stores(spark, job.output)) == to_multiset(
        [("ann", 2, 2, 2, "/b")]
    )
    assert to_multiset(
        spark.read.parquet(f"{job.output}/quarantine").select("line")
    ) == to_multiset([("ann,/",)])


def test_rejects_unsupported_jdbc_settings(spark):
    with pytest.raises(ValueError, match="retries"):
        exports.load_click_table(spark, "views", "jdbc:derby:memory:shop")
