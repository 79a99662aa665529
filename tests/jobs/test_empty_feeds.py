from concurrent.futures import ThreadPoolExecutor

from clickwake.cli import discover_commands
from clickwake.sources import tables
from tests.support import write_feed


def test_every_query_runs_on_feeds_without_rows(spark, tmp_path):
    for feed in vars(tables).values():
        if isinstance(feed, tables.Feed):
            write_feed(feed.path_in(tmp_path), feed, [])

    def row_count(query):
        return query(spark.newSession(), str(tmp_path)).count()

    queries = [
        query
        for query in discover_commands().values()
        if "data_dir" in query.__annotations__
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        counts = zip(queries, pool.map(row_count, queries))
    with_rows = {query.__name__: count for query, count in counts if count}
    # These two have a row per delay and a row per micro-batch, whatever the input.
    assert with_rows == {
        "watermark_delay_tradeoff": 4,
        "live_watermark_monitor_stream": 2,
    }
