"""Fixtures that run a module's queries concurrently, since each is mostly single-threaded."""

from concurrent.futures import ThreadPoolExecutor

import pytest


@pytest.fixture(scope="module")
def started_queries(request, spark):
    def run_query(query, data_dir):
        return query(spark.newSession(), data_dir).toArrow()

    selected_cases = [
        (
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, data_dir):
    """Return the result of running ``query`` on ``data_dir`` as an Arrow table."""
    return started_queries[query, data_dir].result()
