"""User-defined functions applied per row and per task."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from clickwake.operators.user_code import call, flat_map, keep_rows, map_with_lifecycle
from clickwake.sources.tables import PAGE_VIEWS

logger = logging.getLogger(__name__)


def site_section(url: str | None) -> str | None:
    """Return a URL's first path segment, or None if the URL does not start with a slash."""
    if url is None or not url.startswith("/"):
        return None
    return url[1:].partition("/")[0].partition("?")[0]


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each view's site section and filter out views without one, using Python UDFs."""
    section = call(site_section, "string", "url").alias("site_section")
    mapped = PAGE_VIEWS.load(spark, data_dir).select("view_id", "user_id", section)
    return keep_rows(mapped, bool, "site_section")


def query_parameters(view: tuple) -> Iterator[tuple]:
    """Yield the position, name and value of each query parameter in a view's URL, undecoded."""
    query = (view.url or "").partition("?")[2]
    for param_no, param in enumerate(filter(None, query.split("&")), 1):
        name, separator, value = param.partition("=")
        yield view.view_id, param_no, name, value if separator else None


def custom_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each view into one row per query parameter, using a Python generator."""
    views = PAGE_VIEWS.load(spark, data_dir).select("view_id", "url")
    schema = "view_id bigint, param_no int, param_name string, param_value string"
    return flat_map(views, query_parameters, schema)


class NumberedTimestampMapper:
    """Maps each view to its timestamp, the task number and its row number within that task."""

    def setup(self, task_no: int) -> None:
        self.task_no = task_no
        self.rows_mapped = 0

    def map(self, view: tuple) -> tuple:
        self.rows_mapped += 1
        return view.view_id, view.ts_ms, self.task_no, self.rows_mapped

    def teardown(self) -> None:
        logger.info("task %d mapped %d views", self.task_no, self.rows_mapped)


def custom_task_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's timestamp, using a mapper that is set up and torn down once per task."""
    views = PAGE_VIEWS.load(spark, data_dir).select("view_id", "ts_ms")
    schema = "view_id bigint, ts_ms bigint, task_no int, row_no bigint"
    return map_with_lifecycle(views, NumberedTimestampMapper, schema)
