"""Export jobs that run in batch mode, or in streaming mode when given a ``state`` directory.

A destination is a target, a Spark connector, or a file store directory; see
:mod:`clickwake.sinks.connectors`. The queries write to a file store and read it back.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.functions.text import encode_utf8, tokens
from clickwake.sinks.connectors import Connector, Destination, write_to
from clickwake.sinks.delivery import BatchingPolicy
from clickwake.sinks.file_store import FileStore
from clickwake.sinks.targets import CELL_SCHEMA, DOCUMENT_SCHEMA, SqlTable
from clickwake.sources.tables import PAGE_VIEWS, TEXT_LINES, Feed
from clickwake.storage import create_scratch_folder
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import delivery_writer

# Rows per insert, maximum wait for a partial batch to fill, and retries per failed batch.
INSERT_BATCH_CONFIG = BatchingPolicy(size=1_000, linger_ms=200, retries=5)


def _export(
    spark: SparkSession,
    feed: Feed,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    destination: Destination,
    state: str | None,
    options: RunOptions,
    grouping: BatchingPolicy = BatchingPolicy(),
) -> None:
    if state is None:
        write_to(transform(feed.read(spark, source)), destination, grouping)
    else:
        job = StreamJob(spark, state, options)
        job.run(
            {
                "export": delivery_writer(
                    transform(job.read(feed, source)), destination, grouping
                )
            }
        )


def load_click_table(
    spark: SparkSession,
    views: str,
    database: Callable | str,
    table: str = "clicks",
    placeholder: str = "?",
    grouping: BatchingPolicy = INSERT_BATCH_CONFIG,
    state: str | None = None,
    options: RunOptions = RunOptions(),
) -> None:
    """Insert every view's user and URL into a relational table, in batches with retries.

    ``database`` is a DB-API connection factory, a ``jdbc:`` URL, or a directory that emulates the
    database with one file store per table. Over JDBC each task is one transaction, which only
    Spark can retry, so ``retries`` and ``linger_ms`` must be 0.
    """
    if callable(database):
        destination = SqlTable(database, table, placeholder)
    elif database.startswith("jdbc:"):
        if grouping.retries or grouping.linger_ms:
            raise ValueError(
                "JDBC cannot retry or flush a batch: set retries and linger to 0"
            )
        destination = Connector.jdbc(database, table, grouping.size)
    else:
        destination = f"{database}/{table}"
    _export(
        spark,
        PAGE_VIEWS,
        views,
        _select_user_and_url,
        destination,
        state,
        options,
        grouping,
    )


def _select_user_and_url(views: DataFrame) -> DataFrame:
    return views.select("user_id", "url")


def click_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored views into the click table and return its contents."""
    database_dir = create_scratch_folder(spark, "database")
    load_click_table(spark, PAGE_VIEWS.path_in(data_dir), database_dir, table="clicks")
    table = FileStore(spark, f"{database_dir}/clicks")
    return _select_user_and_url(table.read(spark, "user_id string, url string"))


def click_documents(views: DataFrame, index: str) -> DataFrame:
    """Convert each view with a non-null user to the JSON document ``{<user>: <url>}``."""
    body = F.to_json(F.create_map("user_id", "url"))
    valid_views = views.where(all_not_null("user_id"))
    return valid_views.select(F.lit(index).alias("index_name"), body.alias("body"))


def export_click_documents(
    spark: SparkSession,
    views: str,
    destination: Destination,
    index: str = "clicks",
    state: str | None = None,
    options: RunOptions = RunOptions(),
) -> None:
    """Send one document per view to a search index."""
    transform = partial(click_documents, index=index)
    _export(spark, PAGE_VIEWS, views, transform, destination, state, options)


def click_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export views to a search index and return each document with its single field parsed."""
    index = FileStore(spark, create_scratch_folder(spark, "index"))
    export_click_documents(spark, PAGE_VIEWS.path_in(data_dir), index)
    fields = F.from_json("body", "map<string, string>")
    field = F.explode(fields).alias("field_name", "field_value")
    return index.read(spark, DOCUMENT_SCHEMA).select("index_name", "body", field)


def word_cells(lines: DataFrame, table: str, row_key: str, family: str) -> DataFrame:
    """Build an idempotent put of ``1`` per distinct word, with the word as column qualifier."""
    words = lines.select(F.explode(tokens("line", keep_empty=False)).alias("word"))
    # Deduplicate to avoid hotspots on frequent words. Streaming keeps the seen words in state.
    return words.distinct().select(
        F.lit(table).alias("table_name"),
        encode_utf8(F.lit(row_key)).alias("row_key"),
        encode_utf8(F.lit(family)).alias("family"),
        encode_utf8("word").alias("qualifier"),
        encode_utf8(F.lit("1")).alias("value"),
    )


def export_word_cells(
    spark: SparkSession,
    lines: str,
    destination: Destination,
    table: str = "test",
    row_key: str = "rowkey",
    family: str = "info",
    state: str | None = None,
    options: RunOptions = RunOptions(),
) -> None:
    """Write each distinct word as a cell in a wide-column store."""
    transform = partial(word_cells, table=table, row_key=row_key, family=family)
    _export(spark, TEXT_LINES, lines, transform, destination, state, options)


def word_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the words of all stored lines to a wide-column store and return its cells as text."""
    store = FileStore(spark, create_scratch_folder(spark, "cells"))
    export_word_cells(spark, TEXT_LINES.path_in(data_dir), store)
    cells = store.read_latest(
        spark, CELL_SCHEMA, ["table_name", "row_key", "family", "qualifier"]
    )
    decoded = cells.select(*(F.col(name).cast("string") for name in cells.columns))
    return decoded.toDF(
        "table_name", "row_key", "family_name", "qualifier", "cell_value"
    )
