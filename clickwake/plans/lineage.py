"""Lineage truncation, so that reused results are computed once and survive executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickwake.session import default_settings
from clickwake.storage import create_scratch_folder, temporary_folder

# Writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch folder as Parquet and read it back.

    Unlike a checkpointed RDD, the result supports column pruning and predicate pushdown.
    """
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


@contextmanager
def temporary_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Within the context, each step's shuffle files are also cleaned up as soon as its table is
    written, so a multi-step job needs disk space for its largest step rather than for all of them.
    """
    table_ids = count()
    with temporary_folder(spark, label) as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda rows: _write_and_reload(rows, f"{folder}/{next(table_ids)}")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def collect_as_local_relation(rows: DataFrame) -> DataFrame:
    """Eagerly collect a DataFrame into a local relation. The caller must bound its row count."""
    # Arrow rejects a null struct that has a non-nullable field.
    schema = rows.schema.toNullable()
    nullable_df = rows.select(
        *(rows[field.name].cast(field.dataType) for field in schema)
    )
    return rows.sparkSession.createDataFrame(nullable_df.toArrow(), schema)


def create_local_relation(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation. Unlike a list-backed DataFrame, it needs no Python tasks."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
