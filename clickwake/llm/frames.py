"""Helpers for adding result columns to a DataFrame of documents, preserving its other columns."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickwake.functions.columns import ColumnOrName, as_column, prevent_inlining
from clickwake.session import default_settings

ROW_KEY = ["key_high", "key_low"]

_ROWS_PER_SLICE = 256
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def row_key(*columns: ColumnOrName) -> list[Column]:
    """Return a 96-bit content hash of ``columns`` as the ``ROW_KEY`` columns.

    Unlike an id, this key is never null, and rows that share it have the same results.
    """
    return [F.xxhash64(*columns).alias(ROW_KEY[0]), F.hash(*columns).alias(ROW_KEY[1])]


def unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, rows.columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row, and add its fields as columns."""
    temp_col = unused_column_name(rows)
    rows = rows.withColumn(temp_col, prevent_inlining(struct))
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, even when it is small.

    A run on a sample then uses the same plan as the full corpus, and so predicts its cost.
    """
    return rows.hint("merge")


def with_lookup_columns(
    rows: DataFrame,
    keys: list[Column],
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join a lookup table whose leading columns form a unique key, and add columns from it.

    ``build_columns`` receives the matched row as a struct, which is null if there is no match.
    """
    temp_col = unused_column_name(rows)
    lookup_row = F.col(temp_col)
    # Compute the join keys before the shuffle, so that text used only in a key is not shuffled.
    join_keys = {f"{temp_col}{i}": key for i, key in enumerate(keys)}
    join_conditions = [
        F.col(key) == lookup_row[field] for key, field in zip(join_keys, lookup.columns)
    ]
    lookup_structs = force_shuffle_join(lookup.select(F.struct("*").alias(temp_col)))
    joined = rows.withColumns(join_keys).join(lookup_structs, join_conditions, "left")
    return joined.withColumns(dict(build_columns(lookup_row))).drop(
        temp_col, *join_keys
    )


def filter_by_operator(
    rows: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original input rows for which the operator's output satisfies ``condition``."""
    temp_col = unused_column_name(rows)
    return (
        operator(rows.withColumn(temp_col, F.struct("*")))
        .where(condition)
        .select(f"{temp_col}.*")
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to about 2 MB for jobs that run inside this context.

    Each batch is copied several times off-heap, where Spark cannot spill it.
    """
    return default_settings(spark, _SMALL_ARROW_BATCH_CONF)


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split Arrow batches into small slices, since processing a text multiplies its memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)


def apply_document_udf(
    make_row_fn: Callable[[], Callable], result: str, *inputs: ColumnOrName
) -> Column:
    """Apply a function to each row in an Arrow UDF. ``make_row_fn`` builds it once per task."""
    spark_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch_slice in slices(batches):
            arguments = (column.to_pylist() for column in batch_slice.flatten())
            yield pa.array(list(map(row_fn, *arguments)), arrow_type)

    return apply(
        F.struct(*(as_column(column).alias(f"_{i}") for i, column in enumerate(inputs)))
    )
