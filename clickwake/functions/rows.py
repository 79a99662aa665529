"""Python row processing on executors, using Arrow batches for transfer to and from the JVM.

Using Arrow without pandas preserves the precision of nullable 64-bit integers, and lets a task
iterate over any number of rows while holding only one batch in memory.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickwake.session import get_shuffle_partitions

_ROWS_PER_BATCH = 10_000


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    if column.type in (pa.string(), pa.binary(), pa.bool_()):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    if (
        pa.types.is_struct(column.type)
        and column.type.num_fields
        and not column.null_count
    ):
        names = [field.name for field in column.type]
        return [
            dict(zip(names, values))
            for values in zip(*map(python_values, column.flatten()))
        ]
    return column.to_pylist()


def batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return the rows of a batch as plain tuples."""
    return zip(*map(python_values, batch.columns))


def map_partition_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply a generator function to the rows of each partition.

    ``transform`` receives named tuples and yields tuples in ``schema`` field order. Columns whose
    names are not valid attribute names can only be accessed by position.
    """
    col_names = df.columns
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        make_row = partial(tuple.__new__, namedtuple("Row", col_names, rename=True))
        results = iter(
            transform(map(make_row, chain.from_iterable(map(batch_rows, batches))))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Call ``transform(key, rows)`` once per group, with an iterator over its sorted rows.

    Spark does the sorting and spills as needed, so a group may be larger than memory.
    """
    get_key = itemgetter(slice(len(keys)))
    value_cols = [name for name in df.columns if name not in keys]

    def map_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, get_key):
            yield from transform(key, group)

    # Set the partition count explicitly: sizing by bytes underestimates Python's per-row cost.
    partitioned = df.select(*keys, *value_cols).repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    )
    return map_partition_rows(
        partitioned.sortWithinPartitions(*keys, *order_by), map_groups, schema
    )


def extend_schema(
    df: DataFrame, col_names: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema from the selected columns of ``df``, followed by the ``extra_ddl`` fields."""
    return StructType(
        [*(df.schema[name] for name in col_names), *StructType.fromDDL(extra_ddl)]
    )
