"""General-purpose helpers for column names and expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return F.col(col) if isinstance(col, str) else col


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero. ``/`` would cast to double."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def prevent_inlining(col: ColumnOrName) -> Column:
    """Prevent Spark from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(col))


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def row_number_in_partition() -> Column:
    """Return the zero-based row number within each Spark partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
