"""Binary search over sorted literals, using expressions that support Spark code generation."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def with_rank(
    df: DataFrame, rank_col: str, value: Column, boundaries: Sequence
) -> DataFrame:
    """Add a column counting the ``boundaries`` less than or equal to ``value``, or 0 for null.

    ``boundaries`` must be JSON values in ascending order, with structs given as dictionaries.
    Each search step is a separate projection, because a lambda would be interpreted and many times
    slower. Do not filter on the new column: Spark would inline all steps into one expression.
    """
    value_type = df.select(value).schema.toNullable()[0].dataType
    df = df.withColumns({"_sought": value.cast(value_type), rank_col: F.lit(0)})
    rank, target = F.col(rank_col), F.col("_sought")
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        # Spark constant-folds from_json. Unlike lit, it takes one JVM call for any array length.
        midpoints_json = json.dumps(boundaries[stride - 1 :: 2 * stride])
        midpoints = F.from_json(F.lit(midpoints_json), ArrayType(value_type))
        in_upper_half = F.get(midpoints, F.shiftright(rank, bit + 1)) <= target
        df = df.withColumn(
            rank_col, F.when(in_upper_half, rank + stride).otherwise(rank)
        )
    return df.drop("_sought")
