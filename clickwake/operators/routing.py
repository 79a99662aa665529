"""Operators that split, union, replicate and route rows.

None of these shuffles. All except :func:`route_round_robin` support batch and streaming input.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import (
    ColumnOrName,
    null_as_false,
    all_not_null,
    row_number_in_partition,
)

OUTPUT_NO = "output_no"


def _with_remainder(filters: Mapping[str, Column], remainder: str) -> dict[str, Column]:
    if remainder in filters:
        raise ValueError(f"{remainder!r} names both a filter and the remainder")
    return {
        **filters,
        remainder: ~null_as_false(reduce(or_, filters.values(), F.lit(False))),
    }


def split_by_filters(
    rows: DataFrame, filters: Mapping[str, Column], remainder: str
) -> dict[str, DataFrame]:
    """Return one DataFrame per filter, plus one for unmatched rows. Outputs may overlap."""
    return {
        name: rows.where(condition)
        for name, condition in _with_remainder(filters, remainder).items()
    }


def tag_branches(
    rows: DataFrame, filters: Mapping[str, Column], remainder: str
) -> DataFrame:
    """Return all outputs of :func:`split_by_filters` in a single pass, tagged by ``branch``."""
    branches = [
        F.when(condition, name)
        for name, condition in _with_remainder(filters, remainder).items()
    ]
    return rows.select(F.explode(F.array(*branches)).alias("branch"), "*").where(
        all_not_null("branch")
    )


def route(rows: DataFrame, routes: Mapping[str, Column], default: str) -> DataFrame:
    """Add a ``route`` column with the name of the first matching route, or ``default``."""
    route_name = F.coalesce(
        *(F.when(condition, name) for name, condition in routes.items()), F.lit(default)
    )
    return rows.select(route_name.alias("route"), "*")


def replicate_by_rule(
    rows: DataFrame, rules: Sequence[tuple[Column, int]]
) -> DataFrame:
    """Replicate each row by the count of its first matching rule. Unmatched rows are dropped."""
    num_copies = F.coalesce(
        *(F.when(condition, count) for condition, count in rules), F.lit(0)
    )
    # This filter is logically redundant, but it enables predicate pushdown to the scan.
    matched = rows.where(
        reduce(or_, (condition for condition, _ in rules), F.lit(False))
    )
    return matched.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).drop("_copy")


def union_tagged(
    sources: Mapping[str | int, DataFrame], tag_col: str = "side"
) -> DataFrame:
    """Union DataFrames by name, tagging each row with its source. Missing columns become null."""
    tagged = [
        rows.select(F.lit(name).alias(tag_col), "*") for name, rows in sources.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def split_tagged(
    merged: DataFrame, sources: Mapping[str | int, DataFrame], tag_col: str = "side"
) -> list[DataFrame]:
    """Reverse :func:`union_tagged`, so that several streams can share one micro-batch."""
    tag = F.col(tag_col)
    return [
        merged.where(tag == name).select(*rows.columns)
        for name, rows in sources.items()
    ]


def route_by_modulo(rows: DataFrame, key: ColumnOrName, num_outputs: int) -> DataFrame:
    """Add ``output_no`` as ``pmod(key, num_outputs)``, using the key's value, not its hash."""
    if num_outputs < 1:
        raise ValueError("there must be at least one output")
    return rows.select(
        F.pmod(key, F.lit(num_outputs)).cast("int").alias(OUTPUT_NO), "*"
    )


def route_round_robin(rows: DataFrame, num_outputs: int) -> DataFrame:
    """Assign ``output_no`` round-robin within each partition, regardless of row values.

    ``repartition(num_outputs)`` would cause a full shuffle and leave only that many write tasks.
    """
    return route_by_modulo(
        rows, row_number_in_partition() + F.spark_partition_id(), num_outputs
    )
