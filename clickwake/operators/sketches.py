"""Approximate aggregates using fixed-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import ColumnOrName

# 2^14 registers: a standard error of about 0.8% in at most 16 KiB, and far less for small sets.
DISTINCT_PRECISION = 14


def distinct_sketch(value_col: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    return F.hll_sketch_agg(hashed, DISTINCT_PRECISION)


def merge_sketches(sketch: ColumnOrName) -> Column:
    """Merge sketches into a single sketch of their union."""
    return F.hll_union_agg(sketch)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values from a sketch."""
    return F.hll_sketch_estimate(sketch)


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], item_col: str, min_share: float
) -> DataFrame:
    """Find the items with at least ``min_share`` of their group, with ``total`` and ``estimate``.

    Regardless of row order, the frequent-items sketch guarantees no false negatives, no results
    below half that share, and an estimation error of less than a quarter of that share.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    # The sketch's error is at most 3.5 / max_items_tracked of the total.
    max_items_tracked = math.ceil(16 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col(item_col), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        df.where(F.col(item_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("total"), top_k.alias("_top"))
        .select(*keys, "total", F.inline("_top").alias(item_col, "estimate"))
        .where(F.col("estimate") >= F.col("total") * threshold)
    )
