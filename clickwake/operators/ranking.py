"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.operators.windows import WINDOW_END, WINDOW_START


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], places: int
) -> DataFrame:
    """Keep the first ``places`` rows of each group, numbered from 1 in a ``place`` column.

    Spark applies this limit inside every task before the shuffle, so even a huge group shuffles
    only a few rows per task.
    """
    if places < 1:
        raise ValueError("places must be at least 1")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= places)


def window_top_n(counts: DataFrame, item_col: str, places: int) -> DataFrame:
    """Return each window's top items from ``window_counts``, breaking ties by ascending item."""
    ranked = top_n_per_group(
        counts, [WINDOW_START], [F.desc("view_count"), F.asc(item_col)], places
    )
    return ranked.select(WINDOW_START, WINDOW_END, "place", item_col, "view_count")
