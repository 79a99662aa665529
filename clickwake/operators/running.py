"""Running aggregates over batch data, with one result per row.

``order`` must uniquely order the rows of each key. On a stream, use an ordinary ``groupBy`` in
update mode to get the current value of each aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import integer_divide
from clickwake.operators.timeline import (
    Timeline,
    running_first,
    running_max,
    running_min,
    total,
)
from clickwake.plans.lineage import materialize
from clickwake.plans.skew import Census


def build_running_sum_timeline(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    initial_sums: DataFrame | None = None,
) -> Timeline:
    """Return a timeline with running sums, for callers that chain further steps.

    ``initial_sums`` holds the keys and their totals prior to ``df``. Its rows have null order
    columns, so they sort first within each key, which avoids the cost and skew of a join.
    """
    terms = df.withColumns({**sums, "_is_new": F.lit(True)})
    if initial_sums is not None:
        terms = terms.unionByName(
            initial_sums.select(*keys, *sums), allowMissingColumns=True
        )
    timeline = Timeline.of(terms, keys, order).running(
        **{name: total(name) for name in sums}
    )
    return timeline.where(F.col("_is_new")).without("_is_new")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    initial_sums: DataFrame | None = None,
) -> DataFrame:
    """Add per-key running sums of the given expressions. Summing ``lit(1)`` gives row numbers."""
    return build_running_sum_timeline(df, keys, order, sums, initial_sums).rows()


def running_extremes(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    kept: Sequence[str],
) -> DataFrame:
    """Add the running ``min_<value_col>`` and ``max_<value_col>`` for each key.

    Each column in ``kept`` also gets a ``first_<name>``, fixed to its value in the key's first row.
    """
    measures = {
        f"min_{value_col}": running_min(value_col),
        f"max_{value_col}": running_max(value_col),
    }
    first_row = running_first(F.struct(*kept))
    timeline = Timeline.of(df, keys, order).running(**measures, _first=first_row)
    first_cols = {f"first_{name}": F.col("_first")[name] for name in kept}
    return timeline.rows().withColumns(first_cols).drop("_first")


def argmin_sort_key(value_col: str, order: Sequence[str]) -> Column:
    """Return a sort key whose minimum identifies the earliest row with the smallest value."""
    return F.struct(value_col, *order)


def argmax_sort_key(value_col: str, order: Sequence[str]) -> Column:
    """Return a sort key whose maximum identifies the earliest row with the largest value.

    The order columns must be integers. Bitwise NOT reverses their order without overflow.
    """
    return F.struct(value_col, *(F.bitwise_not(name).alias(name) for name in order))


def running_extreme_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add the running argmin and argmax as ``min_row`` and ``max_row``. Ties keep the first row."""
    row_struct = F.struct(*(name for name in df.columns if name not in keys)).alias(
        "row"
    )

    def build_candidate(sort_key: Column) -> Column:
        return F.when(
            F.col(value_col).isNotNull(), F.struct(sort_key.alias("rank"), row_struct)
        )

    timeline = Timeline.of(df, keys, order).running(
        min_row=running_min(build_candidate(argmin_sort_key(value_col, order))),
        max_row=running_max(build_candidate(argmax_sort_key(value_col, order))),
    )
    return timeline.with_columns(
        min_row=F.col("min_row.row"), max_row=F.col("max_row.row")
    ).rows()


def running_leader(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``key_count``, the most frequent key so far as ``leader``, and its ``leader_count``.

    Ties go to the key that reached the count most recently.
    """
    census = Census.of(df.select(key, *order)).reusable()
    per_key = Timeline.of(df, [key], order, census).running(key_count=total(F.lit(1)))
    counted = materialize(per_key.rows(), "counted")
    top_key = running_max(F.struct("key_count", *order, key))
    timeline = Timeline.of(counted, [], order, census).running(_best=top_key)
    leader_cols = {
        "leader": F.col("_best")[key],
        "leader_count": F.col("_best.key_count"),
    }
    return timeline.rows().withColumns(leader_cols).drop("_best")


def mean_terms(value_col: str) -> dict[str, Column]:
    """Return the count and value terms that are summed to compute a mean.

    Values are cast to decimal: summing about five million epoch-millisecond values overflows a long.
    """
    return {"row_no": F.lit(1), "value_sum": F.col(value_col).cast("decimal(38, 0)")}


def every_nth_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    n: int,
    initial_sums: DataFrame | None = None,
) -> DataFrame:
    """Return every ``n``-th row per key, with ``row_no`` and the truncated running ``mean``.

    ``initial_sums`` holds each key's sums of :func:`mean_terms` over earlier rows.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    return (
        running_sums(non_null_df, keys, order, mean_terms(value_col), initial_sums)
        .where(F.col("row_no") % n == 0)
        .withColumn("mean", integer_divide("value_sum", "row_no"))
        .drop("value_sum")
    )
