"""Per-key running aggregates and lags that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task, or the whole table if there is no
key. A :class:`Timeline` partitions by key *and segment* instead, where only hot keys have more
than one segment. Each operation aggregates the hot segments, computes each segment's carry-in from
the preceding segments, and merges it into the regular window result. There are at most two
carry-ins per split point regardless of data size, so they are broadcast. All operations on one
timeline share a single shuffle of the rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickwake.functions.columns import ColumnOrName, as_column
from clickwake.plans.lineage import collect_as_local_relation
from clickwake.plans.skew import SEGMENT, Census, segment_hot_keys

CARRY = "_carry"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate with mergeable partial results. All aggregates ignore nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    picks: Literal["first", "last"] | None = None


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum aggregate."""
    return RunningAggregate(
        as_column(value), F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum aggregate."""
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum aggregate."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_first(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate of the first non-null value in timeline order."""
    return RunningAggregate(
        as_column(value), lambda col: F.first(col, True), F.coalesce, "first"
    )


def running_last(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate of the last non-null value in timeline order."""
    return RunningAggregate(
        as_column(value),
        lambda col: F.last(col, True),
        lambda acc, x: F.nvl(x, acc),
        "last",
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with :meth:`of` and get the result with :meth:`rows`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None
    backwards: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        census: Census | None = None,
    ) -> "Timeline":
        """Order rows within each key, or globally if ``keys`` is empty. Nulls sort first.

        Without a ``census``, the input is scanned once to count it and once to sample it. Each
        operation rescans it for hot-key rows, so materialize inputs that are expensive to compute.
        """
        segmented_df, is_hot = segment_hot_keys(df, keys, order, census)
        return cls(segmented_df, tuple(keys), tuple(order), is_hot)

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key was split into segments."""
        return self.is_hot is not None

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, without the internal segment column."""
        return self.frame.drop(SEGMENT)

    def reversed(self) -> "Timeline":
        """Reverse the sort direction, so that later operations look ahead instead of back."""
        return replace(self, backwards=not self.backwards)

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add row-wise columns for use in later operations."""
        return replace(self, frame=self.frame.withColumns(columns))

    def without(self, *names: str) -> "Timeline":
        """Drop the given columns."""
        return replace(self, frame=self.frame.drop(*names))

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows passed to later operations."""
        return replace(self, frame=self.frame.where(condition))

    def running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add per-key running aggregates that include the current row."""
        return self._accumulate(aggregates, Window.currentRow)

    def before(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add per-key running aggregates that exclude the current row."""
        return self._accumulate(aggregates, -1)

    def lagged(self, value: ColumnOrName, names: Sequence[str]) -> "Timeline":
        """Add one column per name, holding ``value`` lagged by one row, two rows, and so on."""
        value, window, max_lag = as_column(value), self.within_segment(), len(names)
        lags = {
            name: F.lag(value, offset).over(window)
            for offset, name in enumerate(names, 1)
        }
        if not self.has_hot_keys or not names:
            return self.with_columns(**lags)

        reverse_rank = F.row_number().over(self.reversed().within_segment())
        tails_df = (
            self.hot_rows()
            .select(
                *self.keys, SEGMENT, reverse_rank.alias("_back"), value.alias("_value")
            )
            .where(F.col("_back") <= max_lag)
            .groupBy(*self.keys, SEGMENT)
            .agg(
                F.sort_array(F.collect_list(F.struct("_back", "_value")))[
                    "_value"
                ].alias("_tail")
            )
        )
        preceding = F.collect_list("_tail").over(
            self._across_segments().rowsBetween(-max_lag, -1)
        )
        carry_df = tails_df.withColumn(
            CARRY, F.slice(F.flatten(F.reverse(preceding)), 1, max_lag)
        )

        per_segment = self.with_columns(**lags, _row=F.row_number().over(window))
        row_num = F.col("_row")
        merged_cols = {
            name: F.when(row_num > offset, F.col(name)).otherwise(
                F.get(CARRY, offset - row_num)
            )
            for offset, name in enumerate(names, 1)
        }
        result_df = (
            per_segment.with_carries(carry_df)
            .withColumns(merged_cols)
            .drop(CARRY, "_row")
        )
        return replace(self, frame=result_df)

    def within_segment(self) -> WindowSpec:
        """Return the ordered window spec partitioned by key and segment."""
        return Window.partitionBy(*self.keys, SEGMENT).orderBy(
            *self._directed(self.order)
        )

    def hot_rows(self) -> DataFrame:
        """Return the rows whose keys were split into segments."""
        return self.frame.where(self.is_hot)

    def with_carries(self, carry_df: DataFrame) -> DataFrame:
        """Broadcast join the ``CARRY`` column from a DataFrame with one row per hot segment."""
        join_key = F.struct(*self.keys, SEGMENT)
        lookup_df = F.broadcast(
            collect_as_local_relation(
                carry_df.select(join_key.alias("_carried_to"), CARRY)
            )
        )
        return self.frame.join(
            lookup_df, join_key == F.col("_carried_to"), "left"
        ).drop("_carried_to")

    def _accumulate(
        self, aggregates: Mapping[str, RunningAggregate], frame_end: int
    ) -> "Timeline":
        window = self.within_segment().rowsBetween(Window.unboundedPreceding, frame_end)
        per_segment = self.with_columns(
            **{
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        if not self.has_hot_keys:
            return per_segment

        summary_df = (
            self.hot_rows()
            .groupBy(*self.keys, SEGMENT)
            .agg(*(self._summary(agg).alias(name) for name, agg in aggregates.items()))
        )
        carry_window = self._across_segments().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_cols = [
            agg.aggregate(F.col(name)).over(carry_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = summary_df.withColumn(CARRY, F.struct(*carry_cols))
        merged_cols = {
            name: agg.merge(F.col(CARRY)[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            frame=per_segment.with_carries(carry_df)
            .withColumns(merged_cols)
            .drop(CARRY),
        )

    def _summary(self, agg: RunningAggregate) -> Column:
        if agg.picks is None:
            return agg.aggregate(agg.value)
        selector = F.max_by if (agg.picks == "last") != self.backwards else F.min_by
        return selector(agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order)))

    def _across_segments(self) -> WindowSpec:
        # There are few summary rows. The constant only avoids Spark's unpartitioned window warning.
        keys = self.keys or (F.col(SEGMENT) < 0,)
        return Window.partitionBy(*keys).orderBy(*self._directed([SEGMENT]))

    def _directed(self, names: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.backwards else F.asc(name) for name in names]
