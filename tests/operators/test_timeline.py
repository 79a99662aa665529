import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwake.operators.timeline import (
    Timeline,
    running_first,
    running_max,
    running_last,
    running_min,
    total,
)
from clickwake.plans.skew import MIN_SHARD_ROWS_SETTING, SEGMENT
from clickwake.session import changed_settings
from tests.support import to_multiset, frame, get_physical_plan

ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two hot keys (one null), many tied timestamps and long runs of null values."""
    rng = random.Random(0)
    data = [
        (
            rng.choice(["hot", "hot", None, None, f"cold{row_id % 40}"]),
            rng.choice([7, rng.randrange(50)]),
            row_id,
            rng.randrange(-99, 99) if rng.random() < 0.02 else None,
        )
        for row_id in range(1_500)
    ]
    return frame(spark, "key string, time bigint, id bigint, value int", data)


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize("backwards", [False, True], ids=["forwards", "backwards"])
def test_segmented_timeline_matches_native_window_functions(rows, keys, backwards):
    timeline = Timeline.of(rows, keys, ORDER)
    assert timeline.has_hot_keys
    actual = (
        (timeline.reversed() if backwards else timeline)
        .running(
            sum=total("value"), min=running_min("value"), first=running_first("value")
        )
        .before(max=running_max("sum"), last=running_last("value"))
        .lagged("id", ["lag1", "lag2"])
    )

    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if backwards else F.asc, ORDER)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.sum("value").over(window).alias("sum"),
        F.min("value").over(window),
        F.first("value", True).over(window),
    ).select(
        "*",
        F.max("sum").over(preceding_window),
        F.last("value", True).over(preceding_window),
        F.lag("id", 1).over(window),
        F.lag("id", 2).over(window),
    )
    assert to_multiset(actual.rows()) == to_multiset(expected_df)


def test_lag_spans_short_and_empty_segments(rows):
    is_sampled = F.col("id") % 150 == 0
    actual_df = (
        Timeline.of(rows, [], ORDER)
        .where(is_sampled)
        .lagged("id", ["a", "b", "c"])
        .rows()
    )
    lag_columns = [
        F.lag("id", offset).over(Window.orderBy(*ORDER)) for offset in (1, 2, 3)
    ]
    assert to_multiset(actual_df) == to_multiset(
        rows.where(is_sampled).select("*", *lag_columns)
    )


def test_hot_key_with_identical_timestamps_is_split_into_segments(spark):
    is_hot = F.col("id") % 3 == 0
    skewed_df = spark.range(60_000).withColumns(
        {"key": F.when(is_hot, -1).otherwise(F.col("id") % 999), "time": F.lit(5)}
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        segment_counts_df = (
            Timeline.of(skewed_df, ["key"], ORDER).frame.groupBy("key", SEGMENT).count()
        )
    assert segment_counts_df.agg(F.max("count")).first()[0] < 60_000 / 50
    assert segment_counts_df.where("key >= 0").count() == 666


def test_keys_below_min_shard_rows_are_not_split(spark, rows):
    with changed_settings(spark, {MIN_SHARD_ROWS_SETTING: "1000"}):
        assert not Timeline.of(rows, ["key"], ORDER).has_hot_keys


def test_chained_operations_share_one_shuffle(rows):
    timeline = Timeline.of(rows, [], ORDER).running(sum=total("value"))
    plan = get_physical_plan(timeline.reversed().lagged("sum", ["next"]).rows())
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan
