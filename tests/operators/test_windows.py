import pytest
from pyspark.sql import functions as F

from clickwake.functions.time import MAX_MS, MIN_MS
from clickwake.operators.ranking import window_top_n
from clickwake.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    find_heavy_hitters,
)
from clickwake.operators.windows import (
    Windows,
    early_window_counts,
    window_counts,
    count_window_visitors,
)
from tests.support import to_multiset, frame, get_physical_plan


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (10, 5), (10, 3), (1, 1)])
def test_assigns_rows_to_all_containing_windows(spark, size, slide):
    timestamps = range(-12, 13)
    windowed_df = Windows(size, slide).assign(
        frame(spark, "ts_ms bigint", [*timestamps, None])
    )
    window_starts = range(-30, 30, slide)
    expected = [
        (ts, start)
        for ts in timestamps
        for start in window_starts
        if 0 <= ts - start < size
    ]
    assert to_multiset(windowed_df) == to_multiset(expected)


def test_min_and_max_timestamps_do_not_overflow(spark):
    boundary_df = frame(spark, "ts_ms bigint", [MIN_MS, MAX_MS])
    assert to_multiset(
        window_counts(boundary_df, Windows.tumbling(10), []).select("view_count")
    ) == {(1,): 2}


def test_rejects_slide_larger_than_window_size():
    with pytest.raises(ValueError):
        Windows(5, 10)


def test_counts_views_and_distinct_visitors_per_window(spark):
    views_df = frame(
        spark,
        "user_id string, ts_ms bigint",
        [(user_id, 1) for user_id in [*"aaabbcd", None]],
    )
    assert to_multiset(
        count_window_visitors(views_df, Windows.tumbling(10))
    ) == to_multiset([(0, 10, 7, 4, 1, 1.75)])


def test_top_n_applies_partial_limit_before_shuffle(spark):
    views_df = spark.range(100).selectExpr("id % 7 AS url", "id AS ts_ms")
    plan = get_physical_plan(
        window_top_n(window_counts(views_df, Windows(10, 5), ["url"]), "url", 2)
    )
    assert "row_number(), 2, Partial" in plan


def test_distinct_estimate_is_accurate_at_high_cardinality_and_counts_empty_strings(
    spark,
):
    estimate = estimate_distinct_count(distinct_sketch("id"))
    assert spark.range(300_000).agg(estimate).first()[0] == pytest.approx(
        300_000, rel=0.03
    )
    assert frame(spark, "id string", ["", "a", None]).agg(estimate).first()[0] == 2


@pytest.mark.parametrize("position", ["id", "199999 - id", "id * 7919 % 200000"])
def test_heavy_hitter_error_bounds_hold_for_long_tailed_data_in_any_order(
    spark, position
):
    position_col = F.expr(position)
    item_col = (
        F.when(position_col < 2_000, -1)
        .when(position_col < 2_999, -2)
        .otherwise(position_col)
    )
    df = spark.range(0, 200_000, numPartitions=5).select(item_col.alias("item"))
    [(total, heavy_hitter, estimate)] = find_heavy_hitters(
        df, [], "item", min_share=0.01
    ).collect()
    assert (total, heavy_hitter) == (200_000, -1)
    assert estimate == pytest.approx(2_000, abs=500)


def test_early_counts_are_aggregated_before_exploding_ticks(spark):
    df = frame(spark, "ts_ms bigint", [0, 1, 4, 9])
    early_counts_df = early_window_counts(df, Windows.tumbling(10), [], tick_ms=4)
    assert "HashAggregate" in get_physical_plan(early_counts_df).split("Generate")[1]
    assert to_multiset(early_counts_df.select("tick_ms", "view_count")) == to_multiset(
        [(0, 1), (4, 3), (8, 3), (9, 4)]
    )
