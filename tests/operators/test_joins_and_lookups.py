import random

import pytest
from pyspark.sql import functions as F
from clickwake.operators.lookups import count_events_in_range, join_version_as_of
from clickwake.plans.skew import Salting, find_hot_keys, join_with_aggregate
from clickwake.session import changed_settings
from tests.support import to_multiset, frame, get_physical_plan

TIME_COLUMNS = ("left_ms", "right_ms")


def make_random_rows(hot_key):
    rng = random.Random(hot_key)
    keys = [hot_key] * 6 + ["x", "y", None]
    return [
        (rng.choice(keys), rng.randrange(-200, 200), row_id) for row_id in range(400)
    ]


LEFT = make_random_rows("x")
RIGHT = make_random_rows("y")
SAME_KEY_PAIRS = [
    (left, right)
    for left in LEFT
    for right in RIGHT
    if left[0] is not None and left[0] == right[0]
]


@pytest.fixture(scope="module")
def sides(spark):
    return (
        frame(spark, "key string, left_ms bigint, left_id bigint", LEFT),
        frame(spark, "key string, right_ms bigint, right_id bigint", RIGHT),
    )


@pytest.fixture(scope="module")
def salting(sides):
    return Salting.of(*(find_hot_keys(df, ["key"]) for df in sides))


def collect_id_pairs(joined_df):
    return to_multiset(joined_df.select("left_id", "right_id"))


def test_join_with_aggregate_uses_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(20_000).withColumn("key", F.least("id", F.lit(100)))
    with changed_settings(spark, skew_join_conf):
        joined_df = join_with_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key", "left"
        )
        assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_count_events_in_range_matches_brute_force(sides):
    counts_df = count_events_in_range(
        *sides, ["key"], TIME_COLUMNS, (-5, 10), {"even": F.col("right_id") % 2 == 0}
    )
    deltas_by_row = {row: [] for row in LEFT}
    for left, right in SAME_KEY_PAIRS:
        if right[2] % 2 == 0:
            deltas_by_row[left].append(right[1] - left[1])
    expected = [
        (
            *row,
            sum(-5 <= delta_ms <= 10 for delta_ms in deltas),
            sum(delta_ms < -5 for delta_ms in deltas),
        )
        for row, deltas in deltas_by_row.items()
    ]
    assert to_multiset(counts_df.drop("latest_event_ms")) == to_multiset(expected)


@pytest.mark.parametrize(
    "starts", [[], [-50, 0, 1, 77]], ids=["no versions", "versions"]
)
@pytest.mark.parametrize("max_broadcast", [4, 3], ids=["broadcast", "sorted in"])
def test_as_of_join_selects_latest_effective_version(
    spark, sides, starts, max_broadcast
):
    versions_df = frame(
        spark, "since bigint, name string", [(start, f"v{start}") for start in starts]
    )
    joined_df = join_version_as_of(
        sides[0], ["left_ms", "left_id"], versions_df, "since", max_broadcast
    )
    latest_starts = [
        max((start for start in starts if start <= row[1]), default=None)
        for row in LEFT
    ]
    names = [None if start is None else f"v{start}" for start in latest_starts]
    assert to_multiset(joined_df) == to_multiset(
        (*row, *version) for row, *version in zip(LEFT, latest_starts, names)
    )
