from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickwake.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert sorted(positions) == list(indices) == list(permutation.numbers(positions))


def test_permutation_is_uncorrelated_depends_on_seed_and_handles_large_sizes():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).positions(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, positions_a, np.roll(positions_a, 1), positions_b]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05
    large_permutation = FeistelPermutation(10**15)
    assert (
        large_permutation.numbers(large_permutation.positions(indices)) == indices
    ).all()
    with pytest.raises(ValueError):
        FeistelPermutation(5).positions(np.array([5]))


def test_shard_assignment_matches_permutation_regardless_of_partitioning(spark):
    ids = [i**2 - 500 for i in range(1003)]
    docs = documents(spark, [(doc_id, "same") for doc_id in ids])
    positions = (
        FeistelPermutation(len(ids), seed=3).positions(np.arange(len(ids))).tolist()
    )
    expected = [
        (ids[i], i, position % 16, position // 16)
        for i, position in enumerate(positions)
    ]
    for input_df in (docs, docs.repartition(7)):
        sharded_df = assign_shards(input_df, 16, seed=3)
        assert "SinglePartition" not in get_physical_plan(sharded_df)
        assert to_multiset(sharded_df.drop("text")) == to_multiset(expected)


def test_shard_assignment_is_deterministic_for_rows_differing_only_in_extra_columns(
    spark,
):
    rows = [(1, "same", f"site{i}") for i in range(20)]
    schema = "doc_id bigint, text string, source string"
    forward_df, reversed_df = (
        documents(spark, ordered_rows, schema) for ordered_rows in (rows, rows[::-1])
    )
    assert to_multiset(assign_shards(forward_df, 4)) == to_multiset(
        assign_shards(reversed_df, 4)
    )


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [(None, None), (1, ""), (2, "x" * 2_000_000), *[(3, "copy")] * 100]
    rows += [(None, str(i)) for i in range(200)]
    sharded_rows = assign_shards(documents(spark, rows), 4).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert sorted(row.slot * 4 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )


def test_write_shards_writes_part_files_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, map(str, range(25))), 2)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=5)
    [part_file] = (tmp_path / "shards" / "shard=0" / "part=2").glob("*.parquet")
    assert pq.ParquetFile(part_file).read()["slot"].to_pylist() == [10, 11, 12]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select(sharded_df.columns)) == to_multiset(sharded_df)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = documents(spark, ["a", None])
    operator = partial(assign_shards, shards=16)
    corpora.assert_passes_columns_through(operator, docs)
    corpora.assert_handles_empty_input(operator, docs)
