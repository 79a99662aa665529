"""Deterministic shuffling of a corpus into equal-sized shards.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers. The mapping
from row number to shard and slot is arithmetic and invertible, so a data loader can find the row in
any slot without a lookup table. Use a different seed to get a new order for each epoch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import integer_divide
from clickwake.llm.frames import unused_column_name, with_struct_fields
from clickwake.llm.words import splitmix64
from clickwake.operators.timeline import Timeline, total
from clickwake.plans.skew import Census

ROWS_PER_FILE = 100_000

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers in ``[0, size)``, determined by ``seed``.

    The network's domain is rounded up to a power of four. Out-of-range results are permuted again
    until they are in range ("cycle walking", Black and Rogaway, 2002), which takes fewer than four
    steps on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_nums: np.ndarray) -> np.ndarray:
        """Map row numbers to positions, where p is slot ``p // shards`` of shard ``p % shards``."""
        return self._walk(
            row_nums, lambda values: self._network(values, self._round_keys())
        )

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map positions back to row numbers (the inverse permutation)."""
        return self._walk(
            positions, lambda values: self._network(values, self._round_keys()[::-1])
        )

    def _walk(
        self, inputs: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _round_keys(self) -> np.ndarray:
        seeds = splitmix64(np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64))
        return splitmix64(seeds + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64))

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return (right << half_bits) | left


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot``, overwriting existing columns with these names.

    Shard sizes differ by at most one row, and slots in each shard are contiguous from 0. The result
    depends only on the rows and the seed, not on their physical layout. Null ids sort first, and
    ties on id are broken by a hash of the whole row. Every row gets a unique slot, including
    duplicates and rows with null, empty or very long text. If there are fewer rows than shards,
    the trailing shards are empty.

    Numbering takes one shuffle to range-partition by id. Each range is then offset by the number
    of preceding rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # Serializing to JSON makes maps hashable and distinguishes nulls in different columns.
    digest = F.xxhash64(text_col, F.to_json(F.struct("*").dropFields(text_col)))
    packed = docs.select(
        F.col(id_col).alias("id"), digest.alias("tie"), F.struct("*").alias("row")
    )
    stats = Census.of(packed)
    counted = (
        Timeline.of(packed, [], ["id", "tie"], stats)
        .running(so_far=total(F.lit(1)))
        .rows()
    )
    permutation = FeistelPermutation(stats.n_rows, seed)

    @F.arrow_udf("bigint")
    def permute(row_nums: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_nums.to_numpy()))

    row_num_col = unused_column_name(docs)
    numbered = counted.select("row.*", (F.col("so_far") - 1).alias(row_num_col))
    position = permute(row_num_col)
    assignment = F.struct(
        F.col(row_num_col).alias("row_no"),
        (position % shards).cast("int").alias("shard"),
        integer_divide(position, F.lit(shards)).alias("slot"),
    )
    return with_struct_fields(numbered, assignment).drop(row_num_col)


def write_shards(
    assigned: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as ``shard=S/part=P`` files.

    Part P holds the slots starting at ``P * rows_per_file``, in order. Parts are written in
    parallel, so the task count is independent of the shard count. An existing ``part`` column is
    overwritten.
    """
    parts = assigned.withColumn("part", integer_divide("slot", F.lit(rows_per_file)))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)
