"""Data skew handling: detect hot keys and distribute their rows across tasks.

A fixed-size sample determines only how rows are *partitioned*. It never affects results.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.search import with_rank
from clickwake.functions.time import MIN_MS
from clickwake.plans.lineage import collect_as_local_relation
from clickwake.session import get_shuffle_partitions

# A shard is the portion of a single key's rows that one task should process. Using several shards
# per shuffle partition keeps partitions balanced under hash partitioning.
SHARDS_PER_PARTITION = 4
MAX_SHARDS = 16_384
SAMPLES_PER_SHARD = 32

# Splitting a key launches a few small jobs, which is not worth the overhead below this row count.
MIN_SHARD_ROWS_SETTING = "spark.clickwake.minRowsPerShare"
MIN_ROWS_PER_SHARD = 25_000

SEGMENT = "_segment"
SALT = "_salt"

# Maps each hot key's hash to its shard count.
HotKeys = Mapping[int, int]


def get_min_rows_per_shard(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting."""
    return int(spark.conf.get(MIN_SHARD_ROWS_SETTING, str(MIN_ROWS_PER_SHARD)))


def _total_shard_count(spark: SparkSession, n_rows: int, min_share: int) -> int:
    n_shards = min(SHARDS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SHARDS)
    return min(n_shards, n_rows // max(min_share, SAMPLES_PER_SHARD))


@dataclass(frozen=True)
class Census:
    """A DataFrame's total row count, and a known ``fraction`` of its rows to sample from."""

    rows: DataFrame
    n_rows: int
    fraction: float = 1.0

    @classmethod
    def of(cls, df: DataFrame) -> "Census":
        """Count a DataFrame's rows. Each subsequent sample rescans the DataFrame."""
        return cls(df, df.count())

    def reusable(self) -> "Census":
        """Eagerly collect the largest sample, so that later samples do not rescan the input."""
        fraction = self._fraction(min_share=0)
        return (
            Census(collect_as_local_relation(self.sample(0)), self.n_rows, fraction)
            if fraction
            else self
        )

    def sample(self, min_share: int) -> DataFrame | None:
        """Sample ``SAMPLES_PER_SHARD`` rows per shard, or return None for fewer than two shards."""
        fraction = self._fraction(min_share)
        return (
            self.rows.sample(fraction=fraction / self.fraction, seed=0)
            if fraction
            else None
        )

    def _fraction(self, min_share: int) -> float:
        n_shards = _total_shard_count(self.rows.sparkSession, self.n_rows, min_share)
        return n_shards * SAMPLES_PER_SHARD / self.n_rows if n_shards > 1 else 0


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def segment_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    census: Census | None = None,
) -> tuple[DataFrame, Column | None]:
    """Add a ``SEGMENT`` ID that splits each hot key's rows into contiguous ranges.

    The ID increases with ``order`` and is constant for keys that fit in one task. Split points are
    sampled from all sort columns, so they can also split rows with the same timestamp. There are
    at most ``MAX_SHARDS`` split points. Also returns a predicate that matches hot keys, or None if
    no key is hot.
    """
    sort_cols = {
        "_key": _key_hash(keys).alias("_key"),
        **{name: F.col(name) for name in order},
    }
    min_shard_rows = get_min_rows_per_shard(df.sparkSession) if keys else 0
    sample_df = (census or Census.of(df)).sample(min_shard_rows)
    sort_key = F.struct(*sort_cols.values()).alias("position")
    split_points = (
        [] if sample_df is None else _compute_split_points(sample_df.select(sort_key))
    )
    if not split_points:
        return df.withColumn(SEGMENT, F.lit(0)), None

    is_hot = is_hot_key(keys, {point["_key"] for point in split_points})
    prefix = _distinguishing_prefix(split_points, order)
    if len(prefix) == 1:
        search_key = sort_cols[prefix[0]]
        bounds = [point[prefix[0]] for point in split_points]
    else:
        search_key = F.struct(*(sort_cols[name] for name in prefix))
        bounds = split_points
    return with_rank(df, SEGMENT, F.when(is_hot, search_key), bounds), is_hot


def _compute_split_points(sample_df: DataFrame) -> list[dict]:
    """Sort the bounded sample in one task, and split wherever a single key fills a whole shard."""

    def is_split_point(candidate: Column, index: Column) -> Column:
        previous_bound = F.get("sample", index - SAMPLES_PER_SHARD)
        return (index % SAMPLES_PER_SHARD == 0) & (
            previous_bound["_key"] == candidate["_key"]
        )

    split_points = F.slice(F.filter("sample", is_split_point), 1, MAX_SHARDS)
    sorted_df = sample_df.agg(F.sort_array(F.collect_list("position")).alias("sample"))
    return json.loads(
        sorted_df.select(
            F.to_json(split_points, {"ignoreNullFields": "false"})
        ).first()[0]
    )


def _distinguishing_prefix(split_points: list[dict], order: Sequence[str]) -> list[str]:
    """Return the sort key prefix that distinguishes all split points, often just the timestamp."""
    prefix = ["_key"] if split_points[0]["_key"] != split_points[-1]["_key"] else []
    for name in order:
        prefix.append(name)
        if all(
            any(a[col] != b[col] for col in prefix) for a, b in pairwise(split_points)
        ):
            break
    return prefix


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_share: int = 0) -> HotKeys:
    """Find the keys with enough rows to fill at least two shards, based on a sample."""
    sample_df = Census.of(df.select(_key_hash(keys).alias("key_hash"))).sample(
        min_share
    )
    if sample_df is None:
        return {}
    n_shards = F.floor(F.count("*") / SAMPLES_PER_SHARD).alias("shares")
    return dict(
        sample_df.groupBy("key_hash")
        .agg(n_shards)
        .where("shares >= 2")
        .take(MAX_SHARDS)
    )


def is_hot_key(keys: Sequence[str], key_hashes: Collection[int]) -> Column:
    """Return a predicate that matches the keys found by :func:`find_hot_keys`."""
    return _key_hash(keys).isin(sorted(key_hashes))


def shard_count_for_key(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return the shard count for a row's key, which is 1 unless the key is hot."""
    if not hot_keys:
        return F.lit(1)
    shards_by_hash = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(
        is_hot_key(keys, hot_keys), shards_by_hash[_key_hash(keys)]
    ).otherwise(1)


def join_with_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join with an aggregate grouped by the join keys, keeping skew join optimization available.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle.
    The aggregate is already partitioned by the join keys, so a rebalance hint forces that shuffle.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


@dataclass(frozen=True)
class Salting:
    """Salts the hot keys of an inner join. Streams need this, as adaptive execution is batch-only.

    On the skewed side, each row of a hot key is assigned one of several salts. On the other side,
    the key's rows are replicated once per salt, so every pair still matches exactly once. In a
    time-bucketed join, the ``earlier`` salting applies to buckets before ``from_ms``.
    """

    left: HotKeys
    right: HotKeys
    from_ms: int = MIN_MS
    earlier: "Salting | None" = None

    @classmethod
    def of(cls, left: HotKeys, right: HotKeys) -> "Salting":
        """Salt each hot key on the side where it has more shards."""
        return cls(
            {
                key: n_shards
                for key, n_shards in left.items()
                if n_shards >= right.get(key, 0)
            },
            {
                key: n_shards
                for key, n_shards in right.items()
                if n_shards > left.get(key, 0)
            },
        )

    def apply(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        bucket_col: str | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Add the ``SALT`` column to both sides. Callers must include it in the join keys."""
        if self is NO_SALTING:
            return left.withColumn(SALT, F.lit(0)), right.withColumn(SALT, F.lit(0))
        left_shards, right_shards = self._share_counts(keys, bucket_col)
        return _add_salt(left, left_shards, right_shards), _add_salt(
            right, right_shards, left_shards
        )

    def _share_counts(
        self, keys: Sequence[str], bucket_col: str | None
    ) -> list[Column]:
        counts = [
            shard_count_for_key(keys, hot_keys) for hot_keys in (self.left, self.right)
        ]
        if self.earlier is None:
            return counts
        pairs = zip(counts, self.earlier._share_counts(keys, bucket_col))
        return [
            F.when(F.col(bucket_col) >= self.from_ms, new).otherwise(old)
            for new, old in pairs
        ]


NO_SALTING = Salting({}, {})


def _add_salt(df: DataFrame, n_salts: Column, n_replicas: Column) -> DataFrame:
    salt = F.pmod(F.hash(*df.columns), n_salts)
    return df.withColumn(SALT, F.explode(F.sequence(salt, salt + n_replicas - 1)))
