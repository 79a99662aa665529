"""Result tables in plain Parquet.

A stream writes each micro-batch to a folder ``version=<batch id>``. If Spark retries a batch after
a failure, it overwrites the same folder, so writes are idempotent. Readers only see committed
versions.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwake.plans.skew import join_with_aggregate
from clickwake.storage import ManagedFolders, glob_paths

_VERSION = "version"


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table and return it, read back from storage."""
    return _overwrite(df, path, partition_by, "static")


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the whole table."""
    return _overwrite(df, path, partition_by, "dynamic")


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class VersionedTable:
    """Base class for append, snapshot and upsert tables, which store one folder per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own = ManagedFolders(spark)
        self._schema: StructType | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """Return committed versions in ascending order, optionally only those below ``before``."""
        markers = glob_paths(self.spark, f"{self._folder('*')}/_SUCCESS")
        committed = sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [version for version in committed if before is None or version < before]

    def is_missing(self) -> bool:
        """Return whether the table has no committed versions."""
        return not self.versions()

    def written_by(self, version: int) -> DataFrame:
        """Return the rows in one version's folder."""
        return self._scan([version]).drop(_VERSION)

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{_VERSION}={version}"

    def _write(self, df: DataFrame, version: int) -> None:
        is_first_write = self._schema is None
        if is_first_write and version < max(self.versions(), default=version):
            raise FileExistsError(
                f"{self.path} is ahead of this job. Was its state folder reset?"
            )
        marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
        df.write.mode("overwrite").option(marker_option, "true").parquet(
            self._folder(version)
        )
        self._schema = df.schema

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.parquet(*map(self._folder, versions))

    def _retire(self, versions: Sequence[int]) -> None:
        for version in versions:
            self._own.release(self._folder(version))


class AppendTable(VersionedTable):
    """An append-only table, read as the union of all its versions."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows. Writing the same version again overwrites it."""
        self._write(df, version)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._scan(self.versions()).drop(_VERSION)


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot. Intended for small datasets.

    Expired snapshots are deleted only by the process that wrote them. Those left by other processes
    are never read again and can be deleted manually.
    """

    # Retain the latest version, the previous one for batch retries, and one more for slow readers.
    _KEPT = 3

    def write(self, df: DataFrame, version: int) -> None:
        """Write a new snapshot and expire old ones."""
        self._own.claim(self._folder(version))
        self._write(df, version)
        self._retire(self.versions()[: -self._KEPT])

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._scan(self.versions()[-1:]).drop(_VERSION)

    def read_before(self, version: int) -> DataFrame | None:
        """Return the latest snapshot before ``version``, or None if there is none."""
        prior_versions = self.versions(before=version)
        return self.written_by(prior_versions[-1]) if prior_versions else None


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, in which a version stores only changed rows.

    Every ``COMPACT_EVERY`` versions, the table is compacted into a full snapshot, which bounds how
    many versions a read must merge. Old versions are deleted as in :class:`SnapshotTable`.
    """

    COMPACT_EVERY = 16

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows, which must be unique by key. ``version`` defaults to the next version."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        active_versions = self._current(before=version)
        if active_versions and self._generation(active_versions[0]) != self._generation(
            version
        ):
            updates_df = df.withColumn(_VERSION, F.lit(version))
            df = self._latest(self._scan(active_versions).unionByName(updates_df))
            self._retire(self.versions(before=active_versions[0]))
        self._own.claim(self._folder(version))
        self._write(df, version)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with a new full snapshot."""
        generation = self._generation(max(self.versions(), default=-1)) + 1
        self._write(df, generation * self.COMPACT_EVERY)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self._current())

    def read_before(
        self, version: int, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table as it was before ``version``, or None if there is no earlier version.

        If given, ``among`` filters the result with a semi join. Its columns must be key columns.
        """
        active_versions = self._current(before=version)
        return self._merged(active_versions, among) if active_versions else None

    def _merged(
        self, versions: Sequence[int], among: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(versions)
        if among is not None:
            df = join_with_aggregate(
                df, among.distinct(), among.columns, "semi"
            ).select(*df.columns)
        return self._latest(df) if len(versions) > 1 else df.drop(_VERSION)

    def _generation(self, version: int) -> int:
        return version // self.COMPACT_EVERY

    def _current(self, before: int | None = None) -> list[int]:
        versions = self.versions(before)
        return [
            v for v in versions if self._generation(v) == self._generation(versions[-1])
        ]

    def _latest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != _VERSION]
        values = F.struct(*(name for name in columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            F.max_by(values, _VERSION).alias("_values")
        )
        return latest_df.select(*self.keys, "_values.*").select(*columns)
