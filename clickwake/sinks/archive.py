"""A rolling archive of UTF-8 text files, partitioned by time bucket."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.text import replace_line_breaks
from clickwake.plans.lineage import create_local_relation
from clickwake.storage import glob_paths

BUCKET = "bucket_start_ms"
GIB = 1 << 30


@dataclass(frozen=True)
class TextArchive:
    """Text files under ``bucket_start_ms=<time>/version=<batch id>``, visible only once committed.

    Files roll over after each micro-batch, or earlier on reaching the line or byte limit.
    """

    path: str
    max_file_lines: int = 10_000_000
    max_file_bytes: int = GIB

    def append(self, df: DataFrame, version: int) -> None:
        """Archive rows of ``bucket_start_ms`` and ``line``. Rewriting a version overwrites it."""
        max_line_bytes = df.agg(F.max(F.octet_length("line"))).first()[0] or 0
        lines_per_file = max(
            1, min(self.max_file_lines, self.max_file_bytes // (max_line_bytes + 1))
        )
        (
            df.select(
                BUCKET, F.lit(version).alias("version"), replace_line_breaks("line")
            )
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=lines_per_file)
            .partitionBy(BUCKET, "version")
            .text(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return every archived line with its bucket."""
        if not glob_paths(spark, f"{self.path}/{BUCKET}=*"):
            return create_local_relation(spark, [], f"{BUCKET} bigint, line string")
        schema = f"line string, {BUCKET} bigint, version bigint"
        return (
            spark.read.schema(schema)
            .format("text")
            .load(self.path)
            .select(BUCKET, "line")
        )
