"""Backfills: run a streaming job over historical data as if it were arriving live."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.search import with_rank
from clickwake.functions.time import MAX_MS, MIN_MS
from clickwake.session import (
    LOCAL_CHECKPOINT_SETTINGS,
    changed_settings,
    default_settings,
    is_local,
    get_shuffle_partitions,
)
from clickwake.storage import (
    make_folder,
    move_files,
    create_scratch_folder,
    temporary_folder,
)
from clickwake.streaming.job import RunOptions
from clickwake.streaming.state import KEY_GROUPS_SETTING

# The watermark advances only between micro-batches, so a job's state can be as large as one part.
ROWS_PER_TASK = 2_000_000

# A part touches most keys, so keys share state values. A longer history gets more key groups
# rather than larger ones, and a short one still gets enough to balance the load across tasks.
ROWS_PER_KEY_GROUP = 50_000
_KEY_GROUPS_PER_TASK = 16

# Without an isolated class loader, a restarted query reuses the code compiled for the previous run.
_RESTART_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

_PART = "replay_part"


def replay(
    job: Callable[..., None],
    *histories: DataFrame,
    by: str = "received_ms",
    parts: int | None = None,
    land: Callable[[DataFrame, str], None] | None = None,
    start_empty: bool = False,
    **settings,
) -> str:
    """Replay tables through a job, ordered by one column, and return the job's output folder.

    The history is split into parts of roughly equal size in a single pass. After each part lands,
    the job processes the available input and stops, so the next run resumes from its checkpoint.
    The last run drains the job, and then the staged copy of the history is deleted.

    Args:
        job: Called as ``job(spark, *input_folders, output, state, options=..., **settings)``.
        histories: One table per job input.
        by: The column to replay by. Rows with equal values stay in one part.
        parts: Number of parts. By default at least two, and enough to respect ``ROWS_PER_TASK``.
        land: Writes a part to an input folder, for jobs that do not read Parquet.
        start_empty: Start the job once before any input exists.
    """
    spark = histories[0].sparkSession
    work_dir = create_scratch_folder(spark, job.__name__)
    output_dir = f"{work_dir}/output"
    state_dir = f"{work_dir}/state"
    values = reduce(DataFrame.union, (history.select(by) for history in histories))
    n_rows = values.count()
    boundaries = _compute_part_boundaries(values, by, n_rows, parts)

    with temporary_folder(spark, "replay") as staging_dir, _replay_settings(
        spark, work_dir, n_rows
    ):
        input_dirs = [
            make_folder(spark, f"{staging_dir}/input-{n}")
            for n in range(len(histories))
        ]
        for history, input_dir in zip(histories, input_dirs):
            numbered = with_rank(
                history, _PART, F.coalesce(by, F.lit(MIN_MS)), boundaries
            )
            numbered.write.partitionBy(_PART).parquet(f"{input_dir}-parts")

        if start_empty:
            job(
                spark,
                *input_dirs,
                output_dir,
                state_dir,
                options=RunOptions(),
                **settings,
            )
        for part_number in range(1, len(boundaries) + 1):
            for history, input_dir in zip(histories, input_dirs):
                part_dir = make_folder(
                    spark, f"{input_dir}-parts/{_PART}={part_number}"
                )
                if land:
                    land(spark.read.schema(history.schema).parquet(part_dir), input_dir)
                elif not move_files(spark, f"{part_dir}/*.parquet", input_dir):
                    history.limit(0).write.mode("append").parquet(input_dir)
            options = RunOptions(drain=part_number == len(boundaries))
            job(spark, *input_dirs, output_dir, state_dir, options=options, **settings)
    return output_dir


def _compute_part_boundaries(
    values: DataFrame, by: str, n_rows: int, parts: int | None
) -> list[int]:
    if parts is None:
        rows_per_part = ROWS_PER_TASK * get_shuffle_partitions(values.sparkSession)
        parts = max(2, math.ceil(n_rows / rows_per_part))
    fractions = [part / parts for part in range(1, parts)]
    quantiles = (
        fractions
        and values.agg(F.percentile_approx(by, fractions, 100 * parts)).first()[0]
    )
    return sorted(
        {MIN_MS, *(min(quantile + 1, MAX_MS) for quantile in quantiles or ())}
    )


@contextmanager
def _replay_settings(spark: SparkSession, work: str, n_rows: int) -> Iterator[None]:
    """Apply settings that suit a replay's disposable state but that live jobs should not assume."""
    n_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        # Each partition has its own state store, and one machine gains nothing from more of them.
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    checkpoint_settings = LOCAL_CHECKPOINT_SETTINGS if work.startswith("file:") else {}
    n_groups = max(
        _KEY_GROUPS_PER_TASK * n_partitions, math.ceil(n_rows / ROWS_PER_KEY_GROUP)
    )
    key_group_settings = {KEY_GROUPS_SETTING: str(n_groups)}
    with (
        changed_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}),
        default_settings(
            spark, _RESTART_SETTINGS | checkpoint_settings | key_group_settings
        ),
    ):
        yield
