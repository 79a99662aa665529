"""Route and partition clicks across multiple outputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.operators import routing
from clickwake.sinks.tables import replace_table
from clickwake.sources.tables import GUEST, MONITOR, PAGE_VIEWS
from clickwake.storage import create_scratch_folder
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay


def _branch_filters() -> dict[str, Column]:
    return {
        GUEST: F.col("user_id") == GUEST,
        MONITOR: F.col("user_id") == MONITOR,
        "home": F.col("url").contains("home"),
    }


def split_views_into_branches(views: DataFrame) -> dict[str, DataFrame]:
    """Split batch or streaming views into ``guest``, ``monitor``, ``home`` and ``rest``."""
    return routing.split_by_filters(views, _branch_filters(), remainder="rest")


def split_views(
    spark: SparkSession,
    views: str,
    output: str,
    state: str | None = None,
    options: RunOptions = RunOptions(),
) -> None:
    """Write views partitioned by branch in a single pass.

    Runs as a stream if ``state`` is given, otherwise as a batch job that overwrites the output.
    """
    with_branch = partial(
        routing.tag_branches, filters=_branch_filters(), remainder="rest"
    )
    if state is None:
        replace_table(with_branch(PAGE_VIEWS.read(spark, views)), output, ["branch"])
    else:
        job = StreamJob(spark, state, options)
        job.run(
            {
                "branches": append_writer(
                    with_branch(job.read(PAGE_VIEWS, views)), output, ["branch"]
                )
            }
        )


def _read_partitioned_views(
    spark: SparkSession, output: str, partition_col: str
) -> DataFrame:
    views = spark.read.schema(f"{PAGE_VIEWS.schema}, {partition_col} string").parquet(
        output
    )
    return views.select(partition_col, "view_id", "user_id", "url", "ts_ms")


def split_by_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored view and matching branch."""
    output = create_scratch_folder(spark, "branches")
    split_views(spark, PAGE_VIEWS.path_in(data_dir), output)
    return _read_partitioned_views(spark, output, "branch")


def route_clicks(
    spark: SparkSession,
    views: str,
    output: str,
    state: str,
    accounts: Sequence[str] = (GUEST, MONITOR),
    options: RunOptions = RunOptions(),
) -> None:
    """Route views in a single pass to one partition per listed account, defaulting to ``other``."""
    job = StreamJob(spark, state, options)
    routes = {account: F.col("user_id") == account for account in accounts}
    routed = routing.route(job.read(PAGE_VIEWS, views), routes, default="other")
    job.run({"routes": append_writer(routed, output, partition_by=["route"])})


def click_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored views as a stream and return each with its assigned route."""
    return _read_partitioned_views(
        spark, replay(route_clicks, PAGE_VIEWS.load(spark, data_dir)), "route"
    )


def rebalance_views(
    spark: SparkSession, views: str, output: str, outputs: int = 4
) -> DataFrame:
    """Rewrite views into evenly sized partitions, regardless of skew in values or input files."""
    routed = routing.route_round_robin(PAGE_VIEWS.read(spark, views), outputs)
    return replace_table(routed, output, partition_by=[routing.OUTPUT_NO])


def rebalance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance stored views into four partitions and return each with its partition number."""
    output = create_scratch_folder(spark, "rebalanced")
    return rebalance_views(spark, PAGE_VIEWS.path_in(data_dir), output).drop(
        "received_ms"
    )


def shard_views(
    spark: SparkSession, views: str, output: str, key: str = "view_id", outputs: int = 3
) -> DataFrame:
    """Rewrite views partitioned by the integer SQL expression ``key`` modulo ``outputs``.

    Unlike hash partitioning, this lets readers compute a row's partition themselves.
    """
    routed = routing.route_by_modulo(
        PAGE_VIEWS.read(spark, views), F.expr(key), outputs
    )
    return replace_table(routed, output, partition_by=[routing.OUTPUT_NO])


def partition_by_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored view with its partition number, ``view_id`` modulo 3."""
    output = create_scratch_folder(spark, "sharded")
    return shard_views(spark, PAGE_VIEWS.path_in(data_dir), output).drop("received_ms")
