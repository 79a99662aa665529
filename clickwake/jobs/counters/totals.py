"""Per-counter running sum, minimum and maximum, in batch and streaming modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.columns import all_not_null
from clickwake.operators.running import running_extreme_rows, running_sums
from clickwake.sinks.tables import UpsertTable
from clickwake.sources.tables import COUNTER_UPDATES, UPDATE_ARRIVAL_ORDER
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import upsert_writer
from clickwake.streaming.replay import replay


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.where(all_not_null("counter_key", "amount"))


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's running total at every update, accumulated in arrival order."""
    updates = _filter_valid_updates(COUNTER_UPDATES.load(spark, data_dir))
    sum_exprs = {"running_total": F.col("amount")}
    return running_sums(updates, ["counter_key"], UPDATE_ARRIVAL_ORDER, sum_exprs).drop(
        "received_ms"
    )


def running_min_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with the counter's minimum and maximum amount as of each update."""
    updates = _filter_valid_updates(COUNTER_UPDATES.load(spark, data_dir))
    min_max_cols = [
        F.col(f"{prefix}_row.{name}").alias(f"{prefix}_{name}")
        for prefix in ("min", "max")
        for name in ("update_id", "received_ms", "amount")
    ]
    extremes = running_extreme_rows(
        updates, ["counter_key"], UPDATE_ARRIVAL_ORDER, "amount"
    )
    return extremes.select("update_id", "counter_key", *min_max_cols)


def track_counter_totals(
    spark: SparkSession,
    updates: str,
    output: str,
    state: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert each counter's total, minimum and maximum amount into the output table."""
    job = StreamJob(spark, state, options)
    totals = (
        _filter_valid_updates(job.read(COUNTER_UPDATES, updates))
        .groupBy("counter_key")
        .agg(
            F.sum("amount").alias("total"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    job.run({"totals": upsert_writer(totals, output, ["counter_key"])})


def counter_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay updates and return each counter's final total, minimum and maximum amount."""
    output = replay(track_counter_totals, COUNTER_UPDATES.load(spark, data_dir))
    return UpsertTable(spark, output, ["counter_key"]).read()
