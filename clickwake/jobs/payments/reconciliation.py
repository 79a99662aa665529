"""Reconcile app and provider payment records within a time tolerance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.time import SECOND_MS, add_millis
from clickwake.operators.reconcile import reconcile
from clickwake.operators.routing import union_tagged
from clickwake.plans.lineage import cached, materialize
from clickwake.sinks.tables import AppendTable, replace_table
from clickwake.sources.lines import (
    malformed,
    parse_app_payments,
    parse_provider_payments,
    filter_valid_records,
)
from clickwake.sources.tables import APP_PAYMENT_LINES, PROVIDER_PAYMENT_LINES
from clickwake.storage import create_scratch_folder
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import append_writer
from clickwake.streaming.replay import replay
from clickwake.streaming.sequences import stream_reconcile

APP, PROVIDER = SIDES = ("app", "provider")
TOLERANCE_MS = 5 * SECOND_MS

# On timestamp ties the app record comes first, because "app" sorts before "provider".
PAYMENT_ORDER = ("ts_ms", "side", "line_id")


def parse_payments(app_lines: DataFrame, provider_lines: DataFrame) -> DataFrame:
    """Parse and union both batch or streaming feeds, adding ``side`` and keeping malformed rows."""
    return union_tagged(
        {
            APP: parse_app_payments(app_lines),
            PROVIDER: parse_provider_payments(provider_lines),
        }
    )


def unify_payments(app_lines: DataFrame, provider_lines: DataFrame) -> DataFrame:
    """Return valid payments from both feeds in one schema. Accepts batch or streaming input."""
    return filter_valid_records(parse_payments(app_lines, provider_lines)).select(
        "side", "line_id", "order_id", "payment_source", "payment_status", "ts_ms"
    )


def load_payment_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw app and provider payment lines."""
    return APP_PAYMENT_LINES.load(spark, data_dir), PROVIDER_PAYMENT_LINES.load(
        spark, data_dir
    )


def unify_payment_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored payments from both feeds without matching or deduplicating them."""
    return unify_payments(*load_payment_lines(spark, data_dir))


def _reconciliation_outcome(paired_outcome: Column) -> Column:
    return (
        F.when(F.isnull("provider_ts_ms"), "app_only")
        .when(F.isnull("app_ts_ms"), "provider_only")
        .otherwise(paired_outcome)
        .alias("outcome")
    )


def reconcile_payments_by_order(
    payments: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Classify each order by whether both sides' earliest payments are within the tolerance."""
    ts_by_side = {side: F.when(F.col("side") == side, F.col("ts_ms")) for side in SIDES}
    per_order = payments.groupBy("order_id").agg(
        *(F.count(ts).alias(f"{side}_count") for side, ts in ts_by_side.items()),
        *(F.min(ts).alias(f"{side}_ts_ms") for side, ts in ts_by_side.items()),
    )
    first_ts_cols = "app_ts_ms", "provider_ts_ms"
    within_tolerance = F.greatest(*first_ts_cols) <= add_millis(
        F.least(*first_ts_cols), tolerance_ms
    )
    outcome = _reconciliation_outcome(
        F.when(within_tolerance, "matched").otherwise("too_far_apart")
    )
    return per_order.select(
        "order_id", outcome, "app_count", "provider_count", *first_ts_cols
    )


def reconcile_orders(
    spark: SparkSession,
    app_lines: str,
    provider_lines: str,
    output: str,
    tolerance_ms: int = TOLERANCE_MS,
) -> DataFrame:
    """Overwrite ``verdicts`` with one row per order and ``quarantine`` with malformed lines."""
    parsed = parse_payments(
        APP_PAYMENT_LINES.read(spark, app_lines),
        PROVIDER_PAYMENT_LINES.read(spark, provider_lines),
    )
    with cached(parsed):
        replace_table(malformed(parsed), f"{output}/quarantine")
        outcomes = reconcile_payments_by_order(
            filter_valid_records(parsed), tolerance_ms
        )
        return replace_table(outcomes, f"{output}/verdicts")


def reconcile_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as matched, too far apart, or present in only one feed."""
    input_paths = APP_PAYMENT_LINES.path_in(data_dir), PROVIDER_PAYMENT_LINES.path_in(
        data_dir
    )
    return reconcile_orders(
        spark, *input_paths, create_scratch_folder(spark, "verdicts")
    )


def classify_payment_pairs(pairs: DataFrame) -> DataFrame:
    """Flatten the payment pairs returned by ``reconcile`` and add an ``outcome`` column."""
    side_cols = {
        f"{side}_{name}": F.col(side)[name]
        for side in SIDES
        for name in ("line_id", "ts_ms")
    }
    return pairs.withColumns(side_cols).select(
        "order_id", _reconciliation_outcome(F.lit("matched")), *side_cols
    )


def payment_reconciliation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each payment's reconciliation outcome from stored lines in batch mode."""
    payments = unify_payment_feeds(spark, data_dir).select("order_id", *PAYMENT_ORDER)
    payments = materialize(payments, "payments")
    return classify_payment_pairs(
        reconcile(payments, ["order_id"], PAYMENT_ORDER, SIDES, TOLERANCE_MS)
    )


def reconcile_payments(
    spark: SparkSession,
    app_lines: str,
    provider_lines: str,
    output: str,
    state: str,
    tolerance_ms: int = TOLERANCE_MS,
    disorder_ms: int = 0,
    options: RunOptions = RunOptions(),
) -> None:
    """Append matched and unmatched payments to ``verdicts`` and malformed lines to ``quarantine``.

    A payment is reported as unmatched only after event time in *both* feeds has passed its
    tolerance window, so a stalled feed does not cause false positives.
    """
    job = StreamJob(spark, state, options)
    verdicts_table = AppendTable(spark, f"{output}/verdicts")
    parsed = {
        APP: parse_app_payments(job.read(APP_PAYMENT_LINES, app_lines)),
        PROVIDER: parse_provider_payments(
            job.read(PROVIDER_PAYMENT_LINES, provider_lines)
        ),
    }

    def prepare_payments(lines: DataFrame) -> DataFrame:
        payments = filter_valid_records(lines).select("order_id", "line_id", "ts_ms")
        return job.with_event_time(payments, disorder_ms)

    def write_batch(pairs: DataFrame, batch_id: int) -> None:
        verdicts_table.append(classify_payment_pairs(pairs), batch_id)

    all_payments = union_tagged(
        {side: prepare_payments(lines) for side, lines in parsed.items()}
    )
    outputs = stream_reconcile(
        all_payments, ["order_id"], PAYMENT_ORDER, SIDES, tolerance_ms, write_batch
    )
    quarantine_writer = append_writer(
        malformed(union_tagged(parsed)), f"{output}/quarantine"
    )
    job.run({**outputs, "quarantine": quarantine_writer})


def payment_reconciliation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds as streams and report payments as matched within 5 seconds or unmatched."""
    app_lines, provider_lines = load_payment_lines(spark, data_dir)
    # Parse here only to determine the replay order. The job reads just the raw columns.
    parsed = parse_app_payments(app_lines), parse_provider_payments(provider_lines)
    replay_inputs = (lines.select(*app_lines.columns, "ts_ms") for lines in parsed)
    output = replay(reconcile_payments, *replay_inputs, by="ts_ms")
    return AppendTable(spark, f"{output}/verdicts").read()
