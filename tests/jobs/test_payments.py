from clickwake.jobs.payments import reconciliation, settlement, sql
from clickwake.sinks.tables import AppendTable
from clickwake.sources.tables import APP_PAYMENT_LINES, PROVIDER_PAYMENT_LINES
from tests.support import assert_matches_sql, to_multiset, parametrize_sql_cases


@parametrize_sql_cases(
    (reconciliation.unify_payment_feeds, sql.UNIFIED_PAYMENTS),
    (reconciliation.reconcile_by_order, sql.ORDER_RECONCILIATION),
    (reconciliation.payment_reconciliation_backfill, sql.PAYMENT_RECONCILIATION),
    (reconciliation.payment_reconciliation_stream, sql.PAYMENT_RECONCILIATION),
    (settlement.order_settlement_audit, sql.SETTLEMENT_RECONCILIATION),
    (settlement.order_payment_history_backfill, sql.EVENT_PAYMENT_PAIRS),
    (settlement.order_payment_history_stream, sql.EVENT_PAYMENT_PAIRS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_stalled_feed_does_not_cause_false_mismatches(spark, live):
    # Synthetic payments; the last line is intentionally truncated.
    job = live(
        reconciliation.reconcile_payments, APP_PAYMENT_LINES, PROVIDER_PAYMENT_LINES
    )
    verdicts_table = AppendTable(spark, f"{job.output}/verdicts")
    app_lines = [(1, 1, "a app 1000"), (2, 2, "b app 1000"), (3, 3, "z app 90000")]
    job.run(app_lines, [(1, 1, "y gate success 2000")])
    assert verdicts_table.read().isEmpty()
    job.run(
        [],
        [
            (2, 2, "a gate success 6000"),
            (3, 3, "x gate success 6001"),
            (4, 4, "b gate"),
        ],
    )
    assert to_multiset(verdicts_table.read()) == to_multiset(
        [("a", "matched", 1, 1_000, 2, 6_000), ("b", "app_only", 2, 1_000, None, None)]
    )
    assert job.remembered("verdicts").keys() == {"y"}
    quarantine_df = spark.read.parquet(f"{job.output}/quarantine")
    assert to_multiset(quarantine_df) == to_multiset(
        [("provider", 4, 4, "b gate", "too_few_fields")]
    )


def test_reconciles_payments_when_feeds_alternate_across_restarts(spark, live):
    # Synthetic payments.
    job = live(
        reconciliation.reconcile_payments, APP_PAYMENT_LINES, PROVIDER_PAYMENT_LINES
    )
    job.run([(1, 1, "a app 1000"), (2, 2, "b app 61000")], [])
    job.run([], [(1, 1, "a gate success 1500"), (2, 2, "b gate success 61500")])
    verdicts_df = AppendTable(spark, f"{job.output}/verdicts").read()
    assert to_multiset(verdicts_df) == to_multiset(
        [("a", "matched", 1, 1_000, 1, 1_500)]
    )
