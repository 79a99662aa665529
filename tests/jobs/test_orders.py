import numpy as np

from clickwake.jobs.orders import clicks, risk, sql, timeouts
from clickwake.sources.tables import LOGIN_EVENTS, ORDER_EVENTS, PAGE_VIEWS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    parametrize_sql_cases,
    write_feed,
)


def event(event_id, order_id, event_type, ts_ms):
    return event_id, event_id, "ann", order_id, event_type, ts_ms


@parametrize_sql_cases(
    (clicks.order_click_join_backfill, sql.ORDER_VIEW_PAIRS),
    (clicks.order_click_join_stream, sql.ORDER_VIEW_PAIRS),
    (clicks.page_order_conversion, sql.CONVERSION_BY_PAGE),
    (timeouts.unpaid_orders, sql.UNPAID_ORDERS),
    (timeouts.order_timeout_stream, sql.ORDER_DECISIONS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_order_times_out_when_other_orders_advance_event_time_past_deadline(
    spark, live
):
    job = live(timeouts.watch_order_timeouts, ORDER_EVENTS, limit_ms=100)
    tables = timeouts.decision_tables(spark, job.output)
    create_events = [(1, "a", 1_000), (2, "b", 1_000), (3, "c", 1_099)]
    job.run(
        [
            event(event_id, order_id, "create", ts_ms)
            for event_id, order_id, ts_ms in create_events
        ]
    )
    assert tables["timeout"].read().isEmpty()
    job.run([event(4, "b", "pay", 1_099), event(5, "d", "edit", 1_100)])
    assert to_multiset(tables["paid"].read()) == to_multiset(
        [(2, "b", "ann", 1_000, "paid", 4, 1_099)]
    )
    assert to_multiset(tables["timeout"].read()) == to_multiset(
        [(1, "a", "ann", 1_000, "timeout", None, 1_100)]
    )
    assert job.remembered("attempts").keys() == {"c"}


def newton_probabilities(counts, labels):
    features = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    penalty = np.diag([0, 2, 2]) * risk.WEIGHT_PENALTY
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (p - labels) / len(p) + penalty @ weights
        hessian = features.T * (p * (1 - p)) @ features / len(p) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return p


def test_risk_matches_reference_logistic_regression(spark, data_dir):
    scored_df = risk.order_timeout_risk(spark, data_dir)
    assert_matches_sql(scored_df.drop("risk"), data_dir, sql.RISK_EXAMPLES)
    scored_pdf = scored_df.toPandas()
    expected = newton_probabilities(
        scored_pdf[list(risk.FEATURES)].values, scored_pdf.timed_out.values
    )
    np.testing.assert_allclose(scored_pdf.risk, expected, rtol=1e-3)


def test_risk_is_null_when_all_orders_have_same_label(spark, tmp_path):
    write_feed(
        ORDER_EVENTS.path_in(tmp_path), ORDER_EVENTS, [event(1, "a", "create", 5)]
    )
    for feed in (PAGE_VIEWS, LOGIN_EVENTS):
        write_feed(feed.path_in(tmp_path), feed, [])
    assert to_multiset(risk.order_timeout_risk(spark, str(tmp_path))) == to_multiset(
        [(1, True, 0, 0, None)]
    )
