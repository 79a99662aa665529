"""Compare operators that depend on all preceding rows with per-key Python reference implementations."""

import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from clickwake.operators.reconcile import reconcile
from clickwake.operators.state_machines import run_state_machines
from clickwake.operators.timers import periodic_totals
from clickwake.session import changed_settings
from tests.support import to_multiset, frame

SCHEMA = "key string, time bigint, side string, id bigint"
TRANSITIONS = [
    ("parity", "initial", "l", "odd"),
    ("parity", "initial", "r", "initial"),
    ("parity", "odd", "l", "initial"),
    ("parity", "odd", "r", "matched"),
    ("twice", "initial", "r", "once"),
    ("twice", "once", "r", "matched"),
    ("twice", "once", "l", "terminal"),
]


@pytest.fixture(autouse=True)
def tiny_arrow_batches(spark):
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def events(span):
    rng = random.Random(span)
    keys = ["hot"] * 9 + ["warm"] * 4 + list("abc")
    return [
        (rng.choice(keys), rng.randrange(-span, span), rng.choice("lr"), row_id)
        for row_id in range(900)
    ]


def group_by_key(rows):
    return ((key, list(group)) for key, group in groupby(sorted(rows), itemgetter(0)))


@pytest.mark.parametrize("span", [20, 300, 9_000], ids=["dense", "mixed", "sparse"])
def test_periodic_totals_match_reference(spark, span):
    expected = []
    for key, rows in group_by_key(events(span)):
        report_time = -span - 1
        for _, time, *_ in rows:
            if time > report_time:
                report_time = time + 10
                expected.append(
                    (key, report_time, sum(row[1] <= report_time for row in rows))
                )
    counts_df = frame(spark, SCHEMA, events(span)).withColumn("count", F.lit(1))
    assert to_multiset(
        periodic_totals(counts_df, ["key"], ["time", "id"], 10)
    ) == to_multiset(expected)


@pytest.mark.parametrize("span", [300, 3_000], ids=["dense", "sparse"])
def test_reconcile_matches_reference(spark, span):
    expected = []
    for _, rows in group_by_key(events(span)):
        pending = {}
        for _, time, side, row_id in [*rows, (None, span + 99, "end", None)]:
            for expired_side in [
                pending_side
                for pending_side, (since, _) in pending.items()
                if time - since > 5
            ]:
                expected.append({expired_side: pending.pop(expired_side)[1]})
            other_side = "l" if side == "r" else "r"
            if other_side in pending:
                expected.append({side: row_id, other_side: pending.pop(other_side)[1]})
            else:
                pending[side] = time, row_id
    events_df = frame(spark, SCHEMA, events(span))
    reconciled_df = reconcile(
        events_df, ["key"], ["time", "side", "id"], ("l", "r"), tolerance_ms=5
    )
    assert to_multiset(reconciled_df.select("l.id", "r.id")) == to_multiset(
        (e.get("l"), e.get("r")) for e in expected
    )


def compute_acceptances(spark, transitions, **kwargs):
    schema = "machine string, from_state string, side string, to_state string"
    transitions_df = frame(spark, schema, transitions)
    events_df = frame(spark, SCHEMA, events(50))
    return run_state_machines(
        events_df, ["key"], ["time", "side", "id"], "side", transitions_df, **kwargs
    )


@pytest.mark.parametrize(
    "max_transitions", [7, 4, 1], ids=["one pass", "by machine", "oversized"]
)
def test_state_machines_match_reference(spark, max_transitions):
    transition_map = {
        tuple(transition_key): next_state for *transition_key, next_state in TRANSITIONS
    }
    expected = []
    for machine in ("parity", "twice"):
        for _, rows in group_by_key(events(50)):
            state = "initial"
            for *_, side, row_id in rows:
                next_state = transition_map.get((machine, state, side), "terminal")
                if next_state == "matched":
                    expected.append((machine, row_id, state))
                else:
                    state = "initial" if next_state == "terminal" else next_state
    actual_df = compute_acceptances(spark, TRANSITIONS, max_transitions=max_transitions)
    assert to_multiset(actual_df.select("machine", "id", "from_state")) == to_multiset(
        expected
    )


def test_empty_transition_table_produces_no_matches(spark):
    assert compute_acceptances(spark, []).isEmpty()
