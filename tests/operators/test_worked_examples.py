"""Check error-prone operator semantics against small, hand-computed examples."""

from pyspark.sql import functions as F

from clickwake.operators import lateness, patterns, routing, running
from tests.support import to_multiset, frame


def make_numbered_rows(spark, schema, values):
    """Build a single-key DataFrame with rows numbered from 1 in input order."""
    rows = [("k", row_number, value) for row_number, value in enumerate(values, 1)]
    return frame(spark, f"key string, n int, {schema}", rows)


def kind(name):
    return F.col("kind") == name


def test_adjacent_matches_can_overlap_but_do_not_span_nulls(spark):
    df = make_numbered_rows(spark, "kind string", [*"xxxx", None, *"xx"])
    matches_df = patterns.match_adjacent(
        df, ["key"], ["n"], patterns.repeat_condition(kind("x"), "abc")
    )
    assert to_multiset(matches_df.select("a.n", "c.n")) == to_multiset([(1, 3), (2, 4)])


def test_followed_by_shares_next_matching_row_and_excludes_self_matches(spark):
    df = make_numbered_rows(spark, "kind string", "yxzxyyx")
    pairs_df = patterns.match_followed_by(
        df, ["key"], ["n"], {"a": kind("x"), "b": kind("y")}
    )
    assert to_multiset(pairs_df.select("a.n", "b.n")) == to_multiset(
        [(2, 5), (4, 5), (7, None)]
    )
    repeats_df = patterns.match_followed_by(
        df, ["key"], ["n"], patterns.repeat_condition(kind("x"), "ab")
    )
    assert to_multiset(repeats_df.select("a.n", "b.n")) == to_multiset(
        [(2, 4), (4, 7), (7, None)]
    )


def test_running_min_and_max_keep_earlier_row_on_tie(spark):
    df = make_numbered_rows(spark, "amount int", [None, 5, 5, 2, 9, 2, 9])
    extremes_df = running.running_extreme_rows(df, ["key"], ["n"], "amount").orderBy(
        "n"
    )
    min_max_row_numbers = [
        tuple(row) for row in extremes_df.select("min_row.n", "max_row.n").collect()
    ]
    assert min_max_row_numbers == [
        (None, None),
        (2, 2),
        (2, 2),
        (4, 2),
        (4, 5),
        (4, 5),
        (4, 5),
    ]


def test_running_leader_prefers_most_recent_key_on_tie(spark):
    leaders_df = running.running_leader(
        make_numbered_rows(spark, "who string", "abbaac"), "who", ["n"]
    )
    assert "".join(row.leader for row in leaders_df.orderBy("n").collect()) == "abbaaa"


def test_late_row_is_classified_by_window_and_updates_window_count(spark):
    df = make_numbered_rows(spark, "ts_ms bigint", [1, 11, 2, 12, 3, 72, 4])
    policy = lateness.LatenessPolicy(
        window_ms=10, disorder_ms=2, allowed_lateness_ms=60
    )
    classified_df = lateness.classify_lateness(df, ["n"], policy)
    is_first_window = F.col("window_start_ms") == 0
    assert to_multiset(
        classified_df.where(is_first_window).select("n", "watermark_ms", "lateness")
    ) == to_multiset(
        [(1, None, "on_time"), (3, 8, "on_time"), (5, 9, "late"), (7, 69, "too_late")]
    )
    firings_df = lateness.compute_window_firings(classified_df, ["key"], ["n"]).where(
        is_first_window
    )
    assert to_multiset(firings_df.select("firing", "view_count")) == to_multiset(
        [("close", 2), ("late", 3)]
    )
    closing_watermarks = dict(
        lateness.compute_closing_watermarks(df, ["n"], policy).collect()
    )
    assert (closing_watermarks[0], closing_watermarks[10], closing_watermarks[70]) == (
        9,
        69,
        None,
    )


def test_tagging_uses_all_matching_rules_while_routing_and_replication_use_first(spark):
    df = frame(spark, "n int", [1, 5, None])
    rules = {"small": F.col("n") < 3, "any": F.col("n") > 0}
    assert to_multiset(routing.tag_branches(df, rules, "rest")) == to_multiset(
        [("small", 1), ("any", 1), ("any", 5), ("rest", None)]
    )
    routed_df = routing.route(df, rules, "rest")
    assert to_multiset(routed_df) == to_multiset(
        [("small", 1), ("any", 5), ("rest", None)]
    )
    assert to_multiset(
        routing.replicate_by_rule(df, list(zip(rules.values(), [0, 2])))
    ) == {(5,): 2}
