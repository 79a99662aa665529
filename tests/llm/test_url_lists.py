"""All hosts, accounts and lists in these tests are fictional."""

import random
from functools import partial

from pyspark.sql import functions as F

from clickwake.llm.url_lists import ACTIONS, judge_captures, build_validity_intervals
from tests.llm import corpora
from tests.support import to_multiset, frame

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at bigint, expires_at bigint"
CAPTURES_SCHEMA = "url string, fetched_at bigint"


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "X.test", "block", 10, None),
        ("a", "x.test", "remove", 20, None),
        ("a", "http://x.test/", "block", 30, 35),
        ("a", "x.test", "allow", 40, None),
        ("a", "x.test", "block", 40, 99),
        ("a", "x.test", "allow", 50, None),
        (None, "x.test", "block", 15, None),
        (None, "x.test", "block", 15, None),
        ("a", "y.test", "block", 10, 10),
        *[("a", None, "block", 1, None), ("a", "", "block", 1, None)],
        *[("a", "x.test", None, 11, None), ("a", "x.test", "block", None, None)],
    ]
    epoch_columns = {name: F.unix_seconds(name) for name in ("valid_from", "valid_to")}
    assert to_multiset(
        build_validity_intervals(frame(spark, ENTRIES_SCHEMA, entries)).withColumns(
            epoch_columns
        )
    ) == to_multiset(
        [
            ("a", "x.test", "block", 10, 20),
            ("a", "x.test", "block", 30, 35),
            ("a", "x.test", "block", 40, 50),
            ("a", "x.test", "allow", 50, None),
            (None, "x.test", "block", 15, None),
        ]
    )


def resolve_expected_entry(entries, url, fetched_at):
    host, *url_path = url.split("/")
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 999)
    ):
        if entry[3] <= fetched_at:
            latest_entries[entry[:2]] = entry
    matches = []
    for list_name, pattern, action, _, expires_at in latest_entries.values():
        domain, *path_prefix = pattern.split("/")
        is_active = action != "remove" and fetched_at < (expires_at or 999)
        if (
            is_active
            and f".{host}".endswith(f".{domain}")
            and url_path[: len(path_prefix)] == path_prefix
        ):
            matches.append(
                (
                    domain.count("."),
                    len(path_prefix),
                    action == "block",
                    list_name,
                    pattern,
                )
            )
    return max(matches)[2:] if matches else (False, None, None)


def test_block_decisions_match_brute_force_with_skewed_hosts(spark):
    rng = random.Random(8)

    def make_random_url():
        host = rng.choice(
            ["hot.test"] * 4 + ["a.hot.test", "b.a.hot.test", "shot.test"]
        )
        return "/".join([host, *rng.choices(["p", "pq"], k=rng.randrange(3))])

    entries = [
        (
            rng.choice("ab"),
            make_random_url(),
            rng.choice(ACTIONS),
            effective_at,
            rng.choice([None, effective_at + 3]),
        )
        for effective_at in rng.choices(range(5, 30), k=50)
    ]
    captures = [(make_random_url(), rng.randrange(35)) for _ in range(1500)]
    result_df = judge_captures(
        frame(spark, CAPTURES_SCHEMA, captures), frame(spark, ENTRIES_SCHEMA, entries)
    )
    assert to_multiset(
        result_df.select("url", "fetched_at", "blocked", "list_name", "pattern")
    ) == to_multiset(
        (*capture, *resolve_expected_entry(entries, *capture)) for capture in captures
    )


def test_handles_edge_case_urls(spark):
    blocked_urls = [
        "HTTPS://me:pw@Www.BAD.test.:8443/x?y#z",
        " bad.test\n",
        "//bad.test?q",
    ]
    blocked_urls += ["[::1]:80/a", f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}"]
    allowed_urls = [
        None,
        "",
        "http://",
        "/bad.test",
        "notbad.test",
        "bad.test.org",
        "bad.test@ok.test",
    ]
    allowed_urls.append("http://ok.test/?next=http://me@bad.test")
    entries_df = frame(
        spark,
        ENTRIES_SCHEMA,
        [("a", host, "block", 0, 2) for host in ("bad.test", "[::1]")],
    )
    captures_df = frame(
        spark,
        CAPTURES_SCHEMA,
        [*((url, 1) for url in blocked_urls + allowed_urls), ("bad.test", None)],
    )
    assert to_multiset(
        judge_captures(captures_df, entries_df).select("url", "blocked")
    ) == to_multiset(
        (url, url in blocked_urls) for url in [*blocked_urls, *allowed_urls, "bad.test"]
    )
    unmatched_df = judge_captures(captures_df, entries_df.limit(0))
    assert unmatched_df.where("not blocked").count() == captures_df.count()


def test_preserves_extra_columns_and_handles_empty_input(spark):
    captures_df = frame(spark, CAPTURES_SCHEMA, [("a.test", 1), ("b.test", 1)])
    entries_df = frame(spark, ENTRIES_SCHEMA, [("a", "a.test", "block", 0, 5)])
    operator = partial(judge_captures, entries=entries_df)
    corpora.assert_passes_columns_through(operator, captures_df)
    corpora.assert_handles_empty_input(operator, captures_df)
