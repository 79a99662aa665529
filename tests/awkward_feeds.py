"""Generate small test feeds with dense edge-case coverage.

All users, addresses, payments and corrupted lines are synthetic test data.
"""

import random

from clickwake.sources import tables
from tests.support import write_feed

# Near-duplicates, text that needs escaping, and a pair whose sort order is reversed in UTF-16.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "Ann",
    "ann ",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    'q"\\',
    "a\r\nb",
]
EDGE_CASE_TEXTS += ["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
USERS = ["guest"] * 12 + [
    "monitor",
    "ann",
    "ann",
    "bo",
    "bo",
    "10.0.0.1",
    None,
    *EDGE_CASE_TEXTS,
]
URLS = ["/home"] * 10 + [
    *(
        "/Home",
        "/basket",
        " /basket\t",
        "/p/lamp?sku=17",
        "/p/lamp?sku=17\n",
        "/p?sku=" + "9" * 19,
    ),
    *(
        "//a/b/a/",
        "/?",
        "/s?q=a=b&&flag&=x&q=#",
        "/s?next=/home?x",
        "no-slash",
        None,
        *EDGE_CASE_TEXTS,
    ),
]
ORDERS = ["hot"] * 30 + [f"o{i}" for i in range(30)] + ["", "O1", None]
ACTIONS = [
    "login",
    "add",
    "add",
    "checkout",
    "pay",
    "coupon",
    "browse",
    "Pay",
    "",
    None,
]
MALFORMED_TIMES = [
    "",
    "+",
    "1.5",
    "1e3",
    "12a",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "7\x7f",
    str(2**63),
]
MALFORMED_TIMES += ["+5000", "-0", "007", "\t9", "-5000", str(-(2**62))]
BAD_UTF8 = [b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"\xc0\xaf"]


class _FeedGenerator(random.Random):
    def near_grid(self, time_ms):
        """Round down to the second and add up to 1 ms of jitter, so gaps hit boundary values."""
        return time_ms // 1000 * 1000 + self.choice([-1, 0, 0, 0, 1])

    def rows(self, num_rows, step_ms, make_fields):
        """Generate shuffled rows of a unique id, an arrival time and ``make_fields(event time)``.

        Arrival times include ties. Timestamps start before the Unix epoch, and bursts are
        15 minutes apart.
        """
        records = []
        for index, row_id in enumerate(
            self.sample(range(-num_rows, num_rows), num_rows)
        ):
            arrival_ms = (index - num_rows // 3) * step_ms + self.choice(
                [0] * 5 + [1, 2]
            ) * 900_000
            lateness_ms = self.choice([0] * 8 + [1_000, 5_000, 12_000, 65_000, 200_000])
            bigint_id = row_id + 2**60 * (row_id % 3 == 0)
            records.append(
                (
                    bigint_id,
                    self.near_grid(arrival_ms),
                    *make_fields(self.near_grid(arrival_ms - lateness_ms)),
                )
            )
        return self.sample(records, num_rows)

    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def line(self, separator, *fields):
        *texts, time_ms = fields
        time_field = (
            self.choice(MALFORMED_TIMES) if self.random() < 0.1 else str(time_ms)
        )
        raw_fields = [self.choice(["", "", "\t"]) + (text or "") for text in texts] + [
            time_field,
            "x",
        ]
        return separator.join(raw_fields[: self.choice([len(fields)] * 20 + [0, 2, 9])])

    def with_copies(self, rows):
        return rows + self.choices(rows, k=20) + rows[:1] * 60


def _make_topic_records(gen):
    def make_record(time_ms):
        payload = gen.line(",", gen.choice(USERS), gen.choice(URLS), time_ms).encode()
        corrupted = payload.replace(b"/", b"/" + gen.choice(BAD_UTF8), 1)
        topic = gen.choice(["clicks"] * 8 + ["Clicks", "other"])
        return topic, gen.maybe(gen.choice([payload, corrupted]))

    rows = gen.rows(200, 400, make_record)
    return gen.with_copies(
        [
            (topic, i % 3, i // 3, arrival_ms, payload)
            for i, arrival_ms, topic, payload in rows
        ]
    )


def _transitions(gen):
    states, transitions = ["initial", "a", "b"], []
    for machine in ("x", "y"):
        for state in states:
            for action in gen.sample(sorted(set(ACTIONS) - {None}), 7):
                next_state = gen.choice([*states, "matched", "terminal"])
                transitions.append((machine, state, action, next_state))
    # This state machine rarely resets, so a segment's result depends on all preceding events.
    for state, toggled_state in (("initial", "on"), ("on", "initial")):
        for action in sorted(set(ACTIONS) - {None}):
            overrides = {
                "coupon": toggled_state,
                "pay": "matched" if state == "on" else state,
            }
            next_state = overrides.get(action, state)
            transitions.append(("toggle", state, action, next_state))
    return [(i, *transition) for i, transition in enumerate(transitions)]


def write_edge_case_feeds(output_dir, seed):
    """Write one table per feed to ``output_dir``."""
    gen = _FeedGenerator(seed)
    choice, maybe_null = gen.choice, gen.maybe

    def make_click_line(time_ms):
        feed = choice(["web", "app", "edge", "edge", "Edge"])
        return feed, gen.line(
            " " if feed == "edge" else ",", choice(USERS), choice(URLS), time_ms
        )

    def make_login_event(time_ms):
        user = choice(USERS)
        ip_address = choice(
            [f"10.0.{len(user or '')}.1"] * 20 + ["10.0.0.1", "ann", None]
        )
        return (
            user,
            ip_address,
            choice(["fail"] * 9 + ["success"] * 3 + ["FAIL", None]),
            maybe_null(time_ms),
        )

    def make_order_event(time_ms):
        event_type = choice(["create"] * 6 + ["pay"] * 2 + ["cancel", "PAY", None])
        return choice(USERS), choice(ORDERS), event_type, maybe_null(time_ms)

    def make_text_line(_):
        words = gen.choices(
            ["the", "the", "", "a\tb", "x\xa0y", *EDGE_CASE_TEXTS],
            k=choice([0, 1, 2, 9]),
        )
        return [" ".join(words)]

    statuses = ["success", "success", "declined", "SUCCESS"]
    far_future_rows = [(7**20, 0, f"hot app {2**62}")], [
        (7**20, 0, f"hot gate success {2**62 + 1}")
    ]
    rows_by_feed = {
        tables.PAGE_VIEWS: gen.rows(
            600, 300, lambda t: (choice(USERS), choice(URLS), maybe_null(t))
        ),
        tables.CLICK_LINES: gen.rows(600, 300, make_click_line),
        tables.TOPIC_RECORDS: _make_topic_records(gen),
        tables.LOGIN_EVENTS: gen.rows(500, 400, make_login_event),
        tables.ORDER_EVENTS: gen.with_copies(gen.rows(400, 400, make_order_event)),
        tables.APP_PAYMENT_LINES: far_future_rows[0]
        + gen.rows(300, 2500, lambda t: [gen.line(" ", choice(ORDERS), "app", t)]),
        tables.PROVIDER_PAYMENT_LINES: far_future_rows[1]
        + gen.rows(
            300,
            2500,
            lambda t: [gen.line(" ", choice(ORDERS), "gate", choice(statuses), t)],
        ),
        tables.USER_ACTIONS: gen.rows(
            700, 200, lambda _: (choice(USERS), choice(ACTIONS))
        ),
        tables.ACTION_RULES: gen.rows(
            120, 700, lambda _: (choice(ACTIONS), choice(ACTIONS))
        ),
        tables.STATE_TRANSITIONS: _transitions(gen),
        tables.COUNTER_UPDATES: gen.rows(
            400,
            200,
            lambda _: (
                choice(USERS),
                choice([2**31 - 1, -(2**31), -1, 0, 1, 5, 5, None]),
            ),
        ),
        tables.TEXT_LINES: gen.rows(200, 200, make_text_line),
    }
    for feed, rows in rows_by_feed.items():
        write_feed(feed.path_in(output_dir), feed, rows)
