from hypothesis import given, settings
from hypothesis import strategies as st

from clickwake.functions.text import decode_utf8, tokens
from clickwake.functions.time import MAX_MS, MIN_MS, floor_to, add_millis
from clickwake.sources.lines import parse_delimited
from tests.support import to_multiset, frame

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

# Boundary values of the byte ranges that define valid UTF-8 sequences.
UTF8_BOUNDARY_BYTES = bytes.fromhex(
    "41 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5"
)


def test_tokens_splits_on_spaces_and_drops_trailing_empty_tokens(spark):
    expected = {
        "a b a": ["a", "b", "a"],
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "  ": [],
        "a\t": ["a\t"],
    }
    lines_df = frame(spark, "line string", list(expected))
    assert dict(lines_df.select("line", tokens("line")).collect()) == expected


def test_parse_delimited_trims_fields_and_validates_timestamps(spark):
    # Synthetic input lines, most of them intentionally malformed.
    expected = {
        "\t ann\x00, +07 ,surplus": ("ann", 7, None),
        f",{MIN_MS}": ("", MIN_MS, None),
        '\xa0"a,1': ('\xa0"a', 1, None),
        "ann": (None, None, "too_few_fields"),
        None: (None, None, "too_few_fields"),
        **{
            f"a,{t}": (None, None, "bad_time")
            for t in ("", "-", "1.0", "1 2", "1\x7f", 2**63)
        },
    }
    parsed_df = parse_delimited(
        frame(spark, "line string", list(expected)), ["user"], ","
    )
    assert {line: tuple(fields) for line, *fields in parsed_df.collect()} == expected


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=6).map(bytes),
        min_size=40,
    )
)
def test_decode_utf8_replaces_invalid_sequences_per_unicode_recommendation(
    spark, payloads
):
    decoded_df = frame(spark, "payload binary", payloads).select(
        "payload", decode_utf8("payload")
    )
    assert to_multiset(decoded_df) == to_multiset(
        (payload, payload.decode(errors="replace")) for payload in payloads
    )


@few_examples
@given(st.lists(st.integers(MIN_MS, MAX_MS)), st.integers(1, 10**10))
def test_timestamp_arithmetic_saturates_on_overflow(spark, timestamps, step):
    timestamps = [*timestamps, MIN_MS, MAX_MS, -1]
    result_columns = floor_to("t", step), add_millis("t", step), add_millis("t", -step)
    expected = [
        (max(t - t % step, MIN_MS), min(t + step, MAX_MS), max(t - step, MIN_MS))
        for t in timestamps
    ]
    assert to_multiset(
        frame(spark, "t bigint", timestamps).select(*result_columns)
    ) == to_multiset(expected)
