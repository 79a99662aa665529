"""Small synthetic corpora and pure-Python helpers for verifying operator results."""

import random
import re

from pyspark.sql import functions as F

from tests.support import frame

# Column names the operators use internally, plus some that are hard to quote.
CONFLICTING_COLUMN_NAMES = (
    "key_high row id version line line_no seed start tokens root leader count position name _0"
    " _segment _carry ________ a.b"
).split()


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from row tuples, or from texts with their zero-based index as the ID."""
    return frame(
        spark,
        schema,
        [r if isinstance(r, tuple) else (n, r) for n, r in enumerate(rows)],
    )


def make_unique_words(prefix, num_words):
    """Return distinct words formed by appending an index to the prefix."""
    return [f"{prefix}{i}" for i in range(num_words)]


def make_prose(seed, num_words):
    """Generate synthetic text that passes the quality rules."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdlmnrst", k=6)) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def with_conflicting_columns(docs_df, *output_columns):
    """Add columns whose names collide with an operator's output and internal columns."""
    names = [*CONFLICTING_COLUMN_NAMES, *output_columns]
    extra_columns = [F.lit(f"my {name}").alias(name) for name in names]
    return docs_df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_passes_columns_through(operator, docs_df):
    """Assert extra columns do not affect results and are preserved unless an output has the same name."""
    baseline_df = operator(docs_df)
    output_columns = [
        name for name in baseline_df.columns if name not in docs_df.columns
    ]
    actual = [
        row.asDict()
        for row in operator(
            with_conflicting_columns(docs_df, *output_columns)
        ).collect()
    ]
    expected = [row.asDict() for row in baseline_df.collect()]
    extra_values = {name: f"my {name}" for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": {"k": 1}
    }
    assert len(actual) == len(expected) > 0
    assert all(extra_values | row in actual for row in expected)


def assert_handles_empty_input(operator, docs_df):
    assert operator(docs_df.limit(0)).collect() == []
