import random

import pytest
import tiktoken

from clickwake.llm.tables import load_bpe_ranks
from clickwake.llm.token_counts import (
    PRE_TOKENIZER_PATTERN,
    apply_edits,
    count_tokens,
    with_edits,
)
from tests.llm import corpora
from tests.llm.corpora import documents, make_prose
from tests.support import to_multiset, frame

EDITS_SCHEMA = "doc_id bigint, start bigint, length bigint, replacement string"
TEXT_FRAGMENTS = [
    "the",
    "re",
    "'",
    "s",
    "ll",
    " ",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\xa0",
    "12",
    *"!中。😀",
]


@pytest.fixture(scope="module")
def ranks():
    return load_bpe_ranks()


@pytest.fixture(scope="module")
def full_count(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_incremental_counts_match_full_encoding_across_persisted_versions(
    spark, ranks, full_count, tmp_path
):
    rng = random.Random(6)

    def make_random_text(fragment_limit):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))

    texts = [make_random_text(100) for _ in range(400)]
    counts_df = count_tokens(documents(spark, texts), ranks, leaf_chars=4)
    for version in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            boundaries = sorted(
                rng.sample(range(len(text) + 1), min(len(text), 4)), reverse=True
            )
            for stop, start in zip(boundaries, boundaries[1:]):
                length = rng.choice([0, 1, stop - start])
                replacement = make_random_text(rng.choice([2, 20]))
                edits.append((doc_id, start, length, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start]
                    + replacement
                    + texts[doc_id][start + length :]
                )
        counts_df.write.parquet(path := str(tmp_path / str(version)))
        pending_df = with_edits(
            spark.read.parquet(path), frame(spark, EDITS_SCHEMA, edits)
        )
        counts_df = apply_edits(pending_df, ranks, leaf_chars=4)
        expected = [
            (doc_id, text, full_count(text)) for doc_id, text in enumerate(texts)
        ]
        assert to_multiset(
            counts_df.select("doc_id", "text", "n_tokens")
        ) == to_multiset(expected)


def test_editing_long_document_reencodes_only_nearby_text(spark, ranks, full_count):
    counts_df = count_tokens(documents(spark, [make_prose(0, 100_000)]), ranks)
    edits_df = frame(spark, EDITS_SCHEMA, [(0, 345_678, 3, "<|endoftext|>")])
    [edited_row] = apply_edits(with_edits(counts_df, edits_df), ranks).collect()
    assert edited_row.n_tokens == full_count(edited_row.text)
    assert 0 < edited_row.n_encoded_chars < 300


def test_handles_edge_case_rows_and_invalid_edits(spark, ranks, full_count):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "no id"),
        *[(4, "abcdef")] * 2,
        (5, "gone"),
    ]
    valid_edits = [
        (2, 0, 0, "new"),
        (4, 1, 0, "y"),
        (4, 1, 0, "x"),
        (4, 1, 0, "x"),
        (4, 2, 2, "-"),
    ]
    invalid_edits = [
        (4, 3, 1, ""),
        (4, 5, 2, ""),
        (4, -1, 1, ""),
        (4, None, 1, ""),
        (3, 0, -1, ""),
    ]
    edits_df = frame(
        spark,
        EDITS_SCHEMA,
        [*valid_edits, *invalid_edits, (5, 0, 4, None), (None, 0, 1, "nobody")],
    )
    edited_df = apply_edits(
        with_edits(count_tokens(documents(spark, rows), ranks), edits_df), ranks
    )
    expected = [
        (None, 0),
        ("new", 0),
        ("", 1),
        ("no id", 0),
        *[("axyb-ef", 4)] * 2,
        ("", 0),
    ]
    assert to_multiset(
        edited_df.select("text", "n_rejected_edits", "n_tokens")
    ) == to_multiset(
        (text, n_rejected, full_count(text)) for text, n_rejected in expected
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, ranks):
    def count_and_apply_edits(docs):
        edits_df = frame(spark, EDITS_SCHEMA, [(0, 0, 1, "O")])
        return apply_edits(with_edits(count_tokens(docs, ranks), edits_df), ranks)

    corpora.assert_passes_columns_through(
        count_and_apply_edits, documents(spark, ["one two", None])
    )
    corpora.assert_handles_empty_input(count_and_apply_edits, documents(spark, ["one"]))
