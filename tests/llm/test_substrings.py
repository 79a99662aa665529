import random
from collections import Counter

import pytest

from clickwake.llm.substrings import AnchorScheme, remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    make_unique_words,
    make_prose,
    word_ngrams,
    split_words,
)
from tests.support import to_multiset

SHORT_WINDOW_SCHEME = AnchorScheme(window=9, period=7, cover=(1, 2, 4))


def assert_equals_brute_force(spark, rows, scheme):
    window_size = scheme.window
    ngram_counts = Counter(
        ngram
        for _, text in rows
        for ngram in word_ngrams(split_words(text), window_size)
    )
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        repeat_starts = [
            i
            for i, ngram in enumerate(word_ngrams(words, window_size))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        expected.append((doc_id, len(words), len(removed_indices), remaining_words))
    deduped_rows = remove_repeated_passages(documents(spark, rows), scheme).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_detects_window_length_repeats_at_all_offsets_and_ignores_shorter_repeats(
    spark,
):
    texts = []
    for offset_a in range(21):
        for offset_b in range(offset_a + 1):
            for length in (34, 35):
                passage = make_unique_words(f"p{len(texts)}-", length)
                for offset in (offset_a, offset_b):
                    texts.append(
                        " ".join(
                            make_unique_words(f"own{len(texts)}-", offset) + passage
                        )
                    )
    assert_equals_brute_force(spark, list(enumerate(texts)), AnchorScheme())


def test_handles_overlapping_repeats_and_edge_case_rows(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("aAb", k=rng.randrange(90))) for _ in range(80)]
    long_text = f"{make_prose(1, 100_000)} {make_prose(1, 20)}"
    rows = list(enumerate([None, "", " ", "z " * 10, "y " * 9, long_text, *texts]))
    null_or_duplicate_id_rows = [
        (None, make_prose(2, 12)),
        (None, make_prose(3, 12)),
        (0, make_prose(4, 12)),
        (0, make_prose(4, 12)),
    ]
    assert_equals_brute_force(
        spark, rows + null_or_duplicate_id_rows, SHORT_WINDOW_SCHEME
    )


def test_preserves_whitespace_in_remaining_text(spark):
    passage = make_prose(5, 9)
    docs = documents(spark, [f"\tone\xa0é\n\n{passage}\r\ntwo  three\n", passage])
    deduped_df = remove_repeated_passages(docs, SHORT_WINDOW_SCHEME).select(
        "kept_text", "removed_spans"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [("\tone\xa0é\n\ntwo  three\n", [(1, 10)]), ("", [(0, 9)])]
    )


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="not a difference cover"):
        AnchorScheme(cover=(0, 1, 2, 3, 4))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = documents(spark, [make_prose(0, 40), make_prose(0, 36)])
    corpora.assert_passes_columns_through(remove_repeated_passages, docs)
    corpora.assert_handles_empty_input(remove_repeated_passages, docs)
