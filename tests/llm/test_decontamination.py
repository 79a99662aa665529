import random
from functools import partial
from itertools import combinations

import pytest

from clickwake.llm.decontamination import (
    SpacedSeeds,
    filter_uncontaminated,
    mark_contamination,
)
from tests.llm import corpora
from tests.llm.corpora import documents, make_unique_words, make_prose
from tests.support import to_multiset

ITEM = make_unique_words("q", 13)


def benchmark(spark, items):
    return documents(spark, items, "item_id bigint, text string")


def brute_force_match_positions(doc, item):
    """Return matching word positions in the document by checking every window at every alignment."""
    positions = set()
    for offset in range(-len(item), len(doc)) if len(item) >= 8 else ():
        matches = [pos for pos in range(len(doc)) if 0 <= pos - offset < len(item)]
        matches = [pos for pos in matches if doc[pos] == item[pos - offset]]
        for start in matches:
            window = [pos for pos in matches if start <= pos < start + 13]
            positions.update(window if len(window) >= min(11, len(item)) else ())
    return positions


@pytest.mark.parametrize(
    "max_broadcast_seeds", [0, 10_000], ids=["shuffled", "broadcast"]
)
def test_overlaps_match_brute_force(spark, max_broadcast_seeds):
    rng = random.Random(2)
    items = [rng.choices("ab", k=length) for length in (7, 8, 10, 11, 13, 25)]
    docs = [rng.choices("ab", k=rng.randrange(30)) for _ in range(200)]
    expected = []
    for doc_id, doc in enumerate(docs):
        matches = {
            n: positions
            for n, item in enumerate(items)
            if (positions := brute_force_match_positions(doc, item))
        }
        n_matched_words = len(set().union(*matches.values()))
        expected.append(
            (doc_id, bool(matches), min(matches, default=None), n_matched_words)
        )
    input_dfs = documents(spark, map(" ".join, docs)), benchmark(
        spark, map(" ".join, items)
    )
    marked_df = mark_contamination(*input_dfs, max_broadcast_seeds=max_broadcast_seeds)
    assert to_multiset(marked_df.drop("text")) == to_multiset(expected)
    assert 50 < sum(row[1] for row in expected) < 150


def test_tolerates_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if pos in positions else word for pos, word in enumerate(ITEM))
        for positions in substitutions
    ]
    marked_df = mark_contamination(
        documents(spark, texts), benchmark(spark, [" ".join(ITEM)])
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert to_multiset(marked_df.select("doc_id", "contaminated")) == to_multiset(
        expected
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_text = " ".join(ITEM)
    clean_rows = [(1, None), (2, ""), (None, "other"), (3, "same id"), (3, "same id")]
    contaminated_rows = [
        (None, leaked_text),
        (3, ",\n".join(ITEM).upper()),
        (4, f"{make_prose(0, 100_000)} {leaked_text}"),
    ]
    benchmark_df = benchmark(
        spark, [(None, leaked_text), (None, leaked_text), (1, None), (2, "")]
    )
    docs_df = documents(spark, [*clean_rows, *contaminated_rows])
    assert to_multiset(filter_uncontaminated(docs_df, benchmark_df)) == to_multiset(
        clean_rows
    )
    contaminated_df = mark_contamination(docs_df, benchmark_df).where("contaminated")
    assert to_multiset(contaminated_df) == to_multiset(
        (*row, True, None, 13) for row in contaminated_rows
    )
    assert filter_uncontaminated(docs_df, benchmark_df.limit(0)).count() == 8


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [" ".join(ITEM), "clean"])
    operator = partial(mark_contamination, benchmark=benchmark(spark, [" ".join(ITEM)]))
    corpora.assert_passes_columns_through(operator, docs_df)
    corpora.assert_handles_empty_input(operator, docs_df)
