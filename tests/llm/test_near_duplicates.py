import random
from itertools import combinations

import numpy as np
import pytest

from clickwake.llm import frames, near_duplicates
from clickwake.llm.near_duplicates import group_near_duplicates, keep_one_per_group
from clickwake.llm.similarity import MinHashSimilarity
from tests.llm import corpora
from tests.llm.corpora import documents, make_unique_words, make_prose, word_ngrams
from tests.support import to_multiset, get_physical_plan


def brute_force_clusters(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        set(word_ngrams(words, min(5, len(words)))) if words else set()
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_near_duplicate_texts():
    """Generate variants above and below the similarity threshold, templated pages and a transitive chain."""
    rng = random.Random(4)
    texts = []
    for i in range(120):
        words = make_unique_words("base", 100)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(100)] = rng.choice([f"edit{i}", "edit"])
        texts.append(" ".join(words))
    texts += [
        f"{make_prose(0, 60)} {make_prose(1 + n // 2, 30 + n % 2)}" for n in range(60)
    ]
    texts += [
        " ".join(make_unique_words("chain", 300)[n : n + 74]) for n in range(0, 200, 10)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("documents_per_block", [500, 16])
def test_groups_match_brute_force_regardless_of_block_size(spark, documents_per_block):
    edge_cases = [None, "", " ", " ", "One two", "one\nTWO", "É", "é", "one two three"]
    at_threshold = ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    texts = [
        *edge_cases,
        *at_threshold,
        make_prose(99, 50_000),
        make_prose(99, 40_000),
        *make_near_duplicate_texts(),
    ]
    grouped_df = group_near_duplicates(
        documents(spark, texts), MinHashSimilarity(), documents_per_block
    )
    assert to_multiset(grouped_df.drop("text")) == to_multiset(
        brute_force_clusters(texts)
    )


def test_many_near_duplicates_or_template_pages_skip_cross_block_comparisons(
    spark, monkeypatch
):
    original_compare = near_duplicates._CandidateVerifier._compare
    tile_sizes = []

    def compare_spy(verifier, tiled_df):
        tile_sizes.append(
            [row[-1] for row in tiled_df.groupBy("leader", "tile").count().collect()]
        )
        return original_compare(verifier, tiled_df)

    monkeypatch.setattr(near_duplicates._CandidateVerifier, "_compare", compare_spy)
    near_duplicate_texts = [f"{make_prose(0, 100)} end{i}" for i in range(400)]
    template_pages = [
        f"{make_prose(1, 70)} {make_prose(2 + i, 30)}" for i in range(400)
    ]
    docs_df = documents(spark, near_duplicate_texts + template_pages)
    grouped_df = group_near_duplicates(docs_df, documents_per_block=24)
    assert grouped_df.where("kept").count() == 401
    block_sizes, block_pair_sizes = tile_sizes
    assert max(block_sizes) <= 48 and block_pair_sizes == []


def test_python_batch_size_is_bounded_for_long_texts(spark, tmp_path, monkeypatch):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    monkeypatch.setattr(frames, "slices", check_batch_sizes)
    docs_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    docs_df.write.parquet(str(tmp_path / "docs"))
    deduplicated_df = keep_one_per_group(spark.read.parquet(str(tmp_path / "docs")))
    assert to_multiset(deduplicated_df) == to_multiset([(0, "word " * 20_000)])


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (4, "b"),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    assert to_multiset(
        group_near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    ) == to_multiset(
        [
            (None, None, True),
            (5, 5, True),
            (6, 6, True),
            *((n, 2, n == 2) for n in (2, 2, 3, 3, 4)),
        ]
    )
    assert to_multiset(keep_one_per_group(docs_df)) == to_multiset(
        [(None, "a"), (2, "a"), (5, None), (6, None)]
    )


def test_applying_groups_shuffles_documents_once(spark, tmp_path):
    documents(spark, ["a", "a"]).write.parquet(str(tmp_path / "docs"))
    deduplicated_df = keep_one_per_group(spark.read.parquet(str(tmp_path / "docs")))
    assert (
        get_physical_plan(deduplicated_df).count("Exchange") == 2
    ), "one for the documents, one for the groups"


@pytest.mark.parametrize("union_size", [4, 40, 400, 4000])
def test_minhash_sketches_fill_every_bin_and_estimate_jaccard_similarity(union_size):
    similarity = MinHashSimilarity()
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(100):
        union = rng.integers(-(2**63), 2**63, union_size)
        union_sketch = similarity.sketch(union)
        subset_sketch = similarity.sketch(union[union_size // 4 :])
        complement_sketch = similarity.sketch(union[: union_size // 4])
        assert (
            union_sketch == np.minimum(subset_sketch, complement_sketch)
        ).all() and complement_sketch.max() < 2**64 - 1
        assert (
            (union_sketch == subset_sketch)
            .reshape(similarity.bands, -1)
            .all(axis=1)
            .any()
        )
        estimates.append((union_sketch == subset_sketch).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 0.03


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [make_prose(0, 40), make_prose(0, 39)])
    corpora.assert_passes_columns_through(group_near_duplicates, docs_df)
    corpora.assert_handles_empty_input(group_near_duplicates, docs_df)
