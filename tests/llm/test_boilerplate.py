from functools import partial

from clickwake.llm.boilerplate import cross_site_lines, remove_boilerplate
from tests.llm import corpora
from tests.support import to_multiset, frame

SCHEMA = "doc_id bigint, text string, source string"


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    many_lines = "\n".join(corpora.make_unique_words("line", 50_000))
    cases = [
        (1, "notice\nown\n\nfooter\nnotice", "a", "own\n\nfooter", 2),
        (2, "footer\n\n  notice\r\ntwice", "a", "footer\n\ntwice", 1),
        (3, "twice\n\nnotice\n", "b", "twice\n\n", 1),
        (3, "twice\n\nnotice\n", "b", "twice\n\n", 1),
        (3, "notice\nNotice", "b", "Notice", 1),
        (4, "notice", "", "", 1),
        (None, "twice\nnotice\nfooter", None, "twice\nfooter", 1),
        (5, None, "c", None, 0),
        (6, "", "d", "", 0),
        (7, many_lines.replace("\n", "\nnotice\n"), "a", many_lines, 49_999),
    ]
    cleaned_df = remove_boilerplate(
        frame(spark, SCHEMA, [case[:3] for case in cases]), min_sites=3
    )
    assert to_multiset(cleaned_df) == to_multiset(
        (doc_id, text, site, n_removed) for doc_id, _, site, text, n_removed in cases
    )


def test_threshold_is_exact_despite_approximate_sketches(spark):
    site_counts = [20, *range(195, 206), 900]
    rows = [
        (n, "\n".join(f"on {count}" for count in site_counts if n < count), f"site{n}")
        for n in range(900)
    ]
    lines = cross_site_lines(
        frame(spark, SCHEMA, rows), min_sites=200, sketch_bits=8
    ).collect()
    assert sorted(row.n_sites for row in lines if row.is_exact) == list(range(200, 206))
    [approx_count] = [row.n_sites for row in lines if not row.is_exact]
    assert 700 < approx_count < 1100


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = frame(spark, SCHEMA, [(1, "x\ny", "a"), (2, "x", "b")])
    corpora.assert_passes_columns_through(
        partial(remove_boilerplate, min_sites=2), docs_df
    )
    corpora.assert_handles_empty_input(remove_boilerplate, docs_df)
