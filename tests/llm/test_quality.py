import random
from collections import Counter

from clickwake.llm import quality
from tests.llm import corpora
from tests.llm.corpora import documents, make_prose, word_ngrams, split_words
from tests.support import to_multiset, frame, get_physical_plan

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "ab", "😀", "#", "\xa0", " ", " ", "\n", "\r\n", "\t", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    long_text = f"{make_prose(1, 100_000)}\n{make_prose(1, 500)}"
    rows = list(enumerate([None, "", " \n", "a a a a", long_text, *texts]))
    rows += [(None, "x"), (3, "a a a a")]
    rule_results_df = quality.rule_ledger(documents(spark, rows))
    assert to_multiset(
        rule_results_df.select("doc_id", *METRIC_COLUMNS)
    ) == to_multiset((doc_id, *compute_expected_metrics(text)) for doc_id, text in rows)


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(spark):
    clean_text = make_prose(0, 50)
    cases = [
        (clean_text, []),
        (f"{make_prose(1, 25)} {clean_text} {make_prose(1, 25)}", []),
        (None, ["too_few_words"]),
        (make_prose(0, 49), ["too_few_words"]),
        (f"{make_prose(1, 26)} {clean_text} {make_prose(1, 26)}", ["repeated_phrases"]),
        (clean_text + "\nagain" * 3, ["repeated_lines"]),
        (clean_text + "#" * 6, ["many_symbols"]),
        (" ".join(word[:2] for word in clean_text.split()), ["short_words"]),
        (" ".join(word * 2 for word in clean_text.split()), ["long_words"]),
        (clean_text.upper(), ["many_capitals"]),
        (clean_text.replace(" ", "123 "), ["few_letters"]),
    ]
    rule_results_df = quality.rule_ledger(documents(spark, [text for text, _ in cases]))
    assert to_multiset(
        quality.apply_policy(rule_results_df).select("doc_id", "failure_bits", "kept")
    ) == to_multiset(
        (doc_id, quality.rule_mask(failed_rules), not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    )


def test_policies_and_ablations_require_only_failure_bits(spark):
    rule_results_df = frame(spark, "failure_bits bigint", [0, 0, 1, 3, 3, 4, 6])
    assert (
        quality.apply_policy(rule_results_df, quality.BASE_POLICY).where("kept").count()
        == 3
    )
    assert (
        quality.apply_policy(rule_results_df, quality.LAYOUT_POLICY)
        .where("kept")
        .count()
        == 2
    )
    assert to_multiset(
        quality.rule_ablations(rule_results_df, [quality.BASE_POLICY])
    ) == to_multiset(
        [(1, "too_few_words", 3, 3, 4, 1), (1, "repeated_phrases", 3, 3, 4, 2)]
    )
    assert quality.rule_ablations(rule_results_df.limit(0)).collect() == []


def test_filter_computes_metrics_once_in_jvm_and_preserves_columns(spark, tmp_path):
    docs_df = documents(spark, [make_prose(0, 60), "short"])
    docs_df = corpora.with_conflicting_columns(docs_df, "n_words", "failure_bits")
    docs_df.write.parquet(str(tmp_path / "docs"))
    filtered_df = quality.keep_passing(spark.read.parquet(str(tmp_path / "docs")))
    plan = get_physical_plan(filtered_df)
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("sort_array") == 1
    )
    assert filtered_df.collect() == docs_df.where("doc_id = 0").collect()


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [make_prose(0, 60), None])
    corpora.assert_passes_columns_through(quality.rule_ledger, docs_df)
    corpora.assert_handles_empty_input(quality.keep_passing, docs_df)
