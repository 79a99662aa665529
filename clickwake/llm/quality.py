"""Rule-based quality filtering, with per-document metrics and a failure bitmask.

Scanning the text is the expensive step, so each rule is evaluated once and sets one bit. A policy
is a mask over those bits, so applying another policy or running a rule ablation needs only the
small table of rule results. Everything is Spark SQL, and computing the metrics needs no shuffle.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.frames import filter_by_operator, let, with_struct_fields
from clickwake.llm.words import WORD_PATTERN, text_or_empty, words


def _exceeds(count_col: str, percent: int, total_col: str) -> Callable[[], Column]:
    return lambda: 100 * F.col(count_col) > percent * F.col(total_col)


# Failure conditions. A rule's index is its bit position in stored results, so append new rules.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": _exceeds("n_repeat_words", 50, "n_words"),
    "repeated_lines": _exceeds("n_dup_lines", 40, "n_lines"),
    "many_symbols": _exceeds("n_symbols", 10, "n_words"),
    "short_words": lambda: F.col("word_chars") < 3 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 10 * F.col("n_words"),
    "many_capitals": _exceeds("n_capitals", 40, "word_chars"),
    "few_letters": _exceeds("n_non_letters", 30, "word_chars"),
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(rule_mask(self.rules))

    def accepts(self) -> Column:
        """Return whether a row passes all of this policy's rules."""
        return self.failures() == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
LAYOUT_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, "repeated_lines", "many_symbols"))
CURRENT_POLICY = QualityPolicy(
    3,
    (*LAYOUT_POLICY.rules, "short_words", "long_words", "many_capitals", "few_letters"),
)
POLICIES = (BASE_POLICY, LAYOUT_POLICY, CURRENT_POLICY)


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metrics below and ``failure_bits``, which has one bit per entry of ``RULES``.

    * ``n_words`` and ``word_chars`` (total code points in those words)
    * ``n_symbols`` (characters in ``#*$%&|<>``), ``n_capitals`` and ``n_non_letters``
    * ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those duplicating an earlier line)
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text

    Null or blank text has all-zero metrics and fails only ``too_few_words``. A metric exactly at
    its threshold passes. Rows are evaluated independently, so duplicate rows and null ids need no
    special handling. Existing columns with these names are overwritten. Takes O(n log n) time for
    a text of n words.
    """
    with_metrics = with_struct_fields(
        docs, _compute_text_metrics(text_or_empty(text_col))
    )
    bits = (
        F.shiftleft(fails().cast("long"), bit)
        for bit, fails in enumerate(RULES.values())
    )
    return with_metrics.withColumn("failure_bits", reduce(Column.bitwiseOR, bits))


def apply_policy(
    results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the rule results."""
    return results.withColumns(
        {"kept": policy.accepts(), "policy_version": F.lit(policy.version)}
    )


def keep_passing(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the documents that a policy accepts, unchanged."""
    return filter_by_operator(
        docs, lambda df: rule_ledger(df, text_col), policy.accepts()
    )


def rule_ablations(
    results: DataFrame, policies: Iterable[QualityPolicy] = POLICIES
) -> DataFrame:
    """Report the impact of each rule in each policy, using only ``failure_bits``.

    ``n_failing`` counts the documents that fail the rule, ``n_kept`` those the policy keeps, and
    ``n_kept_without`` those it would keep without the rule. ``implied_bits`` is the bitmask of
    rules failed by all of the failing documents, which reveals redundant rules. Empty input yields
    no rows.
    """
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(rule_mask([rule])).cast("long").alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    bit, failures = F.col("bit"), F.col("failures")
    fails_rule = failures.bitwiseAND(bit) != 0

    def count_docs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    bitmask_counts = results.groupBy("failure_bits").count()
    return (
        bitmask_counts.select("*", F.inline(F.array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            count_docs(fails_rule).alias("n_failing"),
            count_docs(failures == 0).alias("n_kept"),
            count_docs(failures.bitwiseAND(F.bitwise_not(bit)) == 0).alias(
                "n_kept_without"
            ),
            F.bit_and(F.when(fails_rule, F.col("failure_bits"))).alias("implied_bits"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def measure(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(tokens),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text), lambda tokens: let(non_blank, lambda lines: measure(tokens, lines))
    )


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count words covered by repeated trigrams, sorting by hash to make duplicates adjacent."""

    def count_covered(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            following = F.get(sorted_trigrams, i + 1)
            return (trigram["hash"] == previous["hash"]) | (
                trigram["hash"] == following["hash"]
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_repeated(hashes: Column) -> Column:
        trigrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(trigrams), count_covered)
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - 3)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2])
    )
    return F.when(F.size(tokens) < 3, 0).otherwise(let(hashes, count_repeated))
