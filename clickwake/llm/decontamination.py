"""Detect benchmark contamination in a corpus, allowing for token substitutions.

A *spaced seed* hashes only the tokens of a span where its mask is 1, so a substitution at a 0
position does not change it (Ma, Tromp and Li, "PatternHunter", 2002). Corpus seeds are joined with
benchmark seeds. Each seed carries a few tokens of context, so hits are verified from the joined row
without shuffling or rereading the text. Everything is implemented in Spark SQL.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import prevent_inlining
from clickwake.llm.frames import (
    ROW_KEY,
    let,
    force_shuffle_join,
    row_key,
    with_lookup_columns,
)
from clickwake.llm.words import text_or_empty
from clickwake.plans.lineage import materialize, temporary_tables

# A seed takes about 250 bytes. Benchmarks with more seeds than this use a shuffle join.
MAX_BROADCAST_SEEDS = 500_000

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Padding for positions past either end of a text. The values differ so that padding never matches.
_CORPUS_PADDING, _BENCHMARK_PADDING = 0, 1


@dataclass(frozen=True)
class SpacedSeeds:
    """Masks that find every ``window`` of aligned tokens with at most ``substitutions`` changes."""

    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"these masks miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def min_tokens(self) -> int:
        """The minimum number of tokens a text needs to produce a seed."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum offset, in tokens, of a seed from the start of a window containing it."""
        return self.window - self.min_tokens


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the smallest matching ``item_id``, and ``n_matched_tokens``.

    ``benchmark`` has ``item_id`` and ``text``. Tokens are lowercased runs of letters and digits.
    By default a document overlaps an item if 11 of 13 aligned tokens match, anywhere in texts of
    any length. Items of 8 to 10 tokens must match in full, and shorter ones are ignored as too
    common. ``n_matched_tokens`` counts the document's matching tokens within these overlaps.

    Null and empty texts never match, and an empty benchmark flags no documents. Null or duplicate
    ids and duplicate rows, on either side, do not affect the result. Input columns with the same
    names as the three result columns are replaced.
    """
    key_cols = row_key(id_col, text_col)

    def build_result_columns(overlap: Column) -> dict[str, Column]:
        return {
            "contaminated": overlap.isNotNull(),
            "item_id": overlap["item_id"],
            "n_matched_tokens": F.coalesce(overlap["n_matched_tokens"], F.lit(0)),
        }

    texts = docs.select(*key_cols, F.col(text_col).alias("text"))
    overlaps = _find_benchmark_overlaps(texts, benchmark, seeds, max_broadcast_seeds)
    return with_lookup_columns(docs, key_cols, overlaps, build_result_columns)


def filter_uncontaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that :func:`mark_contamination` would not flag, unchanged."""
    key_cols = row_key(id_col, text_col)
    texts = docs.select(*key_cols, F.col(text_col).alias("text"))
    overlaps = _find_benchmark_overlaps(texts, benchmark, seeds, max_broadcast_seeds)
    keyed_docs = docs.select(*key_cols, F.struct("*").alias("row"))
    return keyed_docs.join(force_shuffle_join(overlaps), ROW_KEY, "anti").select(
        "row.*"
    )


def _find_benchmark_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, max_broadcast_seeds: int
) -> DataFrame:
    """Return ``ROW_KEY``, ``item_id`` and ``n_matched_tokens`` of each contaminated document."""
    with temporary_tables(texts.sparkSession, "benchmark-seeds") as materialize_temp:
        # Deduplicate seeds across items that share a span, such as a common instruction.
        seed_index = materialize_temp(
            _explode_seeds(
                benchmark.select("item_id", "text"), seeds, _BENCHMARK_PADDING
            )
            .groupBy(
                "seed",
                F.col("context").alias("item_context"),
                F.least("n_tokens", F.lit(seeds.window - seeds.substitutions)).alias(
                    "needed"
                ),
            )
            .agg(F.min("item_id").alias("item_id"))
        )
        if seed_index.count() <= max_broadcast_seeds:
            seed_index = F.broadcast(seed_index)

        hits = _explode_seeds(texts, seeds, _CORPUS_PADDING).join(seed_index, "seed")
        matched_tokens = hits.select(
            *ROW_KEY,
            "item_id",
            "start",
            F.explode(_verified_match_positions(seeds)).alias("at"),
        )
        by_document = matched_tokens.groupBy(*ROW_KEY).agg(
            F.min("item_id").alias("item_id"),
            F.count_distinct(F.col("start") + F.col("at")).alias("n_matched_tokens"),
        )
        return materialize(by_document, "benchmark-overlaps")


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds, pad_value: int) -> DataFrame:
    """Explode ``text`` to a row per ``start`` and mask, with its ``seed`` and token ``context``."""
    tokens = F.regexp_extract_all(
        F.lower(text_or_empty("text")), F.lit(_TOKEN_PATTERN), 0
    )
    padding = F.array_repeat(F.lit(pad_value).cast("long"), seeds.lead)
    padded_tokens = F.concat(
        padding, F.transform(tokens, lambda token: F.xxhash64(token)), padding
    )
    seed_hashes = [
        F.xxhash64(
            F.lit(mask_idx),
            *(F.col("context")[seeds.lead + offset] for offset in _mask_offsets(mask)),
        )
        for mask_idx, mask in enumerate(seeds.masks)
    ]
    last_start = F.col("n_tokens") - seeds.min_tokens
    return (
        texts.withColumn("tokens", prevent_inlining(padded_tokens))
        .withColumn("n_tokens", F.size("tokens") - 2 * seeds.lead)
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn(
            "context", F.slice("tokens", F.col("start") + 1, seeds.lead + seeds.window)
        )
        .withColumn("seed", F.explode(F.array(*seed_hashes)))
        .drop("text", "tokens")
    )


def _verified_match_positions(seeds: SpacedSeeds) -> Column:
    """Return a hit's matching context positions that fall in a window with enough matches."""

    def filter_to_qualifying_windows(match_positions: Column) -> Column:
        def get_window_matches(start: Column) -> Column:
            return F.filter(
                match_positions,
                lambda pos: pos.between(start, start + seeds.window - 1),
            )

        windows = F.transform(
            F.sequence(F.lit(0), F.lit(seeds.lead)), get_window_matches
        )
        qualifying_windows = F.filter(
            windows, lambda matches: F.size(matches) >= F.col("needed")
        )
        return F.array_distinct(F.flatten(qualifying_windows))

    positions = F.sequence(F.lit(0), F.lit(seeds.lead + seeds.window - 1))
    match_positions = F.filter(
        positions, lambda pos: F.col("context")[pos] == F.col("item_context")[pos]
    )
    return let(match_positions, filter_to_qualifying_windows)
