"""Substring deduplication: remove long word sequences that occur more than once in a corpus.

Hashing the window at every word would shuffle several times the size of the corpus. A *difference
cover* is a set of remainders whose differences take every value modulo a period (Burkhardt and
Karkkainen, 2003). Whatever the offset between two copies of a passage, within one period they
reach a position that is in the cover for both. So shorter *anchor* n-grams are hashed at cover
positions only, and only repeated anchors are extended to the full windows around them.

Both passes find the hashes that occur exactly once and treat the rest as repeated. That is a plain
aggregation with no join on the hash and no pair generation, so a passage found in a third of all
documents costs one row per task.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.columns import prevent_inlining
from clickwake.llm.frames import (
    ROW_KEY,
    apply_document_udf,
    row_key,
    unused_column_name,
    with_struct_fields,
    with_lookup_columns,
)
from clickwake.llm.words import (
    make_hash_multipliers,
    hash_ngrams,
    to_utf8_bytes,
    hash_words,
)
from clickwake.plans.lineage import materialize, temporary_tables

_WORD_WITH_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")

_SPAN_REMOVAL_SCHEMA = """struct<
    kept_text: string, n_words: bigint, n_removed: bigint,
    removed_spans: array<struct<start: bigint, stop: bigint>>>"""


@dataclass(frozen=True)
class AnchorScheme:
    """Finds repeated ``window``-word n-grams via anchors at ``cover`` offsets modulo ``period``."""

    window: int = 35
    period: int = 21
    cover: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            < self.period
        ):
            raise ValueError(
                f"{self.cover} is not a difference cover modulo {self.period}"
            )
        if self.period > self.window:
            raise ValueError("the period must not exceed the window")

    @cached_property
    def _anchor_factors(self) -> np.ndarray:
        return make_hash_multipliers(self.window - self.period + 1)

    @cached_property
    def _window_factors(self) -> list[np.ndarray]:
        return [make_hash_multipliers(self.window, seed) for seed in (1, 2)]

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of a text's anchors."""
        hashes = hash_words(text)
        starts = np.flatnonzero(self._has_anchor(len(hashes)))
        return starts, hash_ngrams(hashes, self._anchor_factors)[starts]

    def extensions(
        self, text: bytes, unique_anchors: dict | None
    ) -> tuple[np.ndarray, ...] | None:
        """Return the start positions and 128-bit hashes of the windows around repeated anchors."""
        starts = np.flatnonzero(self._is_candidate(len(text.split()), unique_anchors))
        if not len(starts):
            return None
        hashes = hash_words(text)
        return starts, *(
            hash_ngrams(hashes, multipliers)[starts]
            for multipliers in self._window_factors
        )

    def cut(
        self, text: bytes, unique_anchors: dict | None, unique_windows: dict | None
    ) -> tuple:
        """Remove a text's repeated windows and return the fields of ``_SPAN_REMOVAL_SCHEMA``."""
        n_words = len(text.split())
        repeated_mask = self._is_candidate(n_words, unique_anchors)
        repeated_mask &= ~_unpack_bitmap(unique_windows, len(repeated_mask))
        if not repeated_mask.any():
            return text, n_words, 0, []
        removed_mask = np.convolve(repeated_mask, np.ones(self.window, bool))
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        indent = text[: len(text) - len(text.lstrip())]
        kept_words = (
            word
            for word, is_removed in zip(
                _WORD_WITH_WHITESPACE_PATTERN.findall(text), removed_mask
            )
            if not is_removed
        )
        return (
            indent + b"".join(kept_words),
            n_words,
            removed_mask.sum(),
            list(map(tuple, spans)),
        )

    def _has_anchor(self, n_words: int) -> np.ndarray:
        n_starts = (
            n_words - len(self._anchor_factors) + 1 if n_words >= self.window else 0
        )
        anchor_mask = np.zeros(n_starts, bool)
        for remainder in self.cover:
            anchor_mask[remainder % self.period :: self.period] = True
        return anchor_mask

    def _is_candidate(self, n_words: int, unique_anchors: dict | None) -> np.ndarray:
        """Return a mask of the windows with a repeated anchor starting in their first period."""
        repeated_mask = self._has_anchor(n_words)
        if not len(repeated_mask):
            return repeated_mask
        repeated_mask &= ~_unpack_bitmap(unique_anchors, len(repeated_mask))
        return np.convolve(repeated_mask, np.ones(self.period, bool), "valid")


def remove_repeated_passages(
    docs: DataFrame,
    scheme: AnchorScheme = AnchorScheme(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (as word offsets).

    A word and its trailing whitespace are removed if the word lies in a window that also occurs
    elsewhere in the input, including in the same document. The passage is removed from every
    occurrence, so no tie-breaking is needed, and duplicate rows count as separate occurrences. Null
    texts are treated as empty, and texts shorter than a window are unchanged. Null or duplicate ids
    do not affect the result. Existing columns with the output names are replaced. Runtime is linear
    in the length of a text.
    """
    key = row_key(id_col, text_col)
    text = to_utf8_bytes(text_col)
    texts = docs.select(*key, text.alias("text"))

    with temporary_tables(docs.sparkSession, "anchors") as store_temp:
        anchors = apply_document_udf(
            lambda: scheme.anchors, _array_fields_ddl("start", "hash"), "text"
        )
        unique_anchors = store_temp(_unique_ngram_bitmaps(texts, anchors, "anchors"))
        windows = apply_document_udf(
            lambda: scheme.extensions,
            _array_fields_ddl("start", "high", "low"),
            "text",
            "anchors",
        )
        unique_windows = _unique_ngram_bitmaps(
            texts.join(unique_anchors, ROW_KEY, "left"), windows, "windows"
        )
        bitmaps = materialize(
            unique_anchors.join(unique_windows, ROW_KEY, "full"), "lone-runs"
        )

    bitmap_col = f"{unused_column_name(docs)}lone"
    docs_with_bitmaps = with_lookup_columns(
        docs, key, bitmaps, lambda row: {bitmap_col: row}
    )
    result = apply_document_udf(
        lambda: scheme.cut,
        _SPAN_REMOVAL_SCHEMA,
        text,
        f"{bitmap_col}.anchors",
        f"{bitmap_col}.windows",
    )
    return with_struct_fields(docs_with_bitmaps, result).drop(bitmap_col)


def _array_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} array<bigint>" for name in names)


def _unique_ngram_bitmaps(
    texts: DataFrame, ngrams: Column, output_col: str
) -> DataFrame:
    """Build a per-document bitmap of the start positions of n-grams whose hash occurs only once."""
    ngram_arrays = texts.select(
        *ROW_KEY, prevent_inlining(ngrams).alias("runs")
    ).select(*ROW_KEY, "runs.*")
    start_col, *hash_cols = ngram_arrays.drop(*ROW_KEY).columns
    unique_ngrams = (
        ngram_arrays.select(*ROW_KEY, F.inline(F.arrays_zip(start_col, *hash_cols)))
        .groupBy(*hash_cols)
        .agg(
            F.count("*").alias("copies"),
            *(F.min(name).alias(name) for name in (*ROW_KEY, start_col)),
        )
        .where("copies = 1")
    )
    blocks = unique_ngrams.groupBy(*ROW_KEY, F.expr("start div 64").alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, int(start % 64)))").alias("bits")
    )
    block_array = F.collect_list(F.struct("block", "bits"))
    bitmap = F.struct(
        block_array["block"].alias("block"), block_array["bits"].alias("bits")
    )
    return blocks.groupBy(*ROW_KEY).agg(bitmap.alias(output_col))


def _unpack_bitmap(bitmap: dict | None, length: int) -> np.ndarray:
    blocks = np.zeros(length // 64 + 1, "<i8")
    if bitmap:
        blocks[bitmap["block"]] = bitmap["bits"]
    return np.unpackbits(blocks.view(np.uint8), count=length, bitorder="little").view(
        bool
    )
