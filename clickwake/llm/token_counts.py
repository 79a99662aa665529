"""Incremental token counting: update counts after edits without re-encoding the whole text.

A byte-level BPE tokenizer first splits a text into pre-tokens, and no token crosses a pre-token
boundary. So a text can be split into *leaves*, short chunks of whole pre-tokens, whose counts are
additive. Each document has a segment tree of its leaves' character and token counts, as a column
that can be stored alongside the text. An edit descends the tree to the affected leaves, re-encodes
only those, and updates the sums on the path back to the root.
"""

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.llm.frames import (
    apply_document_udf,
    with_struct_fields,
    with_lookup_columns,
)

LEAF_CHARS = 128

# The pre-tokenizer regex of GPT-2's byte-level BPE, which rank files do not include.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that hold in any context: before a space or line feed that follows a
# non-whitespace character, and before punctuation that follows a Chinese or Japanese character.
_SAFE_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \n]|(?<=[ぁ-ゖ一-龥])[、。，]")

_TOKEN_TREE_SCHEMA = (
    "token_tree struct<chars: array<bigint>, tokens: array<bigint>>, n_tokens bigint"
)

Edit = tuple[int, int, str]
TokenCounter = Callable[[str], int]


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a BPE vocabulary that has one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def count_tokens(
    docs: DataFrame,
    ranks: dict[bytes, int],
    leaf_chars: int = LEAF_CHARS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` column required by :func:`apply_edits`.

    Null and empty texts have no tokens, and special tokens are encoded as ordinary text. Each row
    is processed independently and in full, without a shuffle, so duplicate rows and null ids need
    no special handling. Existing columns with the output names are replaced.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def make_tree_builder() -> Callable:
        return partial(
            _build_token_tree, _make_token_counter(broadcast_ranks.value), leaf_chars
        )

    return with_struct_fields(
        docs,
        apply_document_udf(
            make_tree_builder, _TOKEN_TREE_SCHEMA, F.make_valid_utf8(text_col)
        ),
    )


def with_edits(docs: DataFrame, edits: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add an ``edits`` array of each document's ``start``, ``length`` and ``replacement`` rows.

    Edits with a null or unmatched id are ignored.
    """
    edit_array = F.collect_set(F.struct("start", "length", "replacement")).alias(
        "edits"
    )
    edits_by_doc = edits.groupBy(id_col).agg(edit_array)
    return with_lookup_columns(
        docs, [F.col(id_col)], edits_by_doc, lambda row: {"edits": row["edits"]}
    )


def apply_edits(
    docs: DataFrame,
    ranks: dict[bytes, int],
    leaf_chars: int = LEAF_CHARS,
    text_col: str = "text",
    edits_col: str = "edits",
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens`, updating ``token_tree`` and ``n_tokens``.

    Each row has an array of edits, each replacing ``length`` code points from ``start`` (a 0-based
    offset into the unedited text) with ``replacement``. The result can be edited again. It also has
    ``n_encoded_chars`` (the number of characters re-encoded) and ``n_rejected_edits``; existing
    columns with these names are replaced.

    Edits are deduplicated and applied in order of start, length and replacement. An edit is
    rejected if it has no position, is out of bounds, or overlaps an earlier one. A null replacement
    is a deletion, a null array is a no-op, and a null text is treated as empty when edited.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def make_editor() -> Callable:
        return partial(
            _apply_document_edits,
            _make_token_counter(broadcast_ranks.value),
            leaf_chars,
        )

    schema = f"`{text_col}` string, {_TOKEN_TREE_SCHEMA}, n_encoded_chars bigint, n_rejected_edits bigint"
    text = F.make_valid_utf8(text_col)
    return with_struct_fields(
        docs, apply_document_udf(make_editor, schema, text, "token_tree", edits_col)
    )


@dataclass
class _SegmentTree:
    """Character and token sums in heap order: node i has children 2i and 2i + 1, leaves last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "_SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at, or nearest to, a character position."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replaced(self, changes: dict[int, list[tuple[int, int]]]) -> "_SegmentTree":
        """Replace each changed leaf with zero or more new leaves."""
        if any(len(leaves) > 1 for leaves in changes.values()):
            nodes = range(len(self.chars) // 2, len(self.chars))
            leaf_groups = (
                changes.get(node, [(self.chars[node], self.tokens[node])])
                for node in nodes
            )
            return self.over(
                [leaf for group in leaf_groups for leaf in group if leaf[0]]
            )
        for node, leaves in changes.items():
            self.chars[node], self.tokens[node] = leaves[0] if leaves else (0, 0)
            while node := node // 2:
                self._add_up(node)
        return self

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _EditRegion:
    """A range of consecutive leaves, with its character span and the edits it contains."""

    first_leaf: int
    last_leaf: int
    start: int
    stop: int
    edits: list[Edit]


def _make_token_counter(ranks: dict[bytes, int]) -> TokenCounter:
    encoding = tiktoken.Encoding(
        "", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _split_into_leaves(
    count: TokenCounter, leaf_chars: int, text: str
) -> list[tuple[int, int]]:
    """Split a text into leaves of at least ``leaf_chars`` and count their characters and tokens."""
    leaves, start = [], 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(
            text, start + leaf_chars, len(text) - leaf_chars // 2
        )
        stop = boundary.start() if boundary else len(text)
        leaves.append((stop - start, count(text[start:stop])))
        start = stop
    return leaves


def _build_token_tree(count: TokenCounter, leaf_chars: int, text: str | None) -> tuple:
    tree = _SegmentTree.over(_split_into_leaves(count, leaf_chars, text or ""))
    return vars(tree), tree.tokens[1]


def _apply_document_edits(
    count: TokenCounter,
    leaf_chars: int,
    text: str | None,
    sums: dict,
    requested: list | None,
) -> tuple:
    tree, old_text = _SegmentTree(**sums), text or ""
    edits, n_rejected = _validate_edits(requested or [], len(old_text))
    changes, n_encoded = {}, 0
    for region in _group_edits_by_region(tree, edits):
        patched = _patch_text(old_text, region.start, region.stop, region.edits)
        leaves = iter(_split_into_leaves(count, leaf_chars, patched))
        for node in range(region.first_leaf, region.last_leaf):
            changes[node] = [next(leaves, (0, 0))]
        changes[region.last_leaf] = list(leaves)
        n_encoded += len(patched)
    tree = tree.replaced(changes)
    new_text = _patch_text(old_text, 0, len(old_text), edits) if edits else text
    return new_text, vars(tree), tree.tokens[1], n_encoded, n_rejected


def _validate_edits(
    requested: list[dict | None], n_chars: int
) -> tuple[list[Edit], int]:
    """Return the valid edits as (start, stop, replacement) tuples, and the number rejected."""
    non_null_edits = [
        edit
        for edit in requested
        if edit and None not in (edit["start"], edit["length"])
    ]
    distinct_edits = {
        (edit["start"], edit["start"] + edit["length"], edit["replacement"] or "")
        for edit in non_null_edits
    }
    valid_edits, prev_stop = [], 0
    for start, stop, replacement in sorted(distinct_edits):
        if prev_stop <= start <= stop <= n_chars:
            valid_edits.append((start, stop, replacement))
            prev_stop = stop
    return valid_edits, len(requested) - len(non_null_edits) + len(
        distinct_edits
    ) - len(valid_edits)


def _group_edits_by_region(
    tree: _SegmentTree, edits: list[Edit]
) -> Iterator[_EditRegion]:
    """Group edits by the leaves they affect.

    A boundary depends on the character on either side, so an edit's range is extended by one
    character each way. Each region therefore begins and ends at a boundary that no edit can move.
    """
    region = None
    for edit in edits:
        first_leaf, start = tree.leaf_at(edit[0] - 1)
        last_leaf, last_start = tree.leaf_at(edit[1])
        if region and first_leaf > region.last_leaf:
            yield region
            region = None
        region = region or _EditRegion(first_leaf, last_leaf, start, start, [])
        region.last_leaf, region.stop = last_leaf, last_start + tree.chars[last_leaf]
        region.edits.append(edit)
    if region:
        yield region


def _patch_text(text: str, start: int, stop: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_stop, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_stop
    return "".join(parts) + text[start:stop]
