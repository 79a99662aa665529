"""Determine which pieces of a BPE vocabulary can be adjacent in a tokenization.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on
ties. A sequence of pieces is the BPE tokenization of its text if and only if the same holds for
each adjacent pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A
left-to-right search restricted to such pairs therefore reproduces the model's tokenization.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache, partial
from itertools import pairwise

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 17

# For each merge inside a piece: its score, and the first and last symbol just before that merge.
_MergeHistory = tuple[tuple[float, str, str], ...]


class MergeRules:
    """BPE merge rules derived from piece scores. Recent results are cached."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history = cache(partial(_merge_history, scores=scores))
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)

    def can_form(self, piece: str) -> bool:
        """Return whether BPE merges a piece's characters into that piece."""
        return self._history(piece) is not None

    def _may_follow(self, left: str, right: str) -> bool:
        return _is_compatible_pair(
            self._history(left), self._history(right), self._scores
        )


def _merge_history(piece: str, scores: Mapping[str, float]) -> _MergeHistory | None:
    """Return the merges that build a piece from its characters, or None if BPE cannot form it."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, _NO_MERGE_SCORE)
            for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores)
        if best_score == _NO_MERGE_SCORE:
            return None
        history.append((best_score, symbols[0], symbols[-1]))
        best_idx = pair_scores.index(best_score)
        symbols[best_idx : best_idx + 2] = [symbols[best_idx] + symbols[best_idx + 1]]
    return (*history, (_NO_MERGE_SCORE, piece, piece))


def _is_compatible_pair(
    left: _MergeHistory, right: _MergeHistory, scores: Mapping[str, float]
) -> bool:
    """Return whether two adjacent pieces both form fully, with no merge across their boundary."""
    left_idx = right_idx = 0
    while True:
        left_score, _, left_tail = left[left_idx]
        right_score, right_head, _ = right[right_idx]
        boundary_score = scores.get(left_tail + right_head, _NO_MERGE_SCORE)
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if right_score > left_score:
            right_idx += 1
        elif left_score == _NO_MERGE_SCORE:
            return True
        else:
            left_idx += 1
