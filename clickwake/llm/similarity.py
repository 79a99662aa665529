"""Shingling, MinHash sketching and exact Jaccard comparison, run inside near-duplicate tasks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_128_digest

from clickwake.llm.words import (
    make_hash_multipliers,
    hash_ngrams,
    splitmix64,
    hash_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = np.uint64(48)
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashSimilarity:
    """The Jaccard threshold for near duplicates and the LSH sketch used to find candidates.

    With 64 bands of 5 coordinates, the probability that a pair shares no band is about 1e-7 at
    exactly 75 percent similarity and about 1e-10 at 80 percent.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 64
    band_width: int = 5

    @cached_property
    def _shingle_factors(self) -> np.ndarray:
        return make_hash_multipliers(self.shingle_words)

    @cached_property
    def _bin_factors(self) -> np.ndarray:
        return make_hash_multipliers(self.bands * self.band_width, seed=1)

    @cached_property
    def _round_seeds(self) -> np.ndarray:
        return make_hash_multipliers(2 * self.bands * self.band_width, seed=2)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return distinct shingles as sorted 64-bit hashes. Short text yields a single shingle."""
        hashes = hash_words(text.lower())
        shingles = np.sort(hash_ngrams(hashes, self._shingle_factors[: len(hashes)]))
        return shingles[_run_starts(shingles)]

    def summary(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the size of a text's shingle set, a digest of the set, and one key per band."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        coordinates = splitmix64(self.sketch(shingles)) * self._bin_factors
        band_keys = coordinates.reshape(self.bands, self.band_width).sum(axis=1)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            band_keys.view(np.int64),
        )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return the fast similarity sketch of Dahlgaard, Knudsen and Thorup (FOCS 2017).

        For t bins, each of the first t rounds hashes every shingle to a random bin. Round t + i
        assigns all shingles to bin i, so no bin stays empty. Each bin keeps its minimum value, and
        values increase with each round, so iteration can stop once all bins are filled. The
        fraction of matching coordinates in two sketches obeys Chernoff bounds around the Jaccard
        similarity.
        """
        n_bins = self.bands * self.band_width
        sketch = np.full(n_bins, _EMPTY_BIN, np.uint64)
        rounds_per_batch = 4 * n_bins // len(shingles) + 1
        for start in range(0, 2 * n_bins, rounds_per_batch):
            rounds = np.arange(
                start, min(start + rounds_per_batch, 2 * n_bins), dtype=np.uint64
            )
            rounds = rounds[:, None]
            hashes = splitmix64(shingles.view(np.uint64) ^ self._round_seeds[rounds])
            bins = np.where(rounds < n_bins, hashes, rounds) % np.uint64(n_bins)
            values = (rounds << _ROUND_SHIFT) | (hashes >> (64 - _ROUND_SHIFT))
            np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
            if sketch.max() != _EMPTY_BIN:
                break
        return sketch

    def groups(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Given concatenated sets, return the minimum index in each set's connected component."""
        intersections = _intersection_sizes(shingles, sizes)
        adjacency = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        roots = np.full(len(sizes), -1)
        for start in range(len(sizes)):
            frontier = [start] if roots[start] < 0 else []
            while len(frontier):
                roots[frontier] = start
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return roots


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the set-shingle incidence matrix times its transpose.

    Shingles that occur in the same sets are first merged into one weighted column. Similar texts
    share long passages, so few columns remain.
    """
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = _run_starts(shingles[order])
    posting_digests = np.add.reduceat(splitmix64(set_ids.view(np.uint64)), starts)
    _, merged, weights = np.unique(
        posting_digests, return_inverse=True, return_counts=True
    )
    columns = np.repeat(merged, np.diff(starts, append=len(shingles)))

    intersections = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[offset : offset + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= offset) & (columns < offset + len(batch_weights))
        incidence = np.zeros((len(sizes), len(batch_weights)))
        incidence[set_ids[in_batch], columns[in_batch] - offset] = 1
        intersections += (incidence * batch_weights) @ incidence.T
    return intersections
