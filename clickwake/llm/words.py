"""Word tokenization and n-gram hashing. Words are delimited by ASCII whitespace."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwake.functions.columns import ColumnOrName, as_column

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Coalesce null text to an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Return a text's UTF-8 bytes (empty for null), which ``bytes.split`` can split into words."""
    return text_or_empty(text).cast("binary")


def words(text: ColumnOrName) -> Column:
    """Split a text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def make_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return deterministic, odd, pseudorandom multipliers, one for each position in an n-gram."""
    return splitmix64(
        np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word of a text to 64 bits."""
    tokens = text.split()
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def hash_ngrams(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash every n-gram of ``len(multipliers)`` words to a signed 64-bit integer."""
    if len(hashes) < len(multipliers) or not len(hashes):
        return np.empty(0, np.int64)
    return np.correlate(hashes, multipliers, "valid").view(np.int64)
