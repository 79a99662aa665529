"""Text encoding and decoding with a SentencePiece vocabulary.

An Aho-Corasick automaton over all pieces scans the text once. At each character, its output links
list every piece that ends there, and each match updates the best score for that position (Viterbi).
For a unigram model this reproduces the model's segmentation. For a BPE model, a piece is considered
only if the merge rules allow it after the previous piece, so the best path matches that model too.
"""

import math
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickwake.llm.frames import apply_document_udf, with_struct_fields
from clickwake.llm.merges import MergeRules

_SPACE_MARK = "▁"

# Pre-tokenization patterns, finest first: split around Latin letter runs, before spaces, or never.
_SEGMENT_PATTERNS = (" *(?:[A-Za-zÀ-ɏ]+|[^A-Za-zÀ-ɏ ]+)| +", " *[^ ]+| +", "(?s).+")
_SEGMENT_CACHE_SIZE = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 64

# Score penalty for byte fallback, relative to the lowest-scoring piece.
_FALLBACK_PENALTY = 10


class _PathStep(NamedTuple):
    """One piece in a Viterbi path."""

    piece: str
    score: float
    packed_ids: bytes


class _BestPathCache(dict):
    """Computes each segment's best path on demand. Caches short segments and clears when full."""

    def __init__(self, solve: Callable[[str], bytes]):
        super().__init__()
        self._solve = solve

    def __missing__(self, segment: str) -> bytes:
        path = self._solve(segment)
        if len(self) >= _SEGMENT_CACHE_SIZE:
            self.clear()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = path
        return path


@dataclass(frozen=True, eq=False)
class PieceVocabulary:
    """Maps ``pieces`` to ids and scores, and ids to decoded bytes. Spaces are stored unescaped.

    If ``follows_merges`` is set, only segmentations that BPE yields with these scores are allowed.
    """

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    adds_space: bool
    follows_merges: bool = False

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        """Load a lossless model: one with byte fallback that does not normalize its input.

        Integer scores indicate a BPE model. User-defined symbols are treated as ordinary pieces.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "A  ﬁ\n"
        actual = model.normalize(probe).replace(_SPACE_MARK, " ")
        if not all(map(model.is_byte, byte_ids)) or actual not in (probe, f" {probe}"):
            raise ValueError(
                f"{model_file} needs byte fallback and the identity normalization"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        texts = [model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids]
        scores = [model.get_score(i) for i in ids]
        is_bpe = all(score.is_integer() for score in scores)
        pieces = dict(zip(texts, zip(ids, _zipf_scores(scores) if is_bpe else scores)))

        bytes_by_id = dict(zip(ids, map(str.encode, texts)))
        bytes_by_id.update(
            {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        )
        surfaces = [
            bytes_by_id.get(i) or model.decode([i]).encode() for i in range(len(model))
        ]
        return cls(
            pieces,
            surfaces,
            byte_ids,
            adds_space=actual != probe,
            follows_merges=is_bpe,
        )

    def encoder(self) -> Callable[[str | None], np.ndarray | None]:
        """Build the automaton and return a function that encodes text as token ids."""
        scores = {piece: score for piece, (_, score) in self.pieces.items()}
        rules = MergeRules(scores) if self.follows_merges else None
        automaton = self._automaton(rules)

        def find_best_path(text: str) -> bytes:
            # No piece spans a position where no piece ends, so scores can restart from zero there.
            best_score = [0.0] * (len(text) + 1)
            last_step = [None] * (len(text) + 1)
            for last_index, step in automaton.iter(text):
                end = last_index + 1
                # The merge rules allow exactly one path to each position.
                if rules and last_step[end]:
                    continue
                start = end - len(step.piece)
                prev_step = last_step[start]
                if (
                    rules
                    and prev_step
                    and not rules.may_follow(prev_step.piece, step.piece)
                ):
                    continue
                score = best_score[start] + step.score
                if last_step[end] is None or score > best_score[end]:
                    best_score[end], last_step[end] = score, step
            path, end = [], len(text)
            while end:
                step = last_step[end]
                path.append(step.packed_ids if step else self._spelled(text[end - 1]))
                end -= len(step.piece) if step else 1
            return b"".join(reversed(path))

        # Every path passes through the boundaries that no piece spans, so the segments between
        # them can be encoded independently and frequent ones cached.
        patterns = map(re.compile, _SEGMENT_PATTERNS)
        pattern = next(p for p in patterns if all(map(p.fullmatch, self.pieces)))
        encode_segment = _BestPathCache(find_best_path).__getitem__

        def encode(text: str | None) -> np.ndarray | None:
            if text is None:
                return None
            if text and self.adds_space:
                text = f" {text}"
            return np.frombuffer(
                b"".join(map(encode_segment, pattern.findall(text))), np.int32
            )

        return encode

    def _automaton(self, rules: MergeRules | None) -> ahocorasick.Automaton:
        """Map each piece, and each character that occurs only inside pieces, to its path step."""
        automaton = ahocorasick.Automaton()
        fallback_score = (
            min(score for _, score in self.pieces.values()) - _FALLBACK_PENALTY
        )
        for char in set("".join(self.pieces)) - set(self.pieces):
            automaton.add_word(
                char, _PathStep(char, fallback_score, self._spelled(char))
            )
        for piece, (piece_id, score) in self.pieces.items():
            if rules is None or rules.can_form(piece):
                automaton.add_word(
                    piece, _PathStep(piece, score, array("i", [piece_id]).tobytes())
                )
        automaton.make_automaton()
        return automaton

    def _spelled(self, char: str) -> bytes:
        return array("i", [self.byte_ids[byte] for byte in char.encode()]).tobytes()


def _zipf_scores(priorities: list[float]) -> list[float]:
    """Convert merge priorities to log-probabilities using Zipf's law, preserving order and ties."""
    ranks = np.unique(np.negative(priorities), return_inverse=True)[1] + 1
    return (-np.log(ranks) - math.log((1 / ranks).sum())).tolist()


@lru_cache(maxsize=1)
def _shared_encoder(
    vocabulary: PieceVocabulary,
) -> Callable[[str | None], np.ndarray | None]:
    """Return an encoder whose automaton and segment cache are shared by a Python worker's tasks."""
    return vocabulary.encoder()


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the highest-scoring segmentation of each text, and ``n_tokens``.

    Out-of-vocabulary characters use byte fallback, so decoding is lossless. U+2581 also uses byte
    fallback, whereas the SentencePiece library would convert it to a space. Ties are broken in
    favor of the segmentation with the longer last piece.

    Null text yields nulls, and empty text yields no ids. Rows are encoded independently, in linear
    time and without a shuffle, so duplicate rows and null ids need no special handling. Existing
    columns with the two output names are overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    text = F.make_valid_utf8(text_col)
    ids = apply_document_udf(
        lambda: _shared_encoder(broadcast_vocab.value), "array<int>", text
    )
    encoded = with_struct_fields(docs, F.struct(ids.alias("token_ids")))
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


def decode_pieces(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    ids_col: str = "token_ids",
    text_col: str = "decoded_text",
) -> DataFrame:
    """Decode each array of token ids into ``text_col``, overwriting that column if it exists.

    A null array yields null, and an empty array yields an empty string. Control ids are skipped.
    Null ids, out-of-vocabulary ids and byte pieces that are not valid UTF-8 decode to U+FFFD.

    Decoding runs in the JVM. Otherwise, a task that also encodes would need two Python workers,
    and since workers are reused for either role, each would eventually hold an encoder in memory.
    """
    hex_surfaces = [surface.hex() for surface in (*vocabulary.surfaces, "�".encode())]
    # Spark constant-folds this split. A list would be sent to the JVM one element at a time.
    surfaces = F.split(F.lit(",".join(hex_surfaces)), ",")

    def lookup_surface(piece_id: Column) -> Column:
        return F.coalesce(
            F.get(surfaces, piece_id.try_cast("int")), F.lit(hex_surfaces[-1])
        )

    decoded_bytes = F.unhex(F.array_join(F.transform(ids_col, lookup_surface), ""))
    text = F.make_valid_utf8(decoded_bytes.cast("string"))
    if vocabulary.adds_space:
        text = F.regexp_replace(text, r"\A ", "")
    return with_struct_fields(df, F.struct(text.alias(text_col)))
