"""Loaders for the corpus tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from clickwake.llm.pieces import PieceVocabulary
from clickwake.llm.token_counts import load_ranks

PIECE_MODEL = "piece_bpe_32k.model"
BPE_RANKS = "byte_bpe_50k.tiktoken"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``pages`` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceVocabulary.load(_tokenizer_file_path(tokenizer_dir, PIECE_MODEL))


def load_bpe_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the byte-level BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_ranks(_tokenizer_file_path(tokenizer_dir, BPE_RANKS))


def _tokenizer_file_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
