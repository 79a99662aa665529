"""Report queries that run each operator with default settings on the full corpus in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm.boilerplate import remove_boilerplate
from clickwake.llm.decontamination import mark_contamination
from clickwake.llm.near_duplicates import group_near_duplicates
from clickwake.llm.pieces import decode_pieces, encode_pieces
from clickwake.llm.quality import BASE_POLICY, apply_policy, rule_ablations, rule_ledger
from clickwake.llm.sharding import assign_shards
from clickwake.llm.substrings import remove_repeated_passages
from clickwake.llm.tables import load_table, load_piece_vocabulary
from clickwake.llm.words import to_utf8_bytes, words
from clickwake.plans.lineage import materialize

SHARDS = 16


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines shared by ten or more sources."""
    cleaned = remove_boilerplate(load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage and which item it matches."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    marked = mark_contamination(docs, benchmark)
    return marked.select("doc_id", "contaminated", "item_id", "n_matched_tokens")


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    vocabulary = load_piece_vocabulary()
    encoded = encode_pieces(load_table(spark, data_dir, "documents"), vocabulary)
    round_trip = F.col("decoded_text").eqNullSafe(F.col("text")).alias("round_trip")
    return decode_pieces(encoded, vocabulary).select(
        "doc_id", "n_tokens", "token_ids", round_trip
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    grouped = group_near_duplicates(load_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and report word counts and a digest of the kept text."""
    deduped = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    digest = F.sha2(F.array_join(words("kept_text"), " "), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shuffled shards, with its text size and checksum.

    ``size`` includes one byte for a separator. Shards are balanced by row count (``rows``), so
    adding a shard reassigns most rows and ``grown_shard`` is always null.
    """
    return assign_shards(load_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_no",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and results for base and current policies."""
    return apply_policy(_materialize_rule_results(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.accepts()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each policy keeps, with and without each of its rules."""
    return rule_ablations(_materialize_rule_results(spark, data_dir))


def _materialize_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return materialize(rule_ledger(docs).drop("text"), "rule-ledger")
