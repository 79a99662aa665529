"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` contains the tables
``documents.parquet`` and ``benchmark.parquet``, and ``TOKENIZER_DIR`` is the tokenizer directory.

Every stage takes ``(spark, docs, sf_dir)``, processes texts of any length without truncation, and
returns an empty DataFrame for empty input. All but the last preserve the input columns, including
extra columns of any name. Nulls in columns other than ``text`` never cause a row to be dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm.boilerplate import remove_boilerplate
from clickwake.llm.decontamination import filter_uncontaminated
from clickwake.llm.near_duplicates import keep_one_per_group
from clickwake.llm.pieces import decode_pieces, encode_pieces
from clickwake.llm.quality import keep_passing
from clickwake.llm.tables import load_table, load_piece_vocabulary
from clickwake.llm.words import WORD_PATTERN
from clickwake.plans.lineage import materialize, temporary_tables
from clickwake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Duplicate rows are preserved.
    """
    return keep_passing(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only boilerplate.

    ``n_chars`` is recomputed for modified texts. Null texts, empty texts and duplicate rows are
    preserved.
    """
    metadata = F.struct("*").dropFields("text").alias("row")
    cleaned_df = remove_boilerplate(docs.select("doc_id", "source", "text", metadata))
    is_modified = F.col("n_removed_lines") > 0
    row = F.col("row")
    columns = {name: row[name] for name in docs.columns}
    columns["text"] = F.col("text")
    columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(row["n_chars"])
    filtered_df = cleaned_df.where(~is_modified | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.select(*(columns[name].alias(name) for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and deduplicate identical rows.

    All rows whose text contains no words are preserved.
    """
    return keep_one_per_group(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are preserved."""
    return filter_uncontaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    All rows are preserved, and a null text yields null ids. Existing columns with these names are
    overwritten.
    """
    vocabulary = load_piece_vocabulary()
    decoded_df = decode_pieces(
        encode_pieces(docs, vocabulary), vocabulary, text_col="round_trip"
    )
    return decoded_df.withColumn(
        "round_trip", F.col("round_trip").eqNullSafe(F.col("text"))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage, so losing an executor requires
    recomputing at most part of one stage.
    """
    docs = load_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with temporary_tables(spark, "pipeline") as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
