"""Batch, streaming and running word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.text import tokens
from clickwake.operators.running import running_sums
from clickwake.sinks.tables import UpsertTable, replace_table
from clickwake.sources.lines import append_lines, read_lines
from clickwake.sources.tables import LINE_ARRIVAL_ORDER, TEXT_LINES
from clickwake.storage import create_scratch_folder
from clickwake.streaming.job import RunOptions, StreamJob
from clickwake.streaming.outputs import upsert_writer
from clickwake.streaming.replay import replay


def count_tokens(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Count space-separated tokens in a batch or streaming DataFrame, without normalizing them."""
    words = lines.select(F.explode(tokens("line", keep_empty)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("word_count"))


def count_words(
    spark: SparkSession, texts: str, output: str, keep_empty: bool = True
) -> DataFrame:
    """Count the words in a directory of text files, overwriting any previous output."""
    return replace_table(count_tokens(read_lines(spark, texts), keep_empty), output)


def track_word_counts(
    spark: SparkSession,
    texts: str,
    output: str,
    state: str,
    keep_empty: bool = True,
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert word counts into the output table as text files arrive."""
    job = StreamJob(spark, state, options)
    counts = count_tokens(job.read_lines(texts), keep_empty)
    job.run({"counts": upsert_writer(counts, output, ["word"])})


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored lines as text files and count the words in those files."""
    scratch_dir = create_scratch_folder(spark, "words")
    append_lines(TEXT_LINES.load(spark, data_dir), f"{scratch_dir}/texts")
    return count_words(spark, f"{scratch_dir}/texts", f"{scratch_dir}/counts")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts after replaying all stored lines as a stream of text files."""
    output = replay(
        track_word_counts, TEXT_LINES.load(spark, data_dir), land=append_lines
    )
    return UpsertTable(spark, output, ["word"]).read()


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's running count at every occurrence, ordered by line arrival and token position."""
    words = (
        TEXT_LINES.load(spark, data_dir)
        .select(
            *LINE_ARRIVAL_ORDER, F.posexplode(tokens("line")).alias("token_no", "word")
        )
        .withColumn("token_no", F.col("token_no") + 1)
    )
    order_cols = [*LINE_ARRIVAL_ORDER, "token_no"]
    running_counts = running_sums(
        words, ["word"], order_cols, {"running_count": F.lit(1)}
    )
    return running_counts.select("line_id", "token_no", "word", "running_count")
