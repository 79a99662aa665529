from clickwake.jobs.words import counts, sql
from tests.support import assert_matches_sql, to_multiset, parametrize_sql_cases


@parametrize_sql_cases(
    (counts.word_count_files, sql.WORD_COUNTS),
    (counts.word_count_stream, sql.WORD_COUNTS),
    (counts.running_word_count, sql.RUNNING_WORD_COUNTS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_rerun_overwrites_counts(spark, tmp_path):
    (input_dir := tmp_path / "texts").mkdir()
    (input_dir / "a.txt").write_text("to be\n\n to  \n")
    output_dir = str(tmp_path / "output")
    first_run_df = counts.count_words(spark, str(input_dir), output_dir)
    assert to_multiset(first_run_df) == to_multiset([("to", 2), ("be", 1), ("", 2)])
    counts.count_words(spark, str(input_dir), output_dir, keep_empty=False)
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        [("to", 2), ("be", 1)]
    )
