import zlib

from pyspark.sql import functions as F

from clickwake.llm import queries, sql
from clickwake.llm.tables import load_table
from tests.support import assert_matches_sql, to_multiset, parametrize_sql_cases


@parametrize_sql_cases(
    (queries.documents_without_boilerplate, sql.DOCUMENTS_WITHOUT_BOILERPLATE),
    (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    (queries.repeated_passages, sql.REPEATED_PASSAGES),
    (queries.quality_verdicts, sql.QUALITY_VERDICTS),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


def test_tokenization_round_trips_every_sample_document(spark, sample_dir):
    encoded_df = queries.piece_round_trips(spark, sample_dir)
    assert to_multiset(encoded_df.select("round_trip")).keys() == {(True,)}


def test_detects_every_verbatim_benchmark_item_in_sample(spark, sample_dir):
    items = [row.text for row in load_table(spark, sample_dir, "benchmark").collect()]
    docs = load_table(spark, sample_dir, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    contaminated_rows = (
        queries.benchmark_overlaps(spark, sample_dir).where("contaminated").collect()
    )
    assert expected_ids and expected_ids <= {row.doc_id for row in contaminated_rows}


def test_manifest_records_size_and_checksum_for_every_document(spark, sample_dir):
    docs = load_table(spark, sample_dir, "documents").collect()
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    manifest_df = queries.shard_manifest(spark, sample_dir).select(
        "doc_id", "size", "text_crc32"
    )
    assert to_multiset(manifest_df) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )


def test_ablation_counts_match_quality_verdicts(spark, sample_dir):
    n_kept = queries.quality_verdicts(spark, sample_dir).where("kept").count()
    current_policy_df = queries.quality_rule_ablations(spark, sample_dir).where(
        F.col("policy_version") == 3
    )
    assert {row.n_kept for row in current_policy_df.collect()} == {n_kept}
