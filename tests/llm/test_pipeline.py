import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string"
NOTICE = make_prose("notice", 60)
QUESTION = make_prose("question", 20)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    benchmark_df = documents(spark, [QUESTION], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def write_documents(spark, output_dir, rows):
    docs_df = documents(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    output_columns = (
        "kept",
        "n_words",
        "n_removed_lines",
        "component_id",
        "item_id",
        "decoded_text",
    )
    with_conflicting_columns(docs_df, *output_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return [*CONFLICTING_COLUMN_NAMES, *output_columns]


def test_applies_every_stage_and_retains_clean_documents(spark, corpus_dir):
    clean_texts = {doc_id: make_prose(doc_id, 80) for doc_id in range(10)} | {
        10: make_prose(10, 50_000)
    }
    rows = [
        (doc_id, f"{text}\n{NOTICE}", "en", f"site{doc_id}")
        for doc_id, text in clean_texts.items()
    ]
    clean_texts |= {11: make_prose(11, 80), None: make_prose(12, 80)}
    rows += [(11, clean_texts[11], None, None)] * 2 + [
        (None, clean_texts[None], "en", "a")
    ]
    rejected_texts = [
        None,
        "",
        make_prose(20, 80).upper(),
        NOTICE,
        make_prose(3, 78),
        f"{make_prose(21, 60)} {QUESTION}",
    ]
    rows += [(20 + i, text, "en", "a") for i, text in enumerate(rejected_texts)]
    extra_columns = write_documents(spark, corpus_dir, rows)

    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert to_multiset(
        encoded_df.select("doc_id", "text", "n_chars", "round_trip")
    ) == to_multiset(
        (doc_id, text, len(text), True) for doc_id, text in clean_texts.items()
    )
    assert all(
        row[name] == f"my {name}"
        for row in encoded_df.take(1)
        for name in extra_columns
    )
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert (
        encoded_df.drop("token_ids", "n_tokens", "round_trip").schema == input_df.schema
    )


def test_downstream_stages_preserve_null_and_empty_texts(spark, corpus_dir):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "", "en", "b")]
    write_documents(spark, corpus_dir, rows)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:]:
        result_df = stage(spark, docs_df, corpus_dir).select(
            "doc_id", "text", "n_chars"
        )
        assert to_multiset(result_df) == to_multiset(
            [(1, None, None), (2, "", 0), (3, "", 0)]
        )


def test_empty_corpus_produces_empty_output(spark, corpus_dir):
    write_documents(spark, corpus_dir, [])
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
