from clickwake.jobs.shaping import fields, outputs, sql
from clickwake.sources.tables import PAGE_VIEWS
from clickwake.streaming.job import StreamJob
from clickwake.streaming.outputs import append_writer
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    parametrize_sql_cases,
)


@parametrize_sql_cases(
    (fields.home_page_views, sql.HOME_PAGE_VIEWS),
    (fields.emit_by_rule, sql.REPEATED_VIEWS),
    (fields.scalar_functions, sql.DERIVED_FIELDS),
    (outputs.split_by_filters, sql.VIEW_BRANCHES),
    (outputs.click_routing_stream, sql.ROUTED_VIEWS),
    (outputs.partition_by_remainder, sql.SHARDED_VIEWS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_rebalanced_outputs_are_even_and_complete(spark, data_dir):
    rebalanced_df = outputs.rebalance_files(spark, data_dir)
    source_sql = "SELECT view_id, user_id, url, ts_ms FROM page_views"
    assert_matches_sql(rebalanced_df.drop("output_no"), data_dir, source_sql)
    row_counts = to_multiset(rebalanced_df.select("output_no"))
    assert sorted(row_counts) == [(0,), (1,), (2,), (3,)]
    assert max(row_counts.values()) - min(row_counts.values()) <= 1


def test_row_transforms_support_streaming_dataframes(spark, live):
    def run_transforms(spark, views, output, state, options):
        job = StreamJob(spark, state, options)
        stream_df = job.read(PAGE_VIEWS, views)
        output_dfs = {
            **outputs.split_views_into_branches(stream_df),
            "mentions": fields.filter_views_by_url_keyword(stream_df, "home"),
            "repeats": fields.replicate_views_by_user(stream_df, {"guest": 2}),
        }
        job.run(
            {
                name: append_writer(df, f"{output}/{name}")
                for name, df in output_dfs.items()
            }
        )

    job = live(run_transforms, PAGE_VIEWS)
    job.run([(1, 1, "guest", "/home", 0), (2, 2, None, None, None)])
    expected = dict(
        guest=[1], monitor=[], home=[1], rest=[2], mentions=[1], repeats=[1, 1]
    )
    for name, view_ids in expected.items():
        output_rows = spark.read.parquet(f"{job.output}/{name}").collect()
        assert [row.view_id for row in output_rows] == view_ids


def test_stream_output_is_partitioned_by_branch(spark, live):
    job = live(outputs.split_views, PAGE_VIEWS)
    job.run([(1, 1, "guest", "/home", 0)])
    job.run([(2, 2, "Guest", "/Home", 0)])
    output_df = spark.read.parquet(job.output).select("branch", "view_id")
    assert to_multiset(output_df) == to_multiset(
        [("guest", 1), ("home", 1), ("rest", 2)]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(fields.home_page_views(spark, sample_dir))
    assert "StringContains(url,home)" in plan
    assert "ReadSchema: struct<view_id:bigint,user_id:string,url:string>" in plan
    assert "EqualTo(user_id,guest)" in get_physical_plan(
        fields.emit_by_rule(spark, sample_dir)
    )
