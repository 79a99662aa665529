from clickwake.jobs.counters import sql, totals
from clickwake.sinks.tables import UpsertTable
from clickwake.sources.tables import COUNTER_UPDATES
from tests.support import assert_matches_sql, to_multiset, parametrize_sql_cases


@parametrize_sql_cases(
    (totals.running_sum, sql.RUNNING_TOTALS),
    (totals.running_min_max_by, sql.RUNNING_EXTREME_UPDATES),
    (totals.counter_totals_stream, sql.COUNTER_TOTALS),
)
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)


def test_upserts_only_changed_counters_and_preserves_others(spark, live):
    job = live(totals.track_counter_totals, COUNTER_UPDATES)
    job.run([(1, 1, "a", 5), (2, 2, "b", 7)])
    job.run([(3, 3, "a", -5)])
    table = UpsertTable(spark, job.output, ["counter_key"])
    assert to_multiset(table.written_by(1)) == to_multiset([("a", 0, -5, 5)])
    assert to_multiset(table.read()) == to_multiset([("a", 0, -5, 5), ("b", 7, 7, 7)])
