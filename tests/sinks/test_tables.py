import pytest

from clickwake.sinks.archive import TextArchive
from clickwake.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from tests.support import to_multiset, frame


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, value int", pairs)


@pytest.fixture
def upsert_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "COMPACT_EVERY", 2)
    return lambda: UpsertTable(spark, str(tmp_path), ["key"])


def test_append_is_idempotent_and_read_skips_uncommitted_versions(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path))
    table.append(rows(("a", 1)), 0)
    table.append(rows(("b", 2)), 1)
    table.append(rows(("b", 2)), 1)
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    uncommitted_writer = rows(("c", 3)).write.option(success_marker_option, False)
    uncommitted_writer.parquet(f"{tmp_path}/version=2")
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])


def test_restarted_job_cannot_append_version_older_than_existing_output(
    spark, tmp_path, rows
):
    AppendTable(spark, str(tmp_path)).append(rows(("a", 1)), 1)
    AppendTable(spark, str(tmp_path)).append(rows(("a", 1)), 1)
    with pytest.raises(FileExistsError):
        AppendTable(spark, str(tmp_path)).append(rows(("b", 2)), 0)


def test_upserts_survive_compaction_and_version_replay(upsert_table, rows):
    table, expected = upsert_table(), {}
    for version, key in [
        (0, "a"),
        (1, "b"),
        (2, "a"),
        (2, "a"),
        (5, None),
        (6, "b"),
        (6, "b"),
    ]:
        table.upsert(rows((key, version)), version)
        expected[key] = version
        assert dict(upsert_table().read().collect()) == expected
    assert table.versions() == [5, 6]
    lookup_keys_df = rows(("b", 0), ("c", 0)).select("key")
    assert to_multiset(table.read_before(6, lookup_keys_df)) == to_multiset([("b", 1)])


def test_replacing_upsert_table_drops_existing_keys(upsert_table, rows):
    upsert_table().upsert(rows(("old", 1)))
    upsert_table().replace(rows(("a", 1)))
    upsert_table().upsert(rows(("b", 2)))
    assert to_multiset(upsert_table().read()) == to_multiset([("a", 1), ("b", 2)])


def test_retention_preserves_snapshots_from_previous_runs(spark, tmp_path, rows):
    SnapshotTable(spark, str(tmp_path)).write(rows(("a", 0)), 0)
    table = SnapshotTable(spark, str(tmp_path))
    for version in range(1, 6):
        table.write(rows(("a", version)), version)
    assert table.versions() == [0, 3, 4, 5]
    assert to_multiset(table.read_before(5)) == to_multiset([("a", 4)])
    assert table.read_before(0) is None


def test_replayed_batch_is_archived_once(spark, tmp_path):
    archive = TextArchive(str(tmp_path))
    lines_df = frame(
        spark, "bucket_start_ms bigint, line string", [(0, "a\nb"), (-5, "c")]
    )
    for version in (0, 1, 1):
        archive.append(lines_df, version)
    assert to_multiset(archive.read(spark)) == {(0, "a b"): 2, (-5, "c"): 2}
