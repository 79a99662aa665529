from unittest.mock import MagicMock

import pytest

from clickwake import storage
from clickwake.plans.lineage import materialize, temporary_tables
from clickwake.session import changed_settings


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with (
        changed_settings(spark, allow_core_settings),
        changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(f"{tmp_path}/numbers-" in path for path in materialized_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(mock_spark, "anything")


def test_release_deletes_only_newly_created_folders(spark, tmp_path):
    existing_dir = tmp_path / "theirs"
    new_dir = tmp_path / "ours"
    managed_folders = storage.ManagedFolders(spark)
    existing_dir.mkdir()
    for folder in (existing_dir, new_dir):
        managed_folders.claim(str(folder))
        storage.make_folder(spark, str(folder))
        managed_folders.release(str(folder))
    assert list(tmp_path.iterdir()) == [existing_dir]


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark, "steps") as materialize_temp:
        [file_path] = materialize_temp(spark.range(3, numPartitions=1)).inputFiles()
        assert storage.exists(spark, file_path)
    assert not storage.exists(spark, file_path)
