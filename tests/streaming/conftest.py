import pytest

from clickwake.session import changed_settings
from clickwake.streaming.job import StreamJob
from clickwake.streaming.monitor import MONITOR_SETTINGS


@pytest.fixture
def last_runs(spark, monkeypatch):
    """Collect progress reports from the latest run of each streaming query started by a job."""
    progress_by_query_id = {}
    original_run = StreamJob.run

    def record_progress(query):
        progress_by_query_id[query.id] = query.recentProgress

    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda job, outputs: original_run(job, outputs, record_progress),
    )
    with changed_settings(spark, MONITOR_SETTINGS):
        yield progress_by_query_id.values()
