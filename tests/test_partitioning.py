"""Test that rows per task stay bounded regardless of the session's shuffle partition count."""

import pytest

from crashlens.operators import partitioning
from crashlens.reports import queries as reports
from crashlens.sql_text import read_sql
from tests.support import to_multiset, run_sql
from tests.task_metrics import collect_task_metric

ROWS_PER_TASK = 4_000


@pytest.fixture
def largest_read(spark, event_log_dir, sample_dir, as_if_large, configure, monkeypatch):
    """Provide a runner that checks a report against its SQL and returns the max shuffle rows read per task."""
    configure({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)

    def run(job):
        rows, records_read = collect_task_metric(
            spark,
            event_log_dir,
            "Total Records Read",
            lambda: to_multiset(job(spark, sample_dir)),
        )
        assert rows == to_multiset(run_sql(sample_dir, read_sql(job.__name__)))
        return max(records_read)

    return run


@pytest.mark.parametrize("all_hot", [False, True])
def test_casualty_cube_bounds_rows_per_task(largest_read, monkeypatch, all_hot):
    if all_hot:
        monkeypatch.setattr(partitioning, "hot_load", lambda *_: 0)
    assert largest_read(reports.casualty_cube) < 1.5 * ROWS_PER_TASK


def test_crash_summary_bounds_rows_per_task(largest_read):
    assert largest_read(reports.crash_summary) < 1.5 * ROWS_PER_TASK
