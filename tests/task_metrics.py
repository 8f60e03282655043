"""Read task metrics from the Spark session's event log."""

import io
import re

from tests.test_hot_keys import read_new_events


def collect_task_metric(spark, event_log_dir, name, action):
    """Run ``action`` and return its result along with each task's value for metric ``name``."""
    with next(event_log_dir.glob("local-*")).open("rb") as event_log:
        event_log.seek(0, io.SEEK_END)
        read_new_events(spark, event_log)
        result = action()
        metric_values = re.findall(
            rf'"{name}":(\d+)'.encode(), read_new_events(spark, event_log)
        )
    return result, list(map(int, metric_values))
