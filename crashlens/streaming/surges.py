"""Incrementally detect crash surges by sessionizing crash reports per road.

Reports entered more than two weeks after the crash are dropped. Once the watermark passes a session,
it is finalized and its state is evicted. The state table has one row per crash in an open session,
so even very long sessions are distributed across tasks and their crash counts are exact. Built-in
session windows support neither, and cannot emit sessions that are still open.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.times import HOUR, to_epoch_micros, floor_to_multiple
from crashlens.operators.grouping import union_all
from crashlens.operators.joins import lookup_join
from crashlens.sources import files
from crashlens.sources.snapshots import SnapshotTable
from crashlens.sources.workspace import materialize

log = logging.getLogger(__name__)

MAX_GAP = HOUR
MAX_ENTRY_DELAY = 336 * HOUR
MIN_CRASHES = 3

_SESSION_COLUMNS = ("road_id", "first_crash_time", "last_crash_time")
_SESSION_SCHEMA = (
    "road_id bigint, first_crash_time timestamp_ntz, last_crash_time timestamp_ntz"
)


class SurgeTracker:
    """Maintains the ``surges`` table in ``base_dir``. ``read_all_reports`` returns the full history."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        read_all_reports: Callable[[], DataFrame],
    ):
        self.surges = SnapshotTable(
            spark,
            files.join(base_dir, "road_surges"),
            f"{_SESSION_SCHEMA}, is_open boolean, crashes bigint",
            _merge_session_layers,
        )
        self.open_runs = SnapshotTable(
            spark,
            files.join(base_dir, "open_runs"),
            f"{_SESSION_SCHEMA}, crash_id bigint, entered bigint",
        )
        self._all_reports = read_all_reports

    def update(self, reports: DataFrame, version: int) -> None:
        """Process a micro-batch whose rows may be in any order. Idempotent for a given version.

        Batches are expected in entry-time order. Late data behind the watermark is not dropped:
        it triggers a full recompute from all reports.
        """
        state_df = self.open_runs.read(before=version)
        batch_df = materialize(_to_initial_sessions(reports))
        needs_recompute = not batch_df.filter(
            to_epoch_micros(_SESSION_COLUMNS[1]) < _compute_watermark(state_df)
        ).isEmpty()
        if needs_recompute:
            log.warning(
                "Reports arrived out of order of entry, so all surges are found anew"
            )
        session_crashes = _merge_sessions(
            _to_initial_sessions(self._all_reports())
            if needs_recompute
            else state_df.union(batch_df)
        )
        is_open = to_epoch_micros("last_crash_time") + MAX_GAP >= _compute_watermark(
            session_crashes
        )
        surges = (
            session_crashes.groupBy(*_SESSION_COLUMNS, is_open.alias("is_open"))
            .agg(F.count("*").alias("crashes"))
            .filter(F.col("crashes") >= MIN_CRASHES)
        )
        self.open_runs.publish(session_crashes.filter(is_open), version)
        (self.surges.publish if needs_recompute else self.surges.amend)(surges, version)


def _to_initial_sessions(reports: DataFrame) -> DataFrame:
    """Convert each on-time report that has a road ID into a single-crash session."""
    entered_micros = to_epoch_micros("entered_at")
    is_timely = (entered_micros - to_epoch_micros("crash_time")).between(
        0, MAX_ENTRY_DELAY
    )
    return (
        reports.filter(F.isnotnull("road_id") & is_timely)
        .select("road_id", "crash_time", "crash_time", "crash_id", entered_micros)
        .toDF(*_SESSION_COLUMNS, "crash_id", "entered")
    )


def _compute_watermark(session_crashes: DataFrame) -> int | None:
    """Return the earliest crash time a future on-time report can have, in epoch microseconds."""
    return session_crashes.select(F.max("entered") - MAX_ENTRY_DELAY).first()[0]


def _merge_sessions(session_crashes: DataFrame) -> DataFrame:
    """Merge sessions at most ``MAX_GAP`` apart and return one row per crash of each merged session.

    Sessions that start in the same hour always merge, so they are pre-aggregated. This limits each
    road's window partition to one row per hour, regardless of report volume.
    """
    start_col, end_col = _SESSION_COLUMNS[1:]
    bounds = F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
    bucketed_df = session_crashes.withColumn(
        "slot", floor_to_multiple(to_epoch_micros(start_col), MAX_GAP)
    )
    road_window = Window.partitionBy("road_id").orderBy("slot")
    previous_max_end = F.max(to_epoch_micros(end_col)).over(
        road_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("road_id", "run")
    sessions = (
        bucketed_df.groupBy("road_id", "slot")
        .agg(*bounds)
        .withColumn(
            "opens",
            F.when(
                to_epoch_micros(start_col) <= previous_max_end + MAX_GAP, 0
            ).otherwise(1),
        )
        .withColumn("run", F.sum("opens").over(road_window))
        .withColumns(
            {
                start_col: F.min(start_col).over(session_window),
                end_col: F.max(end_col).over(session_window),
            }
        )
    )
    joined_df = lookup_join(
        bucketed_df.drop(start_col, end_col).distinct(), sessions, ["road_id", "slot"]
    )
    return materialize(
        joined_df.groupBy(*_SESSION_COLUMNS, "crash_id").agg(
            F.max("entered").alias("entered")
        )
    )


def _merge_session_layers(layers: list[DataFrame]) -> DataFrame:
    """Union the layers, keeping only the latest layer's open sessions, which supersede earlier ones."""
    return union_all(
        [*(layer.filter(~F.col("is_open")) for layer in layers[:-1]), layers[-1]]
    )
