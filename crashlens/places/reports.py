"""Crash times and locations, taken from the latest report for each crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.schemas import REPORTS
from crashlens.sources.tables import CrashTables


def get_latest_reports(tables: CrashTables, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest report per ``crash_id``, breaking ties by highest id."""
    latest = F.max(F.struct("entered_at", "report_id", *columns)).alias("latest")
    reports = tables.stored(REPORTS).groupBy("crash_id").agg(latest)
    return reports.select("crash_id", *(f"latest.{column}" for column in columns))


def get_geolocated_crashes(tables: CrashTables, *columns: str) -> DataFrame:
    """Return crashes whose latest report has a ``point``, excluding the (0, 0) placeholder."""
    east = F.col("east_m").cast("bigint")
    north = F.col("north_m").cast("bigint")
    point = F.struct(east.alias("east"), north.alias("north")).alias("point")
    return (
        get_latest_reports(tables, "east_m", "north_m", *columns)
        .filter(F.abs(east) + F.abs(north) > 0)
        .select("crash_id", point, *columns)
    )
