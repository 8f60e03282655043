"""Entry points for the spatial and temporal jobs, which read the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.places import hot_spots, secondary, trends
from crashlens.sources.tables import CrashTables


def monthly_casualty_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes, injuries and deaths by month and plate state, with a rolling 12-month sum."""
    return trends.monthly_casualties(CrashTables.read(spark, data_dir))


def crash_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find junctions and road segments where crashes cluster, with their fatal crash counts."""
    return hot_spots.find_crash_clusters(CrashTables.read(spark, data_dir))


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each crash to the nearest earlier crash within two hours and two kilometres."""
    return secondary.find_secondary_crashes(CrashTables.read(spark, data_dir))
