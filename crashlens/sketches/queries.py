"""Entry points that run the approximate queries on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sketches import estimates
from crashlens.sources.tables import CrashTables, replace_table
from crashlens.sources.workspace import new_folder


def approx_vehicles_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per make, for all crashes and for hit-and-runs."""
    return estimates.vehicles_per_make(CrashTables.read(spark, data_dir))


def approx_crash_counts_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a sketch per state and make, then merge them to estimate crashes per rollup level."""
    sketches = estimates.crash_sketches(CrashTables.read(spark, data_dir))
    stored = replace_table(
        sketches, store_dir or new_folder(spark, "store"), "crash_sketches"
    )
    return estimates.crashes_from_sketches(stored)


def approx_driver_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver age quantiles by injury severity and gender."""
    return estimates.age_quantiles(CrashTables.read(spark, data_dir))


def approx_frequent_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent free-text charges, with estimated counts."""
    return estimates.frequent_charges(CrashTables.read(spark, data_dir))
