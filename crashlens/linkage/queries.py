"""Record linkage entry points. Each query reads its tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.linkage import vehicles, wordings
from crashlens.sources.tables import CrashTables


def vin_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VIN pairs that differ by one character and may cause a vehicle to be double-counted."""
    return vehicles.find_vin_typos(CrashTables.read(spark, data_dir))


def crashes_filed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate crashes filed under different ids by matching their sets of vehicles."""
    return vehicles.find_duplicate_crashes(CrashTables.read(spark, data_dir))


def linked_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crashes that share vehicles to identify fleets and series of staged crashes."""
    return vehicles.cluster_crashes(CrashTables.read(spark, data_dir))


def charge_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled charges, which a keyword search would miss, to a canonical spelling."""
    return wordings.cluster_charge_spellings(CrashTables.read(spark, data_dir))
