"""Entry points for the data quality checks on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.quality import column_values, delivered_files, records
from crashlens.sources.deliveries import parse_delivered_tables, read_delivery_log
from crashlens.sources.tables import CrashTables


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against its schema to catch missing columns early."""
    return delivered_files.build_header_report(read_delivery_log(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered column from its values."""
    return delivered_files.infer_column_types(read_delivery_log(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each kind of missing value per column, since the analyses treat them differently."""
    return column_values.profile_missing_values(CrashTables.read(spark, data_dir))


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that exact-match filters miss because of case or surrounding spaces."""
    return column_values.find_spelling_variants(CrashTables.read(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered and stored code distributions to detect code list changes early."""
    delivered = parse_delivered_tables(read_delivery_log(spark, data_dir))
    return column_values.measure_code_drift(
        CrashTables.read(spark, data_dir), delivered
    )


def conflicting_unit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that are counted more than once because they have conflicting records."""
    return records.find_conflicting_units(CrashTables.read(spark, data_dir))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan records, which joins drop because their unit or crash is unknown."""
    return records.find_orphan_records(CrashTables.read(spark, data_dir))


def death_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile death counts between unit records and their person records."""
    return records.find_death_count_mismatches(CrashTables.read(spark, data_dir))
