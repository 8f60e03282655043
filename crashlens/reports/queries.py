"""Entry points that run the reports on the tables in ``data_dir``.

Functions that take a ``store_dir`` overwrite a table named after the function in that directory
and return the stored rows. It defaults to a new folder in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.reports import crashes, matched, patterns, people, publication, vehicles
from crashlens.sources.tables import CrashTables, replace_table
from crashlens.sources.workspace import new_folder


def person_unit_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the wide table of persons and their units, keeping unmatched rows from both sides."""
    person_units = people.persons_with_units(CrashTables.read(spark, data_dir))
    return replace_table(
        person_units, store_dir or new_folder(spark, "store"), "person_unit_table"
    )


def crash_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one record per crash, with counts and alcohol, speeding and hit-and-run flags."""
    summary = crashes.summary(CrashTables.read(spark, data_dir))
    return replace_table(
        summary, store_dir or new_folder(spark, "store"), "crash_summary"
    )


def vehicle_register(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one record per vehicle, with its crash history and most frequently recorded make."""
    register = vehicles.register(CrashTables.read(spark, data_dir))
    return replace_table(
        register, store_dir or new_folder(spark, "store"), "vehicle_register"
    )


def top_makes_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the makes in the top three dense ranks by crash count for each plate state."""
    return vehicles.top_makes_by_state(CrashTables.read(spark, data_dir))


def make_safety_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units with casualties, deaths, heavy damage or speeding charges for each make."""
    return vehicles.safety_scorecard(CrashTables.read(spark, data_dir))


def casualty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes, injuries and deaths by plate state, body style and make, with subtotals."""
    return vehicles.casualties_with_subtotals(CrashTables.read(spark, data_dir))


def airbag_injury_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate driver injury severity by body style and airbag status."""
    return people.injuries_by_airbag(CrashTables.read(spark, data_dir))


def zip_alcohol_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive alcohol test rates by driver zip. Rates avoid a bias toward large zips."""
    return people.alcohol_by_zip(CrashTables.read(spark, data_dir))


def hit_and_run_by_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit-and-run rates and uncharged hit-and-run counts by licence type and class."""
    return people.flight_by_licence(CrashTables.read(spark, data_dir))


def licence_conditions_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speeding charge rate for each licence endorsement and restriction."""
    return people.speeding_by_licence_condition(CrashTables.read(spark, data_dir))


def body_style_collision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fatal crashes for each pair of body styles involved in the same crash."""
    return crashes.crashes_by_style_pair(CrashTables.read(spark, data_dir))


def property_damage_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently damaged property in crashes involving each body style."""
    return crashes.property_by_style(CrashTables.read(spark, data_dir))


def charges_filed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of charges filed against the same unit, with their lift."""
    return patterns.charge_pairs(CrashTables.read(spark, data_dir))


def frequent_factor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of contributing factors, with total and fatal crash counts."""
    return patterns.factor_sets(CrashTables.read(spark, data_dir))


def seat_belt_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare injury and fatality risk for belted and unbelted occupants of the same vehicle."""
    return matched.belt_effect(CrashTables.read(spark, data_dir))


def driver_fault_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure-adjusted fault ratios in two-unit crashes by age band and gender."""
    return matched.fault_by_age(CrashTables.read(spark, data_dir))


def body_style_aggressivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute own-unit and other-unit fatality rates by body style in two-unit crashes."""
    return matched.harm_by_style(CrashTables.read(spark, data_dir))


def public_casualty_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build casualty counts by zip, age and gender, merging small cells for anonymity."""
    counts = publication.casualty_counts(CrashTables.read(spark, data_dir))
    return replace_table(
        counts, store_dir or new_folder(spark, "store"), "public_casualty_counts"
    )
