"""Job entry points that each run one crash analysis on the tables in ``data_dir``.

The ten standard analyses also overwrite their CSV directory, ``Analysis1`` to ``Analysis10``, under
``output_dir`` (by default a new directory in the shared workspace) and return the saved rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.analyses import standard, strict
from crashlens.analyses.catalog import run_analysis
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import new_folder


def crashes_over_two_males_killed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return crashes with more than two male fatalities and log the count."""
    return _run_and_save_analysis(spark, data_dir, "analysis_1", output_dir)


def two_wheeler_vins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the VINs of two-wheelers involved in crashes and log the distinct count."""
    return _run_and_save_analysis(spark, data_dir, "analysis_2", output_dir)


def top_makes_driver_killed_no_airbag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five makes by cars with a driver fatality and an undeployed airbag."""
    return _run_and_save_analysis(spark, data_dir, "analysis_3", output_dir)


def licensed_hit_and_run_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count hit-and-run vehicles whose driver has a valid licence."""
    return _run_and_save_analysis(spark, data_dir, "analysis_4", output_dir)


def top_state_crashes_with_males(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return and log the plate state with the most crashes involving a male."""
    return _run_and_save_analysis(spark, data_dir, "analysis_5", output_dir)


def makes_third_to_fifth_by_injuries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the makes ranked third to fifth by people injured or killed."""
    return _run_and_save_analysis(spark, data_dir, "analysis_6", output_dir)


def top_ethnicity_per_body_style(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the most common occupant ethnicity for each body style."""
    return _run_and_save_analysis(spark, data_dir, "analysis_7", output_dir)


def top_zips_alcohol_positive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five home ZIP codes by car crashes with a positive alcohol test."""
    return _run_and_save_analysis(spark, data_dir, "analysis_8", output_dir)


def insured_wrecks_marked_no_damage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return crashes with a heavily damaged insured car and a "NO DAMAGE" entry; log the count."""
    return _run_and_save_analysis(spark, data_dir, "analysis_9", output_dir)


def top_makes_speeding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five makes by speeding offences within the top colours and plate states."""
    return _run_and_save_analysis(spark, data_dir, "analysis_10", output_dir)


def headline_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's headline metrics (three counts and the top state) as a single row."""
    return standard.compute_headline_metrics(CrashTables.read(spark, data_dir))


def units_in_top_states_and_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles in scope for the speeding analysis: top 25 states and top 10 colours."""
    return standard.get_units_in_top_states_and_colors(
        CrashTables.read(spark, data_dir), "vin"
    )


def top_state_crashes_without_females(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plate state with the most crashes involving no females."""
    return strict.state_by_crashes_without_females(CrashTables.read(spark, data_dir))


def make_casualty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all makes by the injuries and deaths recorded on their units."""
    return strict.makes_by_casualties(CrashTables.read(spark, data_dir))


def top_zips_alcohol_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five driver ZIP codes by car crashes with alcohol as a contributing factor."""
    return strict.zips_by_alcohol_factor(CrashTables.read(spark, data_dir))


def insured_wrecks_without_property_damage(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return crashes with a heavily damaged insured car and no reported property damage."""
    return strict.wrecks_without_property_damage(CrashTables.read(spark, data_dir))


def top_makes_speeding_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five makes by distinct speeding charges in states with the most charges."""
    return strict.makes_by_speeding_charges(CrashTables.read(spark, data_dir))


def _run_and_save_analysis(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None
) -> DataFrame:
    tables = CrashTables.read(spark, data_dir)
    return run_analysis(tables, name, output_dir or new_folder(spark, "answers")).rows
