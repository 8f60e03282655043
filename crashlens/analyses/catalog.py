"""Registry of the standard analyses, with their output directories and CSV headers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.analyses import standard
from crashlens.sources import files
from crashlens.sources.csv_files import read_csv_folder, write_csv_folder
from crashlens.sources.schemas import COLUMNS, CRASH_KEY, DATASETS, UNIT_KEY
from crashlens.sources.tables import CrashTables, observe_metrics

log = logging.getLogger(__name__)

# Required columns for each analysis. All other columns are optional.
_COLUMNS_BY_ANALYSIS = {
    1: {"primary_person": (*CRASH_KEY, "prsn_gndr_id", "death_cnt")},
    2: {"units": ("vin", "veh_body_styl_id")},
    3: {
        "primary_person": (*UNIT_KEY, "prsn_type_id", "prsn_airbag_id", "death_cnt"),
        "units": (*UNIT_KEY, "vin", "veh_make_id", "veh_body_styl_id"),
    },
    4: {
        "primary_person": (*UNIT_KEY, "prsn_type_id", "drvr_lic_cls_id"),
        "units": (*UNIT_KEY, "vin", "veh_hnr_fl"),
    },
    5: {
        "primary_person": (*CRASH_KEY, "prsn_gndr_id"),
        "units": (*CRASH_KEY, "veh_lic_state_id"),
    },
    6: {
        "primary_person": (*UNIT_KEY, "prsn_injry_sev_id"),
        "units": (*UNIT_KEY, "veh_make_id"),
    },
    7: {
        "primary_person": (*UNIT_KEY, "prsn_ethnicity_id"),
        "units": (*UNIT_KEY, "veh_body_styl_id"),
    },
    8: {
        "primary_person": (*UNIT_KEY, "prsn_alc_rslt_id", "drvr_zip"),
        "units": (*UNIT_KEY, "veh_body_styl_id"),
    },
    9: {
        "units": (
            *CRASH_KEY,
            "veh_body_styl_id",
            "fin_resp_type_id",
            "veh_dmag_scl_1_id",
            "veh_dmag_scl_2_id",
        ),
        "damages": (*CRASH_KEY, "damaged_property"),
    },
    10: {
        "primary_person": (*UNIT_KEY, "drvr_lic_type_id"),
        "units": (*UNIT_KEY, "veh_lic_state_id", "veh_color_id", "veh_make_id"),
        "charges": (*UNIT_KEY, "charge"),
    },
}


@dataclass(frozen=True)
class Analysis:
    """A standard analysis. ``headline`` formats a summary from the saved rows and row count.

    ``is_scan`` marks a single-table scan, whose result is large but cheap to compute.
    """

    number: int
    compute: Callable[[CrashTables], DataFrame]
    header: str
    headline: Callable[[DataFrame, int], str] | None = None
    is_scan: bool = False

    @property
    def needs(self) -> dict[str, tuple[str, ...]]:
        return _COLUMNS_BY_ANALYSIS[self.number]

    @property
    def name(self) -> str:
        return f"analysis_{self.number}"

    @property
    def folder(self) -> str:
        return get_folder_name(self.name)

    def answer(self, tables: CrashTables) -> DataFrame:
        """Compute the result. If a required column is missing, fail with its table and name."""
        return self.compute(tables.needing(self.needs))


@dataclass(frozen=True)
class SavedResult:
    """An analysis result as saved in its CSV output directory."""

    analysis: Analysis
    rows: DataFrame
    row_count: int
    headline: str | None


def _format_crash_count(rows: DataFrame, row_count: int) -> str:
    return f"{row_count} crashes"


def _format_vehicle_count(rows: DataFrame, row_count: int) -> str:
    return f"{rows.distinct().count()} distinct vehicle numbers"


def _format_top_state(rows: DataFrame, row_count: int) -> str:
    return f"state {rows.first().veh_lic_state_id}" if row_count else "no state"


# Downstream consumers depend on the exact case and column order of these headers.
ANALYSES: dict[str, Analysis] = {
    analysis.name: analysis
    for analysis in (
        Analysis(
            1,
            standard.male_fatality_crashes,
            "CRASH_ID,NO_OF_MALES_KILLED",
            _format_crash_count,
        ),
        Analysis(2, standard.two_wheelers, "VIN", _format_vehicle_count, is_scan=True),
        Analysis(3, standard.makes_by_airbag_deaths, "VEH_MAKE_ID,COUNT_VEHICLES"),
        Analysis(4, standard.licensed_hit_and_runs, "NO_OF_VEHICLES"),
        Analysis(
            5,
            standard.state_by_crashes_with_males,
            "VEH_LIC_STATE_ID,crash_count",
            _format_top_state,
        ),
        Analysis(6, standard.makes_third_to_fifth, "VEH_MAKE_ID"),
        Analysis(
            7, standard.ethnicity_by_body_style, "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID"
        ),
        Analysis(8, standard.zips_by_positive_tests, "DRVR_ZIP,crash_count"),
        Analysis(9, standard.wrecks_marked_no_damage, "CRASH_ID", _format_crash_count),
        Analysis(10, standard.makes_by_speeding, "VEH_MAKE_ID,total_offenses"),
    )
}

# Union of the columns required by all ten analyses, per dataset.
REQUIRED_COLUMNS = {
    name: tuple(
        column
        for column in COLUMNS[name]
        if any(
            column in required.get(name, ())
            for required in _COLUMNS_BY_ANALYSIS.values()
        )
    )
    for name in DATASETS
}


def get_analysis(name: str) -> Analysis:
    """Look up an analysis by name, from ``analysis_1`` to ``analysis_10``."""
    if name not in ANALYSES:
        raise ValueError(
            f"Unknown analysis {name!r}; choose from {', '.join(ANALYSES)}"
        )
    return ANALYSES[name]


def get_folder_name(analysis_name: str) -> str:
    """Return the output directory name, e.g. ``Analysis3`` for ``analysis_3``."""
    return analysis_name.replace("_", "").capitalize()


def run_analysis(tables: CrashTables, name: str, output_dir: str) -> SavedResult:
    """Run the named analysis and save its result under ``output_dir``."""
    analysis = get_analysis(name)
    return save_result(analysis, analysis.answer(tables), output_dir)


def save_result(
    analysis: Analysis, result_df: DataFrame, output_dir: str
) -> SavedResult:
    """Overwrite the analysis's CSV output with ``result_df`` and log its row count and headline.

    The result is computed once, during the write. Subsequent actions read the saved files.
    """
    result_dir = files.join(output_dir, analysis.folder)
    observed_df, observation = observe_metrics(
        result_df, F.count("*").alias("row_count")
    )
    write_csv_folder(observed_df.toDF(*analysis.header.split(",")), result_dir)
    row_count = observation.get["row_count"]
    log.info("%s: saved %d rows in %s", analysis.name, row_count, result_dir)

    saved_df = read_csv_folder(
        result_df.sparkSession, result_dir, result_df.schema, keep_empty_text=True
    )
    headline = analysis.headline(saved_df, row_count) if analysis.headline else None
    if headline:
        log.info("%s: %s", analysis.name, headline)
    return SavedResult(analysis, saved_df, row_count, headline)


def load_or_compute_result(
    analysis: Analysis, tables: CrashTables, output_dir: str
) -> DataFrame:
    """Load the result under ``output_dir`` if it has a ``_SUCCESS`` marker, or else compute it."""
    result_df = analysis.answer(tables)
    result_dir = files.join(output_dir, analysis.folder)
    if files.has_entry(result_df.sparkSession, result_dir, "_SUCCESS"):
        return read_csv_folder(
            result_df.sparkSession, result_dir, result_df.schema, keep_empty_text=True
        )
    return result_df


def to_string_columns(analysis: Analysis, result_df: DataFrame) -> DataFrame:
    """Convert any analysis result to a common schema: ``folder``, ``value_1`` and ``value_2``."""
    first_col, second_col = [*map(F.col, result_df.columns), F.lit(None)][:2]
    return result_df.select(
        F.lit(analysis.folder).alias("folder"),
        first_col.cast("string").alias("value_1"),
        second_col.cast("string").alias("value_2"),
    )
