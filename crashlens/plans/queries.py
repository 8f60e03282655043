"""Entry points for the ingestion, curation and export jobs.

All jobs read from ``data_dir``. Tables go to ``store_dir`` and CSV output to ``output_dir``. Reuse
a directory to overwrite or continue an earlier run's output; by default each run gets a
new directory in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.analyses.catalog import ANALYSES
from crashlens.parallel import run_concurrently
from crashlens.plans import append, batch, corrections, curate, ingest, standardize
from crashlens.plans.settings import Settings
from crashlens.sources import files
from crashlens.sources.csv_files import read_csv_folder, write_csv_folder
from crashlens.sources.deliveries import parse_valid_rows, read_delivery_log
from crashlens.sources.schemas import DATASETS, DELIVERY_LOG
from crashlens.sources.tables import CrashTables, replace_table, create_local_dataframe
from crashlens.sources.workspace import new_folder

# A run that fails halfway on an invalid analysis name, followed by the corrected rerun.
RECOVERY_DRILL = (
    ("analysis_1", "analysis_2", "analysis_11", "analysis_9"),
    ("analysis_1", "analysis_2", "analysis_7", "analysis_9"),
)

_RUN_REPORT_SCHEMA = (
    "run_nbr int, list_position int, analysis string, outcome string, result_rows bigint,"
    " has_folder boolean"
)


def run_all_analyses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the whole batch on the delivered CSV files and return every saved row as text."""
    output_dir = output_dir or new_folder(spark, "answers")
    inputs = dict.fromkeys(DATASETS, (f"{DELIVERY_LOG}.parquet",))
    return batch.run_and_save_settings(
        spark, Settings(data_dir, output_dir, inputs, tuple(ANALYSES))
    )


def run_stop_and_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    runs: tuple[tuple[str, ...], ...] = RECOVERY_DRILL,
) -> DataFrame:
    """Run batches of analyses sequentially into one directory and report each analysis's outcome.

    The default is a recovery drill: it shows that results saved before a failure are preserved,
    and that the next run overwrites them without creating duplicates.
    """
    output_dir = output_dir or new_folder(spark, "answers")
    tables = CrashTables.read(spark, data_dir)
    report = [
        (run_nbr, *report_row)
        for run_nbr, analysis_names in enumerate(runs, start=1)
        for report_row in batch.run_and_report(
            spark, tables, analysis_names, output_dir
        )
    ]
    return create_local_dataframe(spark, report, _RUN_REPORT_SCHEMA)


def ingest_csv_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all delivered files into four typed tables and report line counts by outcome."""
    lines = read_delivery_log(spark, data_dir)
    return ingest.ingest(lines, store_dir or new_folder(spark, "store"))


def load_units_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the delivered vehicle records."""
    return parse_valid_rows(read_delivery_log(spark, data_dir), "units").distinct()


def load_charges_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the delivered charges, preserving free text and leading zeros."""
    return parse_valid_rows(read_delivery_log(spark, data_dir), "charges").distinct()


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that fail schema validation, with the reason, for the sender to fix."""
    lines = read_delivery_log(spark, data_dir)
    return ingest.quarantine(lines, store_dir or new_folder(spark, "store"))


def curate_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store the six tables. Any job can then use the store as its ``data_dir``."""
    return curate.curate(spark, data_dir, store_dir or new_folder(spark, "store"))


def standardize_codes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store persons and units with canonical code spellings, so exact-match filters find them.

    Pass the ``store_dir`` used for :func:`curate_tables` to keep all six tables in one directory.
    """
    return standardize.store_standardized(
        spark, data_dir, store_dir or new_folder(spark, "store")
    )


def export_damages_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the distinct damage records to the CSV directory ``damages`` and read them back."""
    export_dir = files.join(output_dir or new_folder(spark, "export"), "damages")
    damages = CrashTables.read(spark, data_dir).damages
    write_csv_folder(damages, export_dir)
    return read_csv_folder(spark, export_dir, damages.schema)


def append_delivered_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append delivered rows missing from the four stored tables and report the appended counts."""
    store_dir = store_dir or new_folder(spark, "store")
    curate.seed_store(spark, data_dir, store_dir, DATASETS)
    return append.build_append_report(
        append.append_deliveries(spark, data_dir, store_dir)
    )


def refresh_analyses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append deliveries to the stored tables, refresh the ten analyses and report the changes."""
    store_dir = store_dir or new_folder(spark, "store")
    curate.seed_store(spark, data_dir, store_dir, DATASETS)
    output_dir = output_dir or new_folder(spark, "answers")
    return append.refresh_answers(spark, data_dir, store_dir, output_dir)


def upsert_unit_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered record for each unit and return the full table."""
    store_dir = store_dir or new_folder(spark, "store")
    snapshot_table = corrections.corrected_units(spark, store_dir)
    lines = read_delivery_log(spark, data_dir)
    current_units = corrections.read_current_units(
        snapshot_table, CrashTables.read(spark, data_dir)
    )
    tasks = [
        lambda: corrections.get_latest_corrections(lines),
        lambda: replace_table(
            corrections.unusable_lines(lines), store_dir, "unusable_lines"
        ),
    ]
    latest_corrections, _ = run_concurrently(spark, tasks)
    return corrections.apply_corrections(
        snapshot_table, current_units, latest_corrections
    )
