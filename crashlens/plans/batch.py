"""Batch pipeline: load the four inputs once, then run a list of analyses and save each result."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.analyses.catalog import (
    ANALYSES,
    REQUIRED_COLUMNS,
    SavedResult,
    to_string_columns,
    get_analysis,
    get_folder_name,
    run_analysis,
    save_result,
)
from crashlens.operators.grouping import union_all
from crashlens.parallel import run_concurrently, started
from crashlens.plans.settings import Settings, read_settings
from crashlens.quality.stored_columns import describe_columns
from crashlens.sources import files
from crashlens.sources.csv_tables import read_csv_table
from crashlens.sources.deliveries import parse_valid_rows
from crashlens.sources.tables import (
    CrashTables,
    MissingColumnsError,
    observe_metrics,
    replace_curated_table,
    replace_table,
    require_columns,
    create_local_dataframe,
)
from crashlens.sources.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

BAD_LINES_FOLDER = "bad_lines"


class BatchFailedError(RuntimeError):
    """Raised when an analysis fails. Results in ``finished`` were already saved and are kept."""

    def __init__(self, name: str, finished: list[SavedResult], cause: Exception):
        super().__init__(f"The batch stopped at {name}: {cause}")
        self.name = name
        self.finished = finished


def run_batch(spark: SparkSession, settings_file: str) -> list[SavedResult]:
    """Run the batch configured in a settings file."""
    settings = read_settings(spark, settings_file)
    logging.getLogger("crashlens").setLevel(settings.log_level)
    with scratch_folder(spark, "inputs") as staging_dir:
        tables = load_inputs(spark, settings, staging_dir)
        return run_analyses(spark, tables, settings.analyses, settings.output_path)


def run_and_save_settings(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run a batch and return all saved rows with their values as strings.

    The settings are written to ``settings.json`` in the output folder, so that :func:`run_batch`
    can reproduce the run.
    """
    settings_file = files.join(settings.output_path, "settings.json")
    files.write_text(spark, settings_file, settings.to_json())
    return union_all(
        to_string_columns(result.analysis, result.rows)
        for result in run_batch(spark, settings_file)
    )


def load_tables(spark: SparkSession, settings_file: str, store_dir: str) -> DataFrame:
    """Overwrite the four stored tables with the configured inputs, and describe their columns."""
    settings = read_settings(spark, settings_file)
    load_inputs(spark, settings, store_dir)
    return describe_columns(spark, store_dir, list(settings.inputs))


def load_inputs(
    spark: SparkSession, settings: Settings, staging_dir: str
) -> CrashTables:
    """Deduplicate the four inputs and stage them as Parquet.

    Staging lets parsing and deduplication run once rather than once per analysis.
    A missing input fails the run before any work is done.
    """
    if not files.exists(spark, settings.input_path):
        raise FileNotFoundError(f"The input folder {settings.input_path} doesn't exist")
    paths = {
        name: _resolve_input_paths(spark, settings, name) for name in settings.inputs
    }

    def stage_input(name: str) -> None:
        if all(path.rstrip("/").endswith(".parquet") for path in paths[name]):
            _stage_parquet(spark, paths[name], name, staging_dir)
        else:
            _stage_csv(spark, paths[name], name, staging_dir, settings)

    run_concurrently(spark, [partial(stage_input, name) for name in paths])
    return CrashTables.read(spark, staging_dir)


def run_analyses(
    spark: SparkSession, tables: CrashTables, names: Sequence[str], output_dir: str
) -> list[SavedResult]:
    """Run the named analyses and overwrite their CSV folders in the listed order.

    Results are computed concurrently but saved sequentially. The first failure, including an
    unknown name, raises :class:`BatchFailedError`: earlier folders are saved, later ones untouched.
    """

    def compute_result(name: str) -> DataFrame:
        analysis = get_analysis(name)
        result = analysis.answer(tables)
        return result if analysis.is_scan else materialize(result)

    # Skip analyses after the first unknown name, since their results would never be saved.
    known_names = list(takewhile(lambda name: name in ANALYSES, names))
    names_to_run = names[: len(known_names) + 1]

    finished: list[SavedResult] = []
    with started(
        spark, [partial(compute_result, name) for name in names_to_run]
    ) as futures:
        for name, future in zip(names_to_run, futures, strict=True):
            try:
                finished.append(
                    save_result(get_analysis(name), future.result(), output_dir)
                )
            except Exception as error:
                raise BatchFailedError(name, finished, error) from error
    return finished


def run_and_report(
    spark: SparkSession, tables: CrashTables, names: Sequence[str], output_dir: str
) -> list[tuple[int, str, str, int | None, bool]]:
    """Like :func:`run_analyses`, but log and report a failure instead of raising it.

    Returns one tuple per analysis: its 1-based position, name, status (``done``, ``failed`` or
    ``not_run``), row count if done, and whether its output folder exists afterwards.
    """
    try:
        finished = run_analyses(spark, tables, names, output_dir)
    except BatchFailedError as error:
        log.error("%s", error)
        finished = error.finished

    report = []
    for index, name in enumerate(names):
        if index < len(finished):
            status = "done"
            row_count = finished[index].row_count
        else:
            status = "failed" if index == len(finished) else "not_run"
            row_count = None
        has_folder = files.has_entry(spark, output_dir, get_folder_name(name))
        report.append((index + 1, name, status, row_count, has_folder))
    return report


def run_analyses_independently(
    spark: SparkSession, tables: CrashTables, output_dir: str
) -> DataFrame:
    """Run each analysis independently, so that a missing column fails only those that use it.

    Returns all saved rows with their values as strings. A failed analysis writes nothing and
    contributes one row identifying its ``missing_column``.
    """

    def try_run_analysis(name: str) -> DataFrame:
        try:
            result = run_analysis(tables, name, output_dir)
        except MissingColumnsError as error:
            log.error("%s failed: %s", name, error)
            failure = get_folder_name(name), f"{error.source}.{error.columns[0]}"
            return create_local_dataframe(
                spark, [failure], "folder string, missing_column string"
            )
        return to_string_columns(result.analysis, result.rows)

    schema = "folder string, missing_column string, value_1 string, value_2 string"
    results = run_concurrently(
        spark, [partial(try_run_analysis, name) for name in ANALYSES]
    )
    return union_all([create_local_dataframe(spark, [], schema), *results])


def _resolve_input_paths(
    spark: SparkSession, settings: Settings, name: str
) -> list[str]:
    paths = [
        files.join(settings.input_path, pattern) for pattern in settings.inputs[name]
    ]
    missing = [path for path in paths if not files.exists(spark, path)]
    if missing or not paths:
        raise FileNotFoundError(
            f"The input of table {name} is missing: {', '.join(missing)}"
        )
    return paths


def _stage_csv(
    spark: SparkSession,
    paths: Sequence[str],
    name: str,
    staging_dir: str,
    settings: Settings,
) -> None:
    keep_bad_lines = settings.keep_bad_lines or settings.csv.types == "inferred"
    bad_lines_dir = files.join(settings.output_path, BAD_LINES_FOLDER)
    with scratch_folder(spark, "records") as records_dir:
        writer = partial(replace_table, data_dir=records_dir, name=name)
        required = REQUIRED_COLUMNS[name]
        table = read_csv_table(
            spark, paths, name, settings.csv, required, keep_bad_lines, writer
        )
        replace_curated_table(table.rows, staging_dir, name)
        bad_lines, observation = observe_metrics(
            table.bad_lines, F.count("*").alias("lines")
        )
        replace_table(bad_lines, bad_lines_dir, name)
    if count := observation.get["lines"]:
        action = "kept" if keep_bad_lines else "left out, as keep_bad_lines isn't set"
        log.warning(
            "%s: %d bad lines were %s; %s lists them",
            name,
            count,
            action,
            bad_lines_dir,
        )


def _stage_parquet(
    spark: SparkSession, paths: Sequence[str], name: str, staging_dir: str
) -> None:
    """Stage a typed table, or parse and stage the table's valid CSV lines from a delivery log."""
    df = spark.read.parquet(*paths)
    if "line_text" in df.columns:
        df = parse_valid_rows(df, name)
    require_columns(", ".join(paths), df.columns, REQUIRED_COLUMNS[name])
    replace_curated_table(df.distinct(), staging_dir, name)
