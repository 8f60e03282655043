"""Incrementally append deliveries to the stored tables and refresh the saved analysis results.

Each table has a ledger of the delivery log files it has ingested, so a run reads only new files.
The ledger is stored in the table's own folder, so replacing the table also removes it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.analyses.catalog import (
    ANALYSES,
    Analysis,
    to_string_columns,
    load_or_compute_result,
)
from crashlens.operators.broadcasts import find_new_rows
from crashlens.operators.grouping import sum_by_key, count_by_key, union_all
from crashlens.parallel import run_concurrently
from crashlens.plans.batch import run_analyses
from crashlens.sources import files
from crashlens.sources.deliveries import QUARANTINE, bad_lines, parse_valid_rows
from crashlens.sources.schemas import DATASETS, DELIVERY_LOG
from crashlens.sources.tables import (
    CrashTables,
    append_to_table,
    has_data_files,
    read_checked_table,
    read_table,
    create_local_dataframe,
    table_path,
)
from crashlens.sources.workspace import materialize

_LEDGER_FOLDER = "_merged"
_LEDGER = "log_files"
_LEDGER_SCHEMA = "path string, length bigint, modified bigint, good_lines bigint"

# Identifies a delivery log file by path, size and modification time.
_LogFile = tuple[str, int, int]


@dataclass(frozen=True)
class AppendResult:
    """Table snapshots before and after an append. Each DataFrame keeps its original file listing.

    ``good_lines`` counts the dataset's valid lines in the whole log, while ``parsed_lines`` counts
    only those ``delivered`` since the last run.
    """

    dataset: str
    delivered: DataFrame
    parsed_lines: int
    good_lines: int
    before: DataFrame
    after: DataFrame

    def new_crashes(self) -> DataFrame:
        """Return the delivered crash ids that weren't in the table before the append."""
        delivered = self.delivered.select("crash_id")
        existing = self.before.select("crash_id")
        return find_new_rows(delivered, self.parsed_lines, existing)


def append_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str
) -> list[AppendResult]:
    """Append valid delivered rows to the four stored tables, skipping rows that already exist.

    Invalid lines go to the quarantine table. Rows are deduplicated against the stored files, so
    the append is idempotent when rerun or resumed after a failure.
    """
    log = _DeliveryLog(spark, data_dir)
    appends = [partial(_append_dataset, log, store_dir, name) for name in DATASETS]
    *results, _ = run_concurrently(
        spark, [*appends, partial(_quarantine_bad_lines, log, store_dir)]
    )
    return results


def build_append_report(results: list[AppendResult]) -> DataFrame:
    """Report per-dataset counts of rows before and after, valid lines, and new rows and crashes."""

    def union_dataset_labels(dfs: list[DataFrame]) -> DataFrame:
        return union_all(
            df.select(F.lit(result.dataset).alias("dataset"))
            for result, df in zip(results, dfs, strict=True)
        )

    counts = count_by_key(
        ["dataset"],
        rows_before=union_dataset_labels([result.before for result in results]),
        rows_after=union_dataset_labels([result.after for result in results]),
        new_crashes=union_dataset_labels([result.new_crashes() for result in results]),
    )
    line_counts = create_local_dataframe(
        counts.sparkSession,
        [(result.dataset, result.good_lines) for result in results],
        "dataset string, good_lines bigint",
    )
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return sum_by_key([counts, line_counts], ["dataset"]).select(
        "dataset", "rows_before", "good_lines", rows_added, "rows_after", "new_crashes"
    )


def refresh_answers(
    spark: SparkSession, data_dir: str, store_dir: str, output_dir: str
) -> DataFrame:
    """Append the deliveries, overwrite the ten CSV folders, and return the changed result rows.

    Each row has its occurrence count before and after, so an updated value appears as one removed
    row and one added row. The baseline is the saved result or, if there is none, the result
    computed from the tables before the append.
    """
    old_tables = CrashTables.read(spark, store_dir)

    def load_baseline(analysis: Analysis) -> DataFrame:
        return materialize(
            to_string_columns(
                analysis, load_or_compute_result(analysis, old_tables, output_dir)
            )
        )

    before = run_concurrently(
        spark, [partial(load_baseline, analysis) for analysis in ANALYSES.values()]
    )
    append_deliveries(spark, data_dir, store_dir)
    results = run_analyses(
        spark, CrashTables.read(spark, store_dir), list(ANALYSES), output_dir
    )
    after = [to_string_columns(result.analysis, result.rows) for result in results]
    return count_by_key(
        ["folder", "value_1", "value_2"],
        rows_before=union_all(before),
        rows_after=union_all(after),
    ).filter(F.col("rows_before") != F.col("rows_after"))


class _DeliveryLog:
    """Snapshot of the log's file listing. Like Spark's own listing, it collects a row per file."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        listing = spark.read.format("binaryFile").load(
            table_path(data_dir, DELIVERY_LOG)
        )
        modified = F.unix_millis("modificationTime")
        file_metadata = listing.select("_metadata.file_path", "length", modified)
        self.files: list[_LogFile] = list(map(tuple, file_metadata.collect()))
        self._lines = read_checked_table(spark, data_dir, DELIVERY_LOG)

    def unmerged(
        self, ledger: Mapping[_LogFile, int]
    ) -> tuple[list[_LogFile], DataFrame]:
        """Return new files and their lines, tagged by ``log_file``. Ingested files aren't read."""
        new_files = [file for file in self.files if file not in ledger]
        lines = self._lines.withColumn("log_file", F.col("_metadata.file_path"))
        return new_files, lines.filter(
            F.col("log_file").isin([path for path, *_ in new_files])
        )


def _append_dataset(log: _DeliveryLog, store_dir: str, name: str) -> AppendResult:
    spark = log.spark
    before = read_table(spark, store_dir, name)
    ledger = _read_ledger(spark, store_dir, name)
    new_files, lines = log.unmerged(ledger)
    parsed = materialize(parse_valid_rows(lines, name, keep=["log_file"]))
    counts = dict(parsed.groupBy("log_file").count().collect())
    delivered = parsed.drop("log_file")
    parsed_lines = sum(counts.values())
    if parsed_lines:
        append_to_table(find_new_rows(delivered, parsed_lines, before), store_dir, name)
    _extend_ledger(
        spark, store_dir, name, {file: counts.get(file[0], 0) for file in new_files}
    )
    good_lines = parsed_lines + sum(ledger.get(file, 0) for file in log.files)
    after = read_table(spark, store_dir, name)
    return AppendResult(name, delivered, parsed_lines, good_lines, before, after)


def _quarantine_bad_lines(log: _DeliveryLog, store_dir: str) -> None:
    spark = log.spark
    new_files, lines = log.unmerged(_read_ledger(spark, store_dir, QUARANTINE))
    if not new_files:
        return
    invalid = bad_lines(lines)
    if has_data_files(spark, store_dir, QUARANTINE):
        invalid = materialize(invalid)
        invalid = find_new_rows(
            invalid,
            invalid.count(),
            spark.read.parquet(table_path(store_dir, QUARANTINE)),
        )
    append_to_table(invalid, store_dir, QUARANTINE)
    _extend_ledger(spark, store_dir, QUARANTINE, dict.fromkeys(new_files, 0))


def _read_ledger(spark: SparkSession, store_dir: str, name: str) -> dict[_LogFile, int]:
    """Map each log file a table has ingested to its valid line count for that table."""
    folder = files.join(table_path(store_dir, name), _LEDGER_FOLDER)
    if not has_data_files(spark, folder, _LEDGER):
        return {}
    entries = spark.read.schema(_LEDGER_SCHEMA).parquet(table_path(folder, _LEDGER))
    return {entry[:-1]: entry.good_lines for entry in entries.collect()}


def _extend_ledger(
    spark: SparkSession, store_dir: str, name: str, entries: Mapping[_LogFile, int]
) -> None:
    if entries:
        df = create_local_dataframe(
            spark, [(*file, n) for file, n in entries.items()], _LEDGER_SCHEMA
        )
        folder = files.join(table_path(store_dir, name), _LEDGER_FOLDER)
        append_to_table(df.coalesce(1), folder, _LEDGER)
