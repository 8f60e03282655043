"""The curated layer: deduplicate tables once so that downstream jobs don't shuffle full rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.aggregates import total
from crashlens.operators.grouping import sum_by_key, union_all
from crashlens.parallel import run_concurrently
from crashlens.sources import files
from crashlens.sources.schemas import COLUMNS, CRASH_TABLES
from crashlens.sources.tables import (
    DISTINCT_MARKER,
    STREAM_LOG,
    CrashTables,
    append_to_table,
    has_data_files,
    is_curated,
    mark_table,
    observe_metrics,
    read_checked_table,
    read_table,
    replace_curated_table,
    create_local_dataframe,
    table_path,
)

# Marker file in a table's directory, written when :func:`seed_store` starts seeding it.
SEEDED_MARKER = "_SEEDED"

_COUNTS_SCHEMA = (
    "table_name string, rows_read bigint, rows_kept bigint, rows_with_copies bigint"
)


def curate(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Overwrite the six tables in ``store_dir`` with the deduplicated tables from ``data_dir``.

    Nothing is written if a table is missing or lacks a declared column. Returns one row per table
    with counts of rows read, rows kept, distinct rows that had duplicates, and crashes stored.
    """
    require_separate_locations(spark, data_dir, store_dir)
    read_tasks = [
        partial(read_checked_table, spark, data_dir, name) for name in CRASH_TABLES
    ]
    sources = dict(zip(CRASH_TABLES, run_concurrently(spark, read_tasks), strict=True))
    row_counts = run_concurrently(
        spark,
        [partial(_curate_table, df, store_dir, name) for name, df in sources.items()],
    )
    stored_crash_ids = union_all(
        read_table(spark, store_dir, name).select(
            F.lit(name).alias("table_name"), "crash_id"
        )
        for name in CRASH_TABLES
    )
    crash_counts = stored_crash_ids.groupBy("table_name").agg(
        F.count_distinct("crash_id").alias("crashes")
    )
    return sum_by_key(
        [create_local_dataframe(spark, row_counts, _COUNTS_SCHEMA), crash_counts],
        ["table_name"],
    )


def seed_store(
    spark: SparkSession, data_dir: str, store_dir: str, table_names: Sequence[str]
) -> None:
    """Seed each of ``table_names`` that is missing from ``store_dir`` with its rows in ``data_dir``.

    Existing rows are never removed. Interrupted seeding is resumed, and tables from other writers
    are used as is. If one of those doesn't support appends, this fails before anything is written.
    """
    uncurated_names = [
        name for name in table_names if not is_curated(spark, store_dir, name)
    ]
    if uncurated_names:
        require_separate_locations(spark, data_dir, store_dir)
    names_to_seed = []
    for name in uncurated_names:
        has_seed_marker = files.has_entry(
            spark, table_path(store_dir, name), SEEDED_MARKER
        )
        if has_seed_marker or not has_data_files(spark, store_dir, name):
            names_to_seed.append(name)
        else:
            _require_appendable(spark, store_dir, name)
    tables = CrashTables.read(spark, data_dir)
    run_concurrently(
        spark, [partial(_seed_table, tables, store_dir, name) for name in names_to_seed]
    )


def require_separate_locations(
    spark: SparkSession, data_dir: str, store_dir: str
) -> None:
    """Raise ``ValueError`` if writing to ``store_dir`` would overwrite the input in ``data_dir``."""
    if files.is_same_path(spark, data_dir, store_dir):
        raise ValueError(f"Storing tables in {store_dir} would overwrite the input")


def _require_appendable(spark: SparkSession, store_dir: str, name: str) -> None:
    path = table_path(store_dir, name)
    if files.is_file(spark, path) or files.exists(
        spark, files.join(path, f"{{*=*,{STREAM_LOG}}}")
    ):
        raise ValueError(
            f"Rows can't be added to {path}: it is a file, partitioned or a stream's"
        )
    if not COLUMNS[name].items() <= set(
        read_checked_table(spark, store_dir, name).dtypes
    ):
        raise ValueError(
            f"Rows can't be added to {path}: its columns aren't as declared"
        )


def _seed_table(tables: CrashTables, store_dir: str, name: str) -> None:
    seed_rows = tables.for_storing(name)
    spark = seed_rows.sparkSession
    mark_table(spark, store_dir, name, SEEDED_MARKER)
    if has_data_files(spark, store_dir, name):
        seed_rows = seed_rows.subtract(read_table(spark, store_dir, name))
    append_to_table(seed_rows, store_dir, name)
    mark_table(spark, store_dir, name, DISTINCT_MARKER)


def _curate_table(
    rows: DataFrame, store_dir: str, name: str
) -> tuple[str, int, int, int]:
    deduplicated, observation = observe_metrics(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies")),
        total("_copies").alias("rows_read"),
        F.count("*").alias("rows_kept"),
        F.count_if(F.col("_copies") > 1).alias("rows_with_copies"),
    )
    replace_curated_table(deduplicated.drop("_copies"), store_dir, name)
    metrics = observation.get
    return name, metrics["rows_read"], metrics["rows_kept"], metrics["rows_with_copies"]
