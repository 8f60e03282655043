"""Ingest delivered CSV lines into typed tables and reconcile the line counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.broadcasts import find_new_rows
from crashlens.operators.grouping import sum_by_key, union_all
from crashlens.parallel import run_concurrently
from crashlens.sources import deliveries, files
from crashlens.sources.schemas import DATASETS, DELIVERY_LOG
from crashlens.sources.tables import (
    replace_curated_table,
    replace_table,
    create_local_dataframe,
    table_path,
)


def log_files(spark: SparkSession, path: str, dataset: str, data_dir: str) -> None:
    """Append the CSV lines at ``path`` to the delivery log, skipping those already logged."""
    lines = deliveries.read_delivered_files(spark, path, dataset)
    log_path = table_path(data_dir, DELIVERY_LOG)
    if files.exists(spark, log_path):
        lines = find_new_rows(
            lines, lines.count(), deliveries.read_delivery_log(spark, data_dir)
        )
    lines.write.mode("append").parquet(log_path)


def quarantine(lines: DataFrame, store_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the invalid ``lines`` and return them."""
    return replace_table(deliveries.bad_lines(lines), store_dir, deliveries.QUARANTINE)


def ingest(lines: DataFrame, store_dir: str) -> DataFrame:
    """Overwrite the four tables in ``store_dir`` with deduplicated rows parsed from valid lines.

    Invalid lines go to the quarantine table. Returns one row per dataset, breaking down its data
    line count into invalid lines, duplicate rows and stored rows.
    """

    def write_dataset(name: str) -> DataFrame:
        valid_rows = deliveries.parse_valid_rows(lines, name)
        stored_rows = replace_curated_table(valid_rows.distinct(), store_dir, name)
        return stored_rows.select(F.lit(name).alias("dataset"), "crash_id")

    write_tasks = [
        partial(quarantine, lines, store_dir),
        *(partial(write_dataset, name) for name in DATASETS),
    ]
    quarantined, *stored_crash_ids = run_concurrently(lines.sparkSession, write_tasks)
    return _build_ingest_report(
        lines.filter(deliveries.belongs_to_datasets()),
        quarantined,
        union_all(stored_crash_ids),
    )


def _build_ingest_report(
    lines: DataFrame, quarantined: DataFrame, stored_crash_ids: DataFrame
) -> DataFrame:
    """Count each dataset's lines by outcome, reading the written output to avoid reparsing."""
    counts = [
        create_local_dataframe(lines.sparkSession, zip(DATASETS), "dataset string"),
        lines.groupBy("dataset").agg(
            F.count_distinct("file_id").alias("file_count"),
            F.count_if(deliveries.is_data_line()).alias("data_lines"),
        ),
        quarantined.select("dataset", F.lit(1).alias("bad_lines")),
        stored_crash_ids.groupBy("dataset").agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("crash_id").alias("crashes"),
        ),
    ]
    duplicate_count = F.col("data_lines") - F.col("bad_lines") - F.col("stored_rows")
    return sum_by_key(counts, ["dataset"]).select(
        "dataset",
        "file_count",
        "data_lines",
        "bad_lines",
        duplicate_count.alias("repeated_rows"),
        "stored_rows",
        "crashes",
    )
