"""Read and parse the delivery log, which holds every raw line of every delivered CSV file.

Line 1 of each file is the header. Data lines are mapped to the dataset's declared columns by
position, regardless of the header. Parsing supports both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import csv_fields
from crashlens.operators.broadcasts import join_lookup
from crashlens.operators.hot_keys import estimate_size_bytes
from crashlens.sources.schemas import COLUMNS, DATASETS, DELIVERY_LOG
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("file_id", "line_nbr", "dataset", "reason", "line_text")

TEXT_BYTES_PER_TASK = 32 * 2**20


def read_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery log table from ``data_dir``."""
    return CrashTables.read(spark, data_dir).stored(DELIVERY_LOG)


def read_delivered_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read the CSV files at ``path`` as delivery log rows, timestamped by modification time."""
    metadata_columns = {
        "file_id": F.xxhash64("file", "modified"),
        "dataset": F.lit(dataset),
        "delivered_at": F.col("modified").cast("timestamp_ntz"),
    }
    return (
        numbered_lines(spark, [path])
        .withColumns(metadata_columns)
        .select(*COLUMNS[DELIVERY_LOG])
    )


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as rows of ``file``, ``modified``, ``line_nbr`` and ``line_text``.

    Large files are read in parallel blocks. Line numbers are derived from per-block line counts,
    so no file has to go through a single task. Small files are coalesced by size; otherwise Spark
    would launch one task per 32 files in every downstream stage.
    """
    text_df = spark.read.text(list(paths), recursiveFileLookup=True)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(text_df) // TEXT_BYTES_PER_TASK,
    )
    lines_df = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        ).coalesce(num_partitions)
    )
    last_line_nbr = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    offsets_df = (
        lines_df.groupBy("file", "block")
        .agg(F.max("position").alias("last_position"), F.count("*").alias("size"))
        .withColumn("offset", last_line_nbr - F.col("last_position"))
        .select("file", "block", "offset")
    )
    line_nbr = (F.col("position") + F.col("offset")).cast("int").alias("line_nbr")
    joined_df = join_lookup(lines_df, offsets_df, ["file", "block"])
    return joined_df.select("file", "modified", line_nbr, "line_text")


def is_header() -> Column:
    return F.col("line_nbr") == 1


def is_data_line() -> Column:
    return F.col("line_nbr") > 1


def belongs_to_datasets(datasets: Sequence[str] = DATASETS) -> Column:
    """Return a predicate matching lines from any of ``datasets``."""
    return F.col("dataset").isin(*datasets)


def by_dataset(
    build_expr: Callable[[str], Column], datasets: Sequence[str] = DATASETS
) -> Column:
    """Return the expression built for each line's dataset, or null if it isn't in ``datasets``."""
    return F.coalesce(
        *(F.when(F.col("dataset") == name, build_expr(name)) for name in datasets)
    )


def rejection_reason(datasets: Sequence[str] = DATASETS) -> Column:
    """Return the first failed check: ``field_count``, ``no_crash_id`` or ``not_integer``.

    The result is null for valid lines, headers and lines from other datasets.
    """
    line = F.col("line_text")

    def get_first_error(dataset: str) -> Column:
        return (
            F.when(_is_valid_line(dataset), None)
            .when(
                ~csv_fields.has_field_count(line, len(COLUMNS[dataset])), "field_count"
            )
            .when(csv_fields.starts_with_empty_field(line), "no_crash_id")
            .otherwise("not_integer")
        )

    return F.when(is_data_line(), by_dataset(get_first_error, datasets))


def parse_valid_rows(
    lines_df: DataFrame, dataset: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid ``dataset`` lines into typed rows, appending the log columns in ``keep``."""
    fields = F.col("fields")
    typed_columns = [
        csv_fields.parse_field(fields[index], sql_type).alias(column)
        for index, (column, sql_type) in enumerate(COLUMNS[dataset].items())
    ]
    return (
        lines_df.filter(
            belongs_to_datasets([dataset]) & is_data_line() & _is_valid_line(dataset)
        )
        .withColumn("fields", csv_fields.split_fields(F.col("line_text")))
        .select(*typed_columns, *keep)
    )


def parse_delivered_tables(lines_df: DataFrame) -> CrashTables:
    """Expose valid lines as crash tables. Each use reparses them, so persist them for reuse."""
    return CrashTables(lambda dataset: parse_valid_rows(lines_df, dataset))


def bad_lines(lines_df: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Return data lines that fail validation, with their source location and rejection reason."""
    return select_quarantine_rows(
        lines_df.filter(belongs_to_datasets(datasets)), rejection_reason(datasets)
    )


def select_quarantine_rows(lines_df: DataFrame, reason: Column) -> DataFrame:
    """Return data lines with a non-null rejection ``reason``, in the quarantine schema."""
    with_reason_df = lines_df.filter(is_data_line()).withColumn("reason", reason)
    return with_reason_df.filter(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)


def _is_valid_line(dataset: str) -> Column:
    line = F.col("line_text")
    has_crash_id = ~csv_fields.starts_with_empty_field(line)
    return has_crash_id & csv_fields.matches_schema(line, COLUMNS[dataset].values())
