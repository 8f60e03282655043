"""Read crash tables from CSV files with a header row, using declared or inferred types."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import csv_fields
from crashlens.operators.grouping import union_all
from crashlens.operators.sieves import deduplicate_with_bloom_filter
from crashlens.sources.csv_files import RESULT_FORMAT
from crashlens.sources.deliveries import is_data_line, numbered_lines
from crashlens.sources.schemas import COLUMNS, DEDUP_HASH_COLUMNS
from crashlens.sources.tables import require_columns
from crashlens.sources.workspace import materialize

_LAYOUT_CHOICES = {
    "columns": ("position", "header"),
    "dialect": ("delivery", "rfc4180"),
    "types": ("declared", "inferred"),
}


@dataclass(frozen=True)
class CsvLayout:
    r"""Options for parsing input CSV files.

    Attributes:
        columns: Match columns by ``position``, ignoring the header, or by the names in each
            file's ``header``.
        dialect: ``delivery`` has one record per line and escapes quotes as ``\"``. ``rfc4180``,
            the format used for results, doubles quotes and allows multiline records.
        types: Use the ``declared`` types, or types ``inferred`` from the values.
    """

    columns: str = "position"
    dialect: str = "delivery"
    types: str = "declared"

    def __post_init__(self) -> None:
        for option, choices in _LAYOUT_CHOICES.items():
            if getattr(self, option) not in choices:
                raise ValueError(
                    f"The CSV option {option} must be {' or '.join(choices)}"
                )


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV data: deduplicated ``rows``, and ``bad_lines`` with their file and reason."""

    rows: DataFrame
    bad_lines: DataFrame


def read_csv_table(
    spark: SparkSession,
    paths: Sequence[str],
    name: str,
    layout: CsvLayout = CsvLayout(),
    required_columns: Iterable[str] = ("crash_id",),
    keep_bad_lines: bool = False,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> CsvTable:
    """Read a crash table's CSV files into its declared columns. Empty fields become null.

    A valid line has the expected field count, a crash ID and well-formed integers. When bad lines
    are kept, unparseable values become null and extra fields are dropped; blank lines are never
    kept. With inferred types, bad lines are always kept, as each column widens to fit its values.

    When matching by header, undeclared columns are used for deduplication and then dropped.
    Missing declared columns are filled with null, but ``required_columns`` must be present.

    The files are parsed once, eagerly, and ``persist`` stores the records for both outputs.
    """
    schema = COLUMNS[name]
    if layout.columns == "header":
        records = _read_records_by_header(
            spark, paths, name, layout.dialect, list(required_columns)
        )
    elif layout.dialect == "rfc4180":
        records = _read_csv_records(spark, paths, name, layout.dialect, list(schema))
    else:
        records = _read_delivery_records(spark, paths, name)

    infer_types = layout.types == "inferred"
    records = persist(records if infer_types else _with_declared_types(records, name))
    is_valid = F.isnull("bad_line.reason")
    bad_lines = records.filter(~is_valid).select("bad_line.*")
    is_non_blank = is_valid | (F.trim("bad_line.line_text") != "")
    rows = records.filter(
        is_non_blank if keep_bad_lines or infer_types else is_valid
    ).drop("bad_line")
    if infer_types:
        rows = _with_inferred_types(rows.select(*schema))
    deduplicated = deduplicate_with_bloom_filter(rows, DEDUP_HASH_COLUMNS.get(name, ()))
    return CsvTable(deduplicated.select(*schema), bad_lines)


def _invalid_integer_values(
    name: str, fields: Mapping[str, Column]
) -> dict[str, Column]:
    """Map each integer column to its raw string if invalid for its type, and to null otherwise."""
    return {
        column: F.when(~csv_fields.is_integer(fields[column], sql_type), fields[column])
        for column, sql_type in COLUMNS[name].items()
        if sql_type != "string"
    }


def _with_declared_types(records: DataFrame, name: str) -> DataFrame:
    fields = {column: F.col(column) for column in COLUMNS[name]}
    invalid_values = {
        column: F.when(F.isnotnull("bad_line"), text)
        for column, text in _invalid_integer_values(name, fields).items()
    }
    values = fields | {
        column: F.when(F.isnull(text), fields[column].try_cast(COLUMNS[name][column]))
        for column, text in invalid_values.items()
    }
    # Invalid integers become null, so keep the raw strings to distinguish rows when deduplicating.
    raw_values = F.when(
        F.isnotnull(F.coalesce(*invalid_values.values())),
        F.array(*invalid_values.values()),
    )
    typed_columns = (value.alias(column) for column, value in values.items())
    return records.select(
        *typed_columns, raw_values.alias("misread"), "undeclared", "bad_line"
    )


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    type_indices = (
        csv_fields.infer_type_index(F.col(column)) for column in raw_df.columns
    )
    types = raw_df.select(*map(csv_fields.widest_type, type_indices)).first()
    return raw_df.select(
        *(F.col(c).cast(sql_type) for c, sql_type in zip(raw_df.columns, types))
    )


def _build_record_columns(
    name: str,
    fields: Mapping[str, Column],
    has_valid_field_count: Column,
    line_text: Column,
    undeclared: Sequence[Column] = (),
) -> list[Column]:
    """Build the columns every reader returns: string ``fields``, ``undeclared`` and ``bad_line``.

    ``bad_line`` is null for valid records.
    """
    reason = (
        F.when(~has_valid_field_count, "field_count")
        .when(F.isnull(fields["crash_id"]), "no_crash_id")
        .when(
            F.isnotnull(F.coalesce(*_invalid_integer_values(name, fields).values())),
            "not_integer",
        )
    )
    bad_line = F.struct(
        "file", "line_nbr", reason.alias("reason"), line_text.alias("line_text")
    )
    return [
        *(field.alias(column) for column, field in fields.items()),
        F.array(*undeclared).cast("array<string>").alias("undeclared"),
        F.when(F.isnotnull(reason), bad_line).alias("bad_line"),
    ]


def _read_delivery_records(
    spark: SparkSession, paths: Sequence[str], name: str
) -> DataFrame:
    line, schema = F.col("line_text"), COLUMNS[name]
    values = {
        column: csv_fields.parse_field(F.get("fields", index), "string")
        for index, column in enumerate(schema)
    }
    has_valid_field_count = csv_fields.has_field_count(line, len(schema))
    return (
        numbered_lines(spark, paths)
        .filter(is_data_line())
        .withColumn("fields", csv_fields.split_fields(line))
        .withColumns(values)
        .select(
            *_build_record_columns(
                name,
                {column: F.col(column) for column in schema},
                has_valid_field_count,
                line,
            )
        )
    )


def _read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    name: str,
    dialect: str,
    header: list[str],
    include_files: Sequence[str] = (),
) -> DataFrame:
    """Read the fields in ``header`` with Spark's CSV reader, which provides no line numbers."""
    raw_columns = [f"field_{index}" for index in range(len(header))]
    options = (
        {"escape": RESULT_FORMAT["escape"], "multiLine": True}
        if dialect == "rfc4180"
        else {}
    )
    parsed = spark.read.options(**options, header=True, recursiveFileLookup=True).csv(
        list(paths),
        ", ".join(f"{column} string" for column in [*raw_columns, "misfit"]),
        columnNameOfCorruptRecord="misfit",
    )
    if include_files:
        parsed = parsed.filter(F.col("_metadata.file_path").isin(*include_files))
    column_map = dict(zip(header, raw_columns))
    null_string = F.lit(None).cast("string")
    fields = {
        c: F.col(column_map[c]) if c in column_map else null_string
        for c in COLUMNS[name]
    }
    undeclared = [
        F.col(column_map[column])
        for column in sorted(column_map.keys() - COLUMNS[name])
    ]
    source_metadata = {
        "file": F.col("_metadata.file_path"),
        "line_nbr": F.lit(None).cast("int"),
    }
    line_text = F.coalesce("misfit", F.to_csv(F.struct(*raw_columns), RESULT_FORMAT))
    record_columns = _build_record_columns(
        name, fields, F.isnull("misfit"), line_text, undeclared
    )
    return parsed.withColumns(source_metadata).select(*record_columns)


def _read_records_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    name: str,
    dialect: str,
    required_columns: list[str],
) -> DataFrame:
    """Group files by header, read each group and union the results.

    Like Spark's own file listing, this collects one row per file to the driver.
    """
    first_lines = (
        spark.read.text(list(paths), recursiveFileLookup=True)
        .filter((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("position"),
        )
        .groupBy("file_path")
        .agg(F.min_by(F.lower("value"), "position"))
    )
    files_by_header = defaultdict(list)
    for path, line in first_lines.collect():
        header = next(csv.reader([line]))
        require_columns(path, header, required_columns)
        files_by_header[tuple(header)].append(path)
    dfs = [
        _read_csv_records(spark, paths, name, dialect, list(header), files)
        for header, files in files_by_header.items()
    ]
    return union_all(dfs) if dfs else _read_delivery_records(spark, paths, name)
