"""Header validation and type inference for delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.csv_fields import (
    has_field_count,
    split_fields,
    infer_type_index,
    widest_type,
)
from crashlens.functions.text import ascii_lower
from crashlens.operators.grouping import union_all
from crashlens.sources.deliveries import (
    by_dataset,
    belongs_to_datasets,
    is_data_line,
    is_header,
)
from crashlens.sources.schemas import COLUMNS, DATASETS
from crashlens.sources.tables import create_local_dataframe


def build_header_report(lines: DataFrame) -> DataFrame:
    """Check that each header lists the declared columns in order, and report missing or extra ones."""
    headers = lines.filter(is_header() & belongs_to_datasets()).select(
        "file_id",
        "dataset",
        F.split(ascii_lower("line_text"), ",").alias("names"),
        _declared_names().alias("declared"),
    )
    line_counts = lines.filter(is_data_line()).groupBy("file_id").count()
    return headers.join(line_counts, "file_id", "left").select(
        "file_id",
        "dataset",
        (F.col("names") == F.col("declared")).alias("header_ok"),
        F.array_join(F.array_except("declared", "names"), ",").alias("missing_columns"),
        F.array_join(F.array_except("names", "declared"), ",").alias("extra_columns"),
        F.zeroifnull("count").alias("data_lines"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's non-empty values, defaulting to ``string``.

    Only data lines with the expected field count are used. A mismatch with the declared type shows
    what a load without a schema would get wrong, such as ZIP codes losing their leading zeros.
    """
    line = F.col("line_text")
    has_expected_fields = by_dataset(
        lambda name: has_field_count(line, len(COLUMNS[name]))
    )
    type_indices = (
        lines.filter(belongs_to_datasets() & is_data_line() & has_expected_fields)
        .select("dataset", F.posexplode(split_fields(line)).alias("index", "value"))
        .filter(F.col("value") != "")
        .select("dataset", "index", infer_type_index(F.col("value")).alias("width"))
    )
    all_columns = create_local_dataframe(
        lines.sparkSession,
        [(name, index) for name in DATASETS for index in range(len(COLUMNS[name]))],
        "dataset string, index int",
    )
    return (
        union_all([type_indices, all_columns])
        .groupBy("dataset", "index")
        .agg(widest_type(F.col("width")).alias("inferred_type"))
        .select(
            "dataset",
            (F.col("index") + 1).alias("column_position"),
            F.get(_declared_names(), "index").alias("column_name"),
            "inferred_type",
        )
    )


def _declared_names() -> Column:
    return by_dataset(lambda name: F.lit(list(COLUMNS[name])))
