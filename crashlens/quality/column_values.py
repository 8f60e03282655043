"""Column value checks. All columns of a table are profiled in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.aggregates import most_frequent
from crashlens.operators.grouping import sum_by_key, union_all
from crashlens.sources.schemas import COLUMNS, DATASETS
from crashlens.sources.tables import CrashTables, create_local_dataframe
from crashlens.sources.workspace import materialize

# Categorical columns, which hold a code from a list rather than a number or free text.
CODE_COLUMNS = {
    name: [
        column
        for column, sql_type in COLUMNS[name].items()
        if sql_type == "string" and column.endswith(("_id", "_fl"))
    ]
    for name in ("primary_person", "units")
}

_COLUMN_KEY = ("table_name", "column_name")


def value_counts(
    tables: CrashTables, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the ``row_count`` of each ``value`` in the given columns, as strings, nulls included."""

    def count_table_values(table_name: str, column_names: Sequence[str]) -> DataFrame:
        # Keep the many exploded rows small: carry the column index and add names after aggregating.
        string_values = F.array(*(F.col(name).cast("string") for name in column_names))
        return (
            tables.distinct(table_name)
            .select(F.posexplode(string_values).alias("place", "value"))
            .groupBy("place", "value")
            .agg(F.count("*").alias("row_count"))
            .select(
                F.lit(table_name),
                F.get(F.lit(list(column_names)), "place"),
                "value",
                "row_count",
            )
            .toDF(*_COLUMN_KEY, "value", "row_count")
        )

    return union_all(
        count_table_values(name, columns) for name, columns in columns_by_table.items()
    )


def profile_missing_values(tables: CrashTables) -> DataFrame:
    """Count the null, ``NA``, ``UNKNOWN``, empty and distinct values in each column."""
    columns_by_table = {name: list(COLUMNS[name]) for name in DATASETS}
    value = F.col("value")
    row_count = F.col("row_count")
    counts = value_counts(tables, columns_by_table).select(
        *_COLUMN_KEY,
        row_count,
        F.when(value.isNull(), row_count).alias("null_count"),
        F.when(value == "NA", row_count).alias("na_count"),
        F.when(value == "UNKNOWN", row_count).alias("unknown_count"),
        F.when(value == "", row_count).alias("empty_count"),
        F.when(value.isNotNull(), 1).alias("distinct_values"),
    )
    all_columns = create_local_dataframe(
        counts.sparkSession,
        [
            (name, column)
            for name in columns_by_table
            for column in columns_by_table[name]
        ],
        "table_name string, column_name string",
    )
    return sum_by_key([counts, all_columns], _COLUMN_KEY)


def find_spelling_variants(tables: CrashTables) -> DataFrame:
    """Find codes that differ from their most frequent spelling only in case or surrounding spaces."""
    # Each window partition has one row per spelling, regardless of how many records use it.
    variant_window = Window.partitionBy(*_COLUMN_KEY, F.lower(F.trim("spelling")))
    canonical_spelling = F.first("spelling").over(
        variant_window.orderBy(F.desc("row_count"), "spelling")
    )
    return (
        value_counts(tables, CODE_COLUMNS)
        .withColumnRenamed("value", "spelling")
        .select(
            *_COLUMN_KEY,
            "spelling",
            canonical_spelling.alias("usual_spelling"),
            "row_count",
        )
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )


def measure_code_drift(stored: CrashTables, delivered: CrashTables) -> DataFrame:
    """Measure distribution drift between the stored and delivered values of each code column.

    ``distance`` is the total variation distance, from 0 to 1: the fraction of delivered rows that
    would have to change to match the stored distribution. ``new_values`` counts values absent from
    the stored data, and ``rising_value`` is the value whose share increased most.
    """
    counts_by_source = [
        value_counts(tables, CODE_COLUMNS).withColumnRenamed("row_count", source)
        for source, tables in (("stored", stored), ("delivered", delivered))
    ]
    counts = materialize(sum_by_key(counts_by_source, [*_COLUMN_KEY, "value"]))
    # Safe to broadcast: one row per code column.
    totals = counts.groupBy(*_COLUMN_KEY).agg(
        F.sum("stored").alias("stored_rows"), F.sum("delivered").alias("delivered_rows")
    )
    share_delta = F.try_divide("delivered", "delivered_rows") - F.try_divide(
        "stored", "stored_rows"
    )
    return (
        counts.join(F.broadcast(totals), list(_COLUMN_KEY))
        .withColumns(
            {"gain": share_delta, "gainer": F.when(share_delta > 0, F.col("value"))}
        )
        .groupBy(*totals.columns)
        .agg(
            (F.sum(F.abs("gain")) / 2).alias("distance"),
            F.count_if(F.col("stored") == 0).alias("new_values"),
            most_frequent("gainer", "gain").alias("rising_value"),
        )
    )
