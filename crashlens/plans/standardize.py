"""Standardize codes that differ from their canonical spelling only in case or surrounding spaces."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.broadcasts import fits_broadcast
from crashlens.operators.grouping import sum_by_key
from crashlens.operators.joins import lookup_join
from crashlens.parallel import run_concurrently
from crashlens.plans.curate import require_separate_locations
from crashlens.quality.column_values import CODE_COLUMNS, find_spelling_variants
from crashlens.sources.tables import (
    CrashTables,
    observe_metrics,
    replace_curated_table,
    create_local_dataframe,
)
from crashlens.sources.workspace import materialize


def store_standardized(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Standardize person and unit codes from ``data_dir`` and overwrite the tables in ``store_dir``.

    Rows are deduplicated afterwards. Returns one row per table with counts of ``rows_stored``,
    ``spellings`` replaced and ``values_changed``.
    """
    require_separate_locations(spark, data_dir, store_dir)
    tables = CrashTables.read(spark, data_dir)
    variants = materialize(find_spelling_variants(tables))
    can_broadcast = fits_broadcast(variants)

    def standardize_table(name: str) -> tuple[str, int]:
        standardized = with_canonical_spellings(
            tables.stored(name), name, variants, can_broadcast
        )
        deduplicated, observation = observe_metrics(
            standardized.distinct(), F.count("*").alias("rows")
        )
        replace_curated_table(deduplicated, store_dir, name)
        return name, observation.get["rows"]

    row_counts = run_concurrently(
        spark, [partial(standardize_table, name) for name in CODE_COLUMNS]
    )
    change_counts = variants.select(
        "table_name",
        F.lit(1).alias("spellings"),
        F.col("row_count").alias("values_changed"),
    )
    stored_counts = create_local_dataframe(
        spark, row_counts, "table_name string, rows_stored bigint"
    )
    return sum_by_key([stored_counts, change_counts], ["table_name"])


def with_canonical_spellings(
    df: DataFrame, name: str, variants: DataFrame, broadcast: bool
) -> DataFrame:
    """Replace the spelling ``variants`` of table ``name`` in ``df`` with their canonical spellings.

    With ``broadcast`` this needs no shuffle; otherwise it shuffles once per code column.
    """
    columns = df.columns
    for column in CODE_COLUMNS[name]:
        column_variants = variants.filter(
            (F.col("table_name") == name) & (F.col("column_name") == column)
        )
        spelling_lookup = column_variants.select(
            F.col("spelling").alias(column), "usual_spelling"
        )
        if broadcast:
            df = df.join(F.broadcast(spelling_lookup), column, "left")
        else:
            df = lookup_join(df, spelling_lookup, [column], "left")
        df = df.withColumn(column, F.coalesce("usual_spelling", column)).drop(
            "usual_spelling"
        )
    return df.select(*columns)
