"""Upsert delivered vehicle records into the stored units, keeping the latest record per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.conditions import has_unit_nbr
from crashlens.functions.csv_fields import split_fields
from crashlens.operators.broadcasts import filter_by_keys
from crashlens.operators.grouping import union_all
from crashlens.operators.sieves import (
    hash_rows,
    find_duplicate_hashes,
    split_by_bloom_filter,
)
from crashlens.sources import deliveries, files
from crashlens.sources.schemas import COLUMNS, UNIT_KEY, to_ddl
from crashlens.sources.snapshots import SnapshotTable
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

# Identifies a stored row's source line; later lines compare greater. Null for uncorrected rows.
_ORIGIN_FIELDS = ("delivered_at", "file_id", "line_nbr")
_ORIGIN_TYPE = "struct<delivered_at: timestamp_ntz, file_id: bigint, line_nbr: int>"
_STORED_COLUMNS = {**COLUMNS["units"], "origin": _ORIGIN_TYPE}


def corrected_units(spark: SparkSession, store_dir: str) -> SnapshotTable:
    """Return the snapshot table that unit corrections are upserted into."""
    table_dir = files.join(store_dir, "corrected_units")
    return SnapshotTable(spark, table_dir, to_ddl(_STORED_COLUMNS), _merge_unit_layers)


def read_current_units(snapshot_table: SnapshotTable, tables: CrashTables) -> DataFrame:
    """Read the latest snapshot, falling back to the units in ``tables`` with duplicates included."""
    if snapshot_table.snapshots():
        return snapshot_table.read()
    return tables.stored("units").withColumn("origin", F.lit(None).cast(_ORIGIN_TYPE))


def get_latest_corrections(lines: DataFrame) -> DataFrame:
    """Return the latest valid record for each delivered unit, with its source line as ``origin``."""
    records = deliveries.parse_valid_rows(lines, "units", keep=_ORIGIN_FIELDS).filter(
        has_unit_nbr()
    )
    origin = F.struct(*_ORIGIN_FIELDS).alias("origin")
    return materialize(_get_latest_records(records.select(*COLUMNS["units"], origin)))


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Return the vehicle lines that can't be applied because they are invalid or lack a unit number."""
    unit_nbr = F.get(
        split_fields(F.col("line_text")), list(COLUMNS["units"]).index("unit_nbr")
    )
    reason = F.coalesce(
        deliveries.rejection_reason(["units"]), F.when(unit_nbr == "", "no_unit_nbr")
    )
    return deliveries.select_quarantine_rows(
        lines.filter(deliveries.belongs_to_datasets(["units"])), reason
    )


def apply_corrections(
    snapshot_table: SnapshotTable, current_units: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert the output of :func:`get_latest_corrections`, replacing matches in ``current_units``.

    A correction older than the one already applied is ignored, so the upsert is idempotent and
    independent of file order. Once the table exists, only new corrections are written. Returns
    all table rows with this run's ``outcome``: replaced, inserted or kept. Stored units
    that are neither corrected nor duplicated are not shuffled.
    """
    correction_count = corrections.count()
    is_initial_load = not snapshot_table.snapshots()
    if is_initial_load:
        affected_hashes = find_duplicate_hashes(current_units, UNIT_KEY).union(
            hash_rows(corrections, UNIT_KEY)
        )
        current_units, unaffected_units = split_by_bloom_filter(
            current_units, UNIT_KEY, affected_hashes
        )
    # Yields one row per unit: corrected units have a single row and the rest have a null origin.
    existing_origins = (
        filter_by_keys(
            current_units, corrections.select(*UNIT_KEY), correction_count, "left_semi"
        )
        .select(
            *UNIT_KEY,
            F.col("origin").alias("applied"),
            F.lit("replaced").alias("outcome"),
        )
        .distinct()
    )
    upserts = materialize(
        corrections.join(existing_origins, list(UNIT_KEY), "left")
        .filter(F.isnull("applied") | (F.col("origin") >= F.col("applied")))
        .fillna({"outcome": "inserted"})
    )
    changes = upserts.filter(~F.col("origin").eqNullSafe(F.col("applied"))).select(
        *_STORED_COLUMNS
    )
    upsert_keys = upserts.select(*UNIT_KEY)
    if is_initial_load:
        retained_units = filter_by_keys(
            current_units.distinct(), upsert_keys, correction_count, "left_anti"
        )
        snapshot_table.publish(union_all([unaffected_units, retained_units, changes]))
    elif not changes.isEmpty():
        snapshot_table.amend(changes)
    # Every upserted row now has an origin, so only corrections from earlier runs need a join.
    snapshot = snapshot_table.read()
    unchanged_units = snapshot.filter(F.isnull("origin"))
    if not is_initial_load:
        applied_corrections = snapshot.filter(F.isnotnull("origin"))
        unchanged_units = union_all(
            [
                unchanged_units,
                filter_by_keys(
                    applied_corrections, upsert_keys, correction_count, "left_anti"
                ),
            ]
        )
    outcomes = union_all(
        [upserts, unchanged_units.withColumn("outcome", F.lit("kept"))]
    )
    return outcomes.select(*COLUMNS["units"], "outcome")


def _merge_unit_layers(layers: list[DataFrame]) -> DataFrame:
    """Return each unit's rows from the latest layer containing it. Only the base layer may be large."""
    base_layer, *delta_layers = layers
    if not delta_layers:
        return base_layer
    corrections = union_all(delta_layers)
    corrected_keys = corrections.select(*UNIT_KEY).distinct()
    unchanged_units = filter_by_keys(
        base_layer, corrected_keys, corrections.count(), "left_anti"
    )
    return union_all([unchanged_units, _get_latest_records(corrections)])


def _get_latest_records(records: DataFrame) -> DataFrame:
    # Spark keeps one record per unit in each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*UNIT_KEY).orderBy(F.desc("origin"))
    )
    return (
        records.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
