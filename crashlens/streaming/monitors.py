"""Streaming transformations, insensitive to arrival order, batch size and duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.analyses.standard import male_fatality_crashes
from crashlens.functions import conditions as cond
from crashlens.operators.deduplication import (
    count_duplicates_within_batches,
    deduplicate_rows,
    deduplicate_within_batches,
)
from crashlens.operators.grouping import union_all
from crashlens.operators.joins import prepared_left_join
from crashlens.sources.deliveries import (
    rejection_reason,
    belongs_to_datasets,
    is_data_line,
    is_header,
)
from crashlens.sources.schemas import CRASH_KEY, UNIT_KEY
from crashlens.sources.tables import CrashTables


def daily_intake(lines_df: DataFrame) -> DataFrame:
    """Return running counts of files, data lines and invalid lines per delivery day and dataset."""
    return (
        lines_df.filter(belongs_to_datasets())
        .groupBy(F.col("delivered_at").cast("date").alias("delivery_day"), "dataset")
        .agg(
            F.count_if(is_header()).alias("file_count"),
            F.count_if(is_data_line()).alias("data_lines"),
            F.count(rejection_reason()).alias("bad_lines"),
        )
    )


def male_fatality_alerts(persons_df: DataFrame) -> DataFrame:
    """Run analysis 1 on a stream, emitting a crash on its third and each later male fatality."""
    return male_fatality_crashes(CrashTables.of(primary_person=persons_df))


def vehicle_make_lookup(
    tables: CrashTables,
) -> AbstractContextManager[Callable[[DataFrame], DataFrame]]:
    """Return a context manager yielding a function that left-joins vehicle makes by unit key."""
    makes_df = (
        tables.units.filter(cond.has_unit_nbr())
        .select(*UNIT_KEY, "veh_make_id")
        .distinct()
    )
    return prepared_left_join(makes_df, UNIT_KEY)


def compute_speeding_deltas(
    charges_df: DataFrame, join_makes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute per-make deltas for ``speeding_charges`` and ``crashes`` as charges arrive.

    A charge counts toward every make of its unit, or toward null if the unit is unmatched. Each
    task pre-aggregates charges by unit before the join, which handles hot keys whenever they arise.
    """
    speeding_df = charges_df.filter(cond.is_speeding())
    new_charges_df = join_makes(
        count_duplicates_within_batches(
            deduplicate_rows(speeding_df, UNIT_KEY), "speeding_charges"
        )
    )
    crashes_df = join_makes(
        deduplicate_within_batches(speeding_df.select(*UNIT_KEY))
    ).drop("unit_nbr")
    new_crashes_df = deduplicate_within_batches(crashes_df).distinct()
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    return new_charges_df.select(
        "veh_make_id", "speeding_charges", zero.alias("crashes")
    ).union(new_crashes_df.select("veh_make_id", zero, one))


def compute_alcohol_zip_deltas(persons_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Increment a ZIP's ``crash_count`` once a positive alcohol test and its car have arrived."""
    positives_df = persons_df.filter(
        cond.tested_positive() & cond.has_zip() & cond.has_unit_nbr()
    )
    cars_df = units_df.filter(cond.is_car() & cond.has_unit_nbr())
    matched_df = _track_code_matches(
        positives_df, "drvr_zip", cars_df, UNIT_KEY
    ).filter("matched")
    crashes_df = matched_df.select("drvr_zip", "crash_id").distinct()
    return crashes_df.select("drvr_zip", F.lit(1).cast("bigint").alias("crash_count"))


def compute_plate_state_deltas(persons_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Compute deltas for each plate state's ``crashes`` and ``crashes_without_females``.

    Both are incremented when a crash's first unit from that state arrives. The second increment is
    retracted once the crash is known to involve a female, regardless of arrival order.
    """
    deltas = (
        F.when(F.col("matched"), F.lit([1, -1]))
        .otherwise(F.lit([1]))
        .cast("array<bigint>")
    )
    return (
        _track_code_matches(
            units_df, "veh_lic_state_id", persons_df.filter(cond.is_female()), CRASH_KEY
        )
        .select("crash_id", "veh_lic_state_id", F.explode(deltas).alias("step"))
        .distinct()
        .select(
            "veh_lic_state_id",
            F.greatest("step", F.lit(0)).alias("crashes"),
            F.col("step").alias("crashes_without_females"),
        )
    )


def _track_code_matches(
    left_df: DataFrame, code_column: str, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return each key's codes from ``left_df``, flagged ``matched`` once ``right_df`` has the key.

    A key is re-emitted on every change. Unlike a stream-stream join, this pre-aggregates hot keys
    before the shuffle and keeps one state row per key, bounded by the number of distinct codes.
    """
    # Wrap the code in a struct so that collect_set retains nulls.
    codes_df = left_df.select(*join_keys, F.struct(code_column).alias("entry"))
    return (
        union_all([codes_df, right_df.select(*join_keys, F.lit(True).alias("matched"))])
        .groupBy(*join_keys)
        .agg(
            F.collect_set("entry").alias("entries"),
            F.bool_or("matched").alias("matched"),
        )
        .select(*join_keys, F.inline("entries"), "matched")
    )
