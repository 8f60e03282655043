"""Reports on vehicles and their makes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.functions.aggregates import most_frequent, share, total
from crashlens.operators.deduplication import FINGERPRINT, select_with_fingerprint
from crashlens.operators.grouping import merge_flags
from crashlens.operators.partitioning import PARTITION_COLUMN, BoundedPartitioner
from crashlens.operators.ranking import filter_by_dense_rank
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables

CUBE_COLUMNS = ("veh_lic_state_id", "veh_body_styl_id", "veh_make_id")
MAX_MAKE_RANK = 3


def top_makes_by_state(tables: CrashTables) -> DataFrame:
    """Return the makes in the top three dense ranks by crash count for each plate state."""
    counts = (
        tables.units.filter(cond.has_state() & cond.has_make())
        .groupBy("veh_lic_state_id", "veh_make_id")
        .agg(F.count_distinct("crash_id").alias("crash_count"))
    )
    ranked = filter_by_dense_rank(
        counts, "crash_count", 1, MAX_MAKE_RANK, group=["veh_lic_state_id"]
    )
    return ranked.select(
        *counts.columns, F.col("rank").cast("bigint").alias("make_rank")
    )


def register(tables: CrashTables) -> DataFrame:
    """Return one row per complete VIN with crash and hit-and-run counts and most frequent make.

    A ``make_count`` above 1 means the VIN's records have conflicting makes.
    """
    make = F.when(cond.is_known("veh_make_id"), F.col("veh_make_id")).alias("make")
    units = tables.distinct(
        "units",
        "vin",
        "crash_id",
        make,
        cond.fled().alias("fled"),
        where=cond.has_full_vin(),
    )
    # One row per (vin, crash_id) and one per (vin, make), with null in the ungrouped column.
    grouped = units.groupingSets(
        [["vin", "crash_id"], ["vin", "make"]], "vin", "crash_id", "make"
    ).agg(F.count("*").alias("unit_rows"), F.bool_or("fled").alias("fled"))
    return grouped.groupBy("vin").agg(
        F.count("crash_id").alias("crashes"),
        F.count_if(F.col("fled") & F.isnotnull("crash_id")).alias(
            "hit_and_run_crashes"
        ),
        F.count("make").alias("make_count"),
        most_frequent("make", "unit_rows").alias("veh_make_id"),
    )


def safety_scorecard(tables: CrashTables) -> DataFrame:
    """Count each make's units, and those with casualties, deaths, heavy damage or speeding."""
    units = (
        tables.units.filter(cond.has_make() & cond.has_unit_nbr())
        .groupBy(*UNIT_KEY, "veh_make_id")
        .agg(F.bool_or(cond.is_heavily_damaged()).alias("wrecked"))
    )
    casualties = tables.stored("primary_person").filter(
        cond.is_casualty() | cond.is_killed()
    )
    speeding_charges = tables.stored("charges").filter(cond.is_speeding())
    flag_dfs = [
        casualties.select(
            *UNIT_KEY,
            cond.is_casualty().alias("casualty"),
            cond.is_killed().alias("fatal"),
        ),
        speeding_charges.select(*UNIT_KEY, F.lit(True).alias("speeding")),
    ]
    return (
        units.join(merge_flags(flag_dfs, UNIT_KEY), list(UNIT_KEY), "left")
        .groupBy("veh_make_id")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if("casualty").alias("casualty_units"),
            F.count_if("fatal").alias("fatal_units"),
            F.count_if("wrecked").alias("wrecked_units"),
            F.count_if("speeding").alias("speeding_units"),
            share("casualty").alias("casualty_rate"),
        )
    )


def casualties_with_subtotals(tables: CrashTables) -> DataFrame:
    """Build a cube of unit rows, crashes, injuries and deaths over state, body style and make.

    ``total_level`` is the grouping ID: 4, 2 and 1 are added when state, body style and make,
    respectively, are rolled up. It distinguishes a subtotal from a group with a null key.

    The cube runs on pre-aggregated cells rather than unit rows. At each level, a crash is counted
    in only one cell per subtotal, which makes distinct crash counts additive like other measures.
    """
    cells = _with_first_crash_flags(_aggregate_by_crash(tables))
    measures = [
        name for name in cells.columns if name not in ("crash_id", *CUBE_COLUMNS)
    ]
    sums = [total(name).alias(name) for name in measures]
    crashes_by_level = F.array(
        *(f"crashes_{level}" for level in range(2 ** len(CUBE_COLUMNS)))
    )
    return (
        cells.groupBy(*CUBE_COLUMNS)
        .agg(*sums)
        .cube(*CUBE_COLUMNS)
        .agg(F.grouping_id().cast("int").alias("total_level"), *sums)
        .withColumn("crashes", F.get(crashes_by_level, "total_level"))
        .select(
            "total_level", *CUBE_COLUMNS, "unit_rows", "crashes", "injuries", "deaths"
        )
    )


def _aggregate_by_crash(tables: CrashTables) -> DataFrame:
    """Aggregate units by crash, state, body style and make, then repartition by crash.

    A skewed key produces several rows of partial sums.
    """
    keys = ["crash_id", *CUBE_COLUMNS]
    units = select_with_fingerprint(
        tables.stored("units"), [*keys, "tot_injry_cnt", "death_cnt"]
    )
    partitioner = BoundedPartitioner.measured(units, keys)
    return (
        partitioner.deal(units, FINGERPRINT)
        .distinct()
        .groupBy(*keys, PARTITION_COLUMN)
        .agg(
            F.count("*").alias("unit_rows"),
            F.sum("tot_injry_cnt").alias("injuries"),
            F.sum("death_cnt").alias("deaths"),
        )
        .drop(PARTITION_COLUMN)
        .repartition(partitioner.partitions, "crash_id")
    )


def _with_first_crash_flags(cells: DataFrame) -> DataFrame:
    """Add ``crashes_0`` to ``crashes_7``: 1 on a crash's first row in each group at that level."""
    # Every subset of the three columns is a prefix of some rotation, so three sorts are enough.
    for start in range(len(CUBE_COLUMNS)):
        sort_columns = [*CUBE_COLUMNS[start:], *CUBE_COLUMNS[:start]]
        window = Window.partitionBy("crash_id").orderBy(*sort_columns)
        level = 2 ** len(CUBE_COLUMNS) - 1
        is_first = F.isnull(F.lag("crash_id").over(window))
        flags = {f"crashes_{level}": is_first}
        for column in sort_columns:
            level -= 2 ** CUBE_COLUMNS[::-1].index(column)
            is_first |= ~F.lag(column).over(window).eqNullSafe(F.col(column))
            flags[f"crashes_{level}"] = is_first
        cells = cells.withColumns(
            {
                name: flag.cast("int")
                for name, flag in flags.items()
                if name not in cells.columns
            }
        )
    return cells
